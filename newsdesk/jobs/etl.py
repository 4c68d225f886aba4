"""Full refresh: read JSON Lines, parse dates, score the articles and overwrite the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsdesk.functions.dates import DAY_FORMAT
from newsdesk.jobs.load_marks import FULL_REFRESH, changing
from newsdesk.operators.articles import enrich_articles
from newsdesk.operators.counts import (
    category_counts,
    observe_record_count,
    rank_categories,
    top_categories,
)
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.schemas import CATEGORY_STATS, RAW_NEWS, SENTIMENT_NEWS
from newsdesk.sources.jsonl import read_jsonl
from newsdesk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CATEGORY_EXPORT = "category_distribution"


@dataclass(frozen=True)
class LoadReport:
    """Summary of a full refresh: records read and the top ``(category, count)`` pairs stored."""

    records_read: int
    top_categories: list[tuple[str, int]]


def run_etl(
    spark: SparkSession,
    source_path: str,
    dictionary: SentimentDictionary,
    warehouse: Warehouse,
    output_dir: str | None = None,
    formats: Sequence[str] = (DAY_FORMAT,),
) -> LoadReport:
    """Overwrite the warehouse with the records in ``source_path`` whose date matches ``formats``.

    The source is fully parsed before any table is written, so a malformed line fails the run
    without modifying the warehouse. To recover from a later failure, rerun the job. If
    ``output_dir`` is given, the category ranking is exported there.
    """
    records, get_record_count = observe_record_count(read_jsonl(spark, source_path))
    with warehouse.drafted(enrich_articles(records, dictionary, formats)) as articles:
        publish_warehouse(articles, warehouse)
    return report_load(warehouse, get_record_count(), output_dir)


def publish_warehouse(articles: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite all three tables, computing articles once and deriving the rest from raw_news."""
    with changing(warehouse, FULL_REFRESH):
        warehouse.replace_table(articles, RAW_NEWS)
        raw_news_df = warehouse.read_table(RAW_NEWS)
        warehouse.replace_table(raw_news_df, SENTIMENT_NEWS)
        warehouse.replace_table(category_counts(raw_news_df), CATEGORY_STATS)


def report_load(
    warehouse: Warehouse, records_read: int, output_dir: str | None
) -> LoadReport:
    """Log and return a completed load's report, exporting the ranking to ``output_dir`` if set."""
    stats = warehouse.read_table(CATEGORY_STATS)
    top_rows = sorted(top_categories(stats).collect(), key=lambda row: row["rank"])
    report = LoadReport(
        records_read, [(row["category"], row["count"]) for row in top_rows]
    )
    log.info(
        "read %d records; largest categories: %s", records_read, report.top_categories
    )
    if records_read and not top_rows:
        log.warning(
            "no record has a category and a date in one of the accepted formats"
        )
    if output_dir:
        export_category_ranking(stats, output_dir)
    return report


def export_category_ranking(stats: DataFrame, output_dir: str) -> DataFrame:
    """Write the ranked categories under ``output_dir`` and return the export read back.

    Rows are written in rank order as JSON Lines, which preserves category names exactly. Any
    previous export is overwritten.
    """
    rank_categories(stats).write.json(
        f"{output_dir}/{CATEGORY_EXPORT}", mode="overwrite"
    )
    return read_category_ranking(stats.sparkSession, output_dir)


def read_category_ranking(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the category ranking written by ``export_category_ranking``."""
    schema = "category STRING, count BIGINT, rank INT"
    return spark.read.json(f"{output_dir}/{CATEGORY_EXPORT}", schema=schema)
