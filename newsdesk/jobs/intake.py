"""Ingestion of input that may contain invalid lines, by rejecting files or quarantining lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.functions.dates import DAY_FORMAT
from newsdesk.jobs.checks import WarehouseError
from newsdesk.jobs.etl import LoadReport, publish_warehouse, report_load
from newsdesk.operators.articles import select_scored, with_publish_date
from newsdesk.operators.counts import observe_record_count
from newsdesk.operators.joins import join_side_table
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.schemas import RAW_NEWS
from newsdesk.sources.jsonl import (
    RECORD_COLUMNS,
    drop_blank_lines,
    parse_lines,
    read_lines,
)
from newsdesk.sources.tables import write_table
from newsdesk.sources.warehouse import Warehouse
from newsdesk.storage.scratch import materialize, staged, store_scratch

LOADED = "loaded"
UNDATED = "undated"
MALFORMED = "malformed"

ACCEPTED_RECORDS = "accepted_records"
QUARANTINE = "quarantine"


def ingest_valid_files(
    spark: SparkSession, source_path: str, output_dir: str
) -> DataFrame:
    """Ingest the files that have no malformed lines, and return a validation result per file.

    Each result is ``(file_name, accepted, first_bad_line, records)``. Records are written to the
    ``accepted_records`` table under ``output_dir``.
    """
    parsed = parse_lines(read_lines(spark, source_path), keep_blank=True)
    with staged(parsed.drop("json_text")) as lines:
        file_results = materialize(_validate_files(lines))
        rejected_files = file_results.where(~F.col("accepted")).select("file_name")
        records = lines.where(~F.col("malformed")).select("file_name", *RECORD_COLUMNS)
        accepted_records = join_side_table(
            records, rejected_files, ["file_name"], "left_anti"
        )
        write_table(accepted_records, output_dir, ACCEPTED_RECORDS)
    return file_results


def _validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file, pre-aggregating by split so no task holds all lines of a large file."""
    line = F.col("place.line")
    split_stats = lines.groupBy("file_name", F.col("place.split").alias("split")).agg(
        F.count("*").alias("lines"),
        F.count("malformed").alias("records"),
        (F.min(F.when(F.col("malformed"), line)) - F.min(line) + 1).alias("first_bad"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    is_accepted = F.min("first_bad").isNull()
    return (
        split_stats.withColumn(
            "first_bad", cumulative_lines - F.col("lines") + F.col("first_bad")
        )
        .groupBy("file_name")
        .agg(
            is_accepted.alias("accepted"),
            F.min("first_bad").alias("first_bad_line"),
            F.when(is_accepted, F.sum("records")).otherwise(0).alias("records"),
        )
    )


def classify_lines(
    lines: DataFrame,
    dictionary: SentimentDictionary,
    formats: Sequence[str] = (DAY_FORMAT,),
) -> DataFrame:
    """Add an ``outcome`` to each non-blank line, plus a date, score and label to loaded lines.

    ``json_text`` is retained only for lines that are not loaded.
    """
    is_loaded = F.col("publish_date").isNotNull()
    outcome = (
        F.when(is_loaded, LOADED).when(F.col("malformed"), MALFORMED).otherwise(UNDATED)
    )
    return (
        sentiment_score(with_publish_date(parse_lines(lines), formats), dictionary)
        .withColumns(
            {
                "outcome": outcome,
                "json_text": F.when(~is_loaded, F.col("json_text")),
                "sentiment": F.when(is_loaded, F.col("sentiment")),
                "sentiment_label": F.when(is_loaded, F.col("sentiment_label")),
            }
        )
        .drop("malformed", "date_text")
    )


def select_loaded_articles(classified: DataFrame) -> DataFrame:
    """Select the loaded articles from the output of ``classify_lines``."""
    return select_scored(classified.where(F.col("outcome") == LOADED))


def select_quarantined_lines(
    classified: DataFrame, line_columns: list[str]
) -> DataFrame:
    """Select the invalid lines in their raw form, with the ``reason`` they were quarantined."""
    outcome = F.col("outcome")
    return classified.where(outcome != LOADED).select(
        *line_columns, outcome.alias("reason")
    )


def load_with_quarantine(
    lines: DataFrame,
    dictionary: SentimentDictionary,
    warehouse: Warehouse,
    output_dir: str,
    formats: Sequence[str] = (DAY_FORMAT,),
) -> DataFrame:
    """Fully refresh the warehouse from ``(file_name, json_text)`` lines, tolerating invalid ones.

    Invalid lines go to the ``quarantine`` table under ``output_dir``. Reconciles row counts to
    check that every non-blank line was either loaded or quarantined, and returns the output of
    ``classify_lines``.
    """
    observed, get_line_count = observe_record_count(drop_blank_lines(lines))
    classified = store_scratch(
        classify_lines(observed, dictionary, formats), "judged_lines"
    )
    quarantine = write_table(
        select_quarantined_lines(classified, lines.columns), output_dir, QUARANTINE
    )
    publish_warehouse(select_loaded_articles(classified), warehouse)
    output_count = warehouse.read_table(RAW_NEWS).count() + quarantine.count()
    if output_count != (input_count := get_line_count()):
        raise WarehouseError(
            f"{input_count} lines were delivered, but {output_count} are accounted for"
        )
    return classified


def run_tolerant_etl(
    spark: SparkSession,
    source_path: str,
    dictionary: SentimentDictionary,
    warehouse: Warehouse,
    quarantine_dir: str,
    output_dir: str | None = None,
    formats: Sequence[str] = (DAY_FORMAT,),
) -> tuple[LoadReport, dict[str, int]]:
    """Like ``run_etl``, but quarantine invalid lines and also return line counts per outcome."""
    lines = read_lines(spark, source_path).drop("place")
    classified = load_with_quarantine(
        lines, dictionary, warehouse, quarantine_dir, formats
    )
    outcome_counts = dict.fromkeys((LOADED, UNDATED, MALFORMED), 0)
    outcome_counts.update(classified.groupBy("outcome").count().collect())
    return (
        report_load(warehouse, sum(outcome_counts.values()), output_dir),
        outcome_counts,
    )
