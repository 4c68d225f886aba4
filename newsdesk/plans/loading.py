"""Load jobs that run directly on the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.jobs.incremental import WordStatistics, yearly_batches
from newsdesk.jobs.intake import load_with_quarantine
from newsdesk.operators.articles import select_scored
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    ARTICLES_CTE,
    WORD_CLOUD_CTE,
    LEXICON_CTE,
    parse_date_sql,
    scored_sql,
)
from newsdesk.sources.warehouse import ParquetWarehouse
from newsdesk.storage.scratch import make_scratch_path

# Defines `judged`: non-blank lines with their parsed fields. DuckDB's JSON parser accepts trailing
# commas, NaN and Infinity, so a regex checks for them outside string literals.
PARSED_LINES_CTE = rf"""
objects AS (
    SELECT *, CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{{')
        AND NOT regexp_matches(regexp_replace(json_text, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                               '(?i),\s*[\]}}]|nan|inf') THEN json_text END AS object
    FROM news_lines WHERE regexp_matches(json_text, '[^ \t]')),
judged AS (
    SELECT line_id, file_name, object IS NULL AS malformed, (object ->> 'headline') AS headline,
           (object ->> 'category') AS category, {parse_date_sql("(object ->> 'date')")} AS publish_date
    FROM objects)"""


def jsonl_etl_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON lines, quarantine invalid ones, and return the outcome of each line."""
    inputs = InputTables(spark, data_dir)
    warehouse_path = make_scratch_path(spark, "warehouse")
    line_outcomes = load_with_quarantine(
        inputs.table("news_lines"),
        inputs.dictionary(),
        ParquetWarehouse(spark, warehouse_path),
        warehouse_path,
    )
    return select_scored(line_outcomes, ["line_id", "outcome"])


LINE_OUTCOMES_SQL = f"""
WITH {LEXICON_CTE}, {PARSED_LINES_CTE}
SELECT line_id,
       CASE WHEN malformed THEN 'malformed' WHEN publish_date IS NULL THEN 'undated'
            ELSE 'loaded' END AS outcome,
       headline, category, publish_date, if(outcome = 'loaded', s.sentiment, NULL) AS sentiment,
       if(outcome = 'loaded', s.sentiment_label, NULL) AS sentiment_label
FROM {scored_sql("judged")} s"""


def incremental_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update term counts in batches by year received and return the top terms after each batch."""
    inputs = InputTables(spark, data_dir)
    statistics = WordStatistics(
        spark, make_scratch_path(spark, "word_statistics"), inputs.stopwords()
    )

    def snapshot_top_terms(year: int | None) -> DataFrame:
        return statistics.leading_terms().select(
            F.lit(year).cast("int").alias("batch_year"), "*"
        )

    snapshots = []
    with yearly_batches(
        inputs.categorised().select("received_at", "headline")
    ) as batches:
        for year, articles in batches:
            statistics.add(year, articles)
            snapshots.append(snapshot_top_terms(year))
    return reduce(DataFrame.unionByName, snapshots or [snapshot_top_terms(None)])


INCREMENTAL_TERM_COUNTS_SQL = f"""
WITH {ARTICLES_CTE},
corpus AS (
    SELECT grp, record_id, headline
    FROM (SELECT DISTINCT year(received_at)::INT AS grp FROM categorised)
    JOIN categorised ON year(received_at) <= grp),
{WORD_CLOUD_CTE}
SELECT grp AS batch_year,
       row_number() OVER (PARTITION BY grp ORDER BY count DESC, term)::INT AS rank,
       term, count
FROM terms WHERE second_word IS NULL QUALIFY rank <= 200"""
