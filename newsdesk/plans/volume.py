"""Query plans for article volume: counts by category, day, month and year, and spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.dates import format_day
from newsdesk.jobs.etl import export_category_ranking
from newsdesk.operators import counts, mood, trends
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    ARTICLES_CTE,
    LEXICON_CTE,
    content_words_sql,
    resampled_sql,
    scored_sql,
)
from newsdesk.storage.scratch import make_scratch_path


def _load_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.daily_counts(InputTables(spark, data_dir).categorised())


def category_distribution_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all categories ranked by article count, and read the export back."""
    stats = counts.category_counts(InputTables(spark, data_dir).articles())
    return export_category_ranking(stats, make_scratch_path(spark, "export"))


CATEGORY_DISTRIBUTION_SQL = f"""
WITH {ARTICLES_CTE}
SELECT category, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank
FROM categorised GROUP BY category"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per category and day, sorted by date. Includes the null category."""
    return counts.sort_chronologically(
        counts.daily_counts(InputTables(spark, data_dir).articles())
    )


DAILY_TREND_SQL = f"""
WITH {ARTICLES_CTE}
SELECT category, publish_date, count(*) AS count FROM articles GROUP BY ALL ORDER BY publish_date"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per category and month, zero-filling months with no articles."""
    return trends.monthly_trend(_load_daily_counts(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH {ARTICLES_CTE}, series AS (SELECT 0 AS grp, 'month' AS resolution, * FROM categorised)
SELECT * EXCLUDE (grp) FROM {resampled_sql("series")}"""


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per category and year, zero-filling years with no articles."""
    return trends.yearly_trend(_load_daily_counts(spark, data_dir))


YEARLY_TREND_SQL = f"""
WITH {ARTICLES_CTE}, series AS (SELECT 0 AS grp, 'year' AS resolution, * FROM categorised)
SELECT * EXCLUDE (grp) FROM {resampled_sql("series")}"""


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by article count, flagging the first five for the preview."""
    return counts.busiest_days(_load_daily_counts(spark, data_dir)).select(
        "rank",
        "publish_date",
        format_day(F.col("publish_date")).alias("day_label"),
        "count",
        (F.col("rank") <= counts.PREVIEW_DAYS).alias("in_preview"),
    )


_BUSIEST_DAYS_CTE = """
busiest AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, publish_date)::INT AS rank, publish_date,
           count(*) AS count
    FROM categorised GROUP BY publish_date QUALIFY rank <= 10)"""

BUSIEST_DAYS_SQL = f"""
WITH {ARTICLES_CTE}, {_BUSIEST_DAYS_CTE}
SELECT rank, publish_date, publish_date::VARCHAR AS day_label, count, rank <= 5 AS in_preview
FROM busiest"""


def busiest_days_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest days with their top category, mean sentiment and top five words."""
    inputs = InputTables(spark, data_dir)
    return mood.explain_busiest_days(
        inputs.categorised(), inputs.dictionary(), inputs.stopwords()
    )


BUSIEST_DAYS_EXPLAINED_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE}, {_BUSIEST_DAYS_CTE},
on_days AS (SELECT * FROM categorised SEMI JOIN busiest USING (publish_date)),
leads AS (
    SELECT publish_date, category AS lead_category, count(*) AS lead_count
    FROM on_days GROUP BY publish_date, category
    QUALIFY row_number() OVER (PARTITION BY publish_date ORDER BY lead_count DESC, category) = 1),
moods AS (
    SELECT publish_date, avg(sentiment) AS mean_sentiment
    FROM {scored_sql("on_days")} GROUP BY ALL),
commonest AS (
    SELECT publish_date, list(word ORDER BY n DESC, word)[:5] AS top_words
    FROM (SELECT publish_date, word, count(*) AS n FROM {content_words_sql("on_days")} GROUP BY ALL)
    GROUP BY publish_date)
SELECT rank, publish_date, count, lead_category, lead_count, mean_sentiment,
       coalesce(top_words, []) AS top_words
FROM busiest JOIN leads USING (publish_date) JOIN moods USING (publish_date)
LEFT JOIN commonest USING (publish_date)"""


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's yearly share of articles, rank and year-over-year growth."""
    return trends.yearly_shares(_load_daily_counts(spark, data_dir))


CATEGORY_SHARE_BY_YEAR_SQL = f"""
WITH {ARTICLES_CTE},
yearly AS (
    SELECT year(publish_date)::INT AS year, category, count(*) AS count
    FROM categorised GROUP BY ALL)
SELECT y.*, y.count / sum(y.count) OVER (PARTITION BY y.year) AS share,
       rank() OVER (PARTITION BY y.year ORDER BY y.count DESC)::INT AS rank,
       coalesce(p.count, 0) AS previous_count, (y.count - p.count) / p.count AS growth
FROM yearly y LEFT JOIN yearly p ON p.category = y.category AND p.year = y.year - 1"""


def rolling_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts per category with a 7-day rolling mean and running total."""
    return trends.rolling_volume(_load_daily_counts(spark, data_dir))


_GAP_FILLED_DAYS_CTE = """
every_day AS (
    SELECT category, publish_date, count(record_id) AS count
    FROM (
        SELECT category, unnest(generate_series(
            min(publish_date), max(publish_date), INTERVAL 1 DAY))::DATE AS publish_date
        FROM categorised GROUP BY category)
    LEFT JOIN categorised USING (category, publish_date) GROUP BY ALL)"""

ROLLING_DAILY_VOLUME_SQL = f"""
WITH {ARTICLES_CTE}, {_GAP_FILLED_DAYS_CTE}
SELECT *, avg(count) OVER (series ROWS 6 PRECEDING) AS mean_7d,
       sum(count) OVER series::BIGINT AS running_total
FROM every_day WINDOW series AS (PARTITION BY category ORDER BY publish_date)"""


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a category's article count spikes above its trailing 28-day baseline."""
    return trends.detect_volume_spikes(_load_daily_counts(spark, data_dir))


VOLUME_SPIKE_DAYS_SQL = f"""
WITH {ARTICLES_CTE}, {_GAP_FILLED_DAYS_CTE},
baselines AS (
    SELECT *, count(*) OVER before AS days, sum(count) OVER before AS total,
           sum(count * count) OVER before AS squares, avg(count) OVER before AS baseline_mean,
           stddev_pop(count) OVER before AS baseline_sd
    FROM every_day
    WINDOW before AS (
        PARTITION BY category ORDER BY publish_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT category, publish_date, count, baseline_mean, baseline_sd FROM baselines
WHERE days = 28 AND count >= 3 AND 28 * count > total
  AND (28 * count - total) * (28 * count - total) > 9 * (28 * squares - total * total)"""
