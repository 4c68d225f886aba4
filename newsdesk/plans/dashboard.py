"""Dashboard queries for the default settings and for each saved filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.labels import abbreviate, label_colour, label_prefix
from newsdesk.jobs.dashboard import Dashboard, load_snapshot, report, union_panels
from newsdesk.operators import counts, selection, terms, trends
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    ARTICLES_CTE,
    WORD_CLOUD_CTE,
    LEXICON_CTE,
    SELECTED_CTE,
    resampled_sql,
    scored_sql,
)
from newsdesk.storage.scratch import materialize


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return the union of the dashboard's three snapshot datasets."""
    snapshot = load_snapshot(InputTables(spark, data_dir).load_warehouse())
    tagged_dfs = (
        df.select(F.lit(name).alias("frame"), "*")
        for name, df in vars(snapshot).items()
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    ).select("frame", "category", "publish_date", "sentiment_label", "count")


DASHBOARD_SNAPSHOT_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE}
SELECT 'categories' AS frame, category, NULL::DATE AS publish_date,
       NULL::VARCHAR AS sentiment_label, count(*) AS count
FROM categorised GROUP BY category
UNION ALL
SELECT 'trend', category, publish_date, NULL, count(*) FROM articles GROUP BY ALL
UNION ALL
SELECT 'labels', category, NULL, sentiment_label, count(*)
FROM {scored_sql("articles")} GROUP BY ALL"""


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and build the five report panels for all categories at daily resolution."""
    inputs = InputTables(spark, data_dir)
    return union_panels(report(inputs.load_warehouse(), inputs.stopwords()))


_PANELS_CTE = f"""
corpus AS (SELECT grp, record_id, headline FROM shown), {WORD_CLOUD_CTE},
panels AS (
    SELECT grp, 'category' AS panel, category, NULL::VARCHAR AS item, count(*) AS count
    FROM shown GROUP BY grp, category
    UNION ALL
    SELECT grp, 'trend', category, publish_date::VARCHAR, count FROM {resampled_sql("shown")}
    UNION ALL
    SELECT grp, 'sentiment', category, sentiment_label, count(*)
    FROM {scored_sql("shown")} GROUP BY ALL
    UNION ALL
    SELECT grp, 'busiest_day', NULL, publish_date::VARCHAR, count(*)
    FROM shown GROUP BY grp, publish_date
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, publish_date) <= 10
    UNION ALL
    SELECT grp, 'term', NULL, term, count FROM cloud WHERE rank <= 200)"""

DASHBOARD_REPORT_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE},
shown AS (SELECT 0 AS grp, 'day' AS resolution, * FROM categorised), {_PANELS_CTE}
SELECT * EXCLUDE (grp) FROM panels"""


def dashboard_report_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and build the five report panels for each saved filter."""
    inputs = InputTables(spark, data_dir)
    dashboard = Dashboard(inputs.load_warehouse(), inputs.stopwords())
    return union_panels(dashboard.report_per_filter(inputs.filters()), ["filter_id"])


DASHBOARD_REPORT_BY_FILTER_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE}, {SELECTED_CTE},
shown AS (SELECT filter_id AS grp, * FROM selected), {_PANELS_CTE}
SELECT grp AS filter_id, * EXCLUDE (grp) FROM panels"""


def dashboard_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five preview cards shown before a dashboard panel is opened.

    The cards contain the top five categories, the top category's daily series, the sentiment
    label totals, the five busiest days, and the top 30 terms in the first 100 headlines.
    """
    inputs = InputTables(spark, data_dir)
    dashboard = Dashboard(
        inputs.load_warehouse(keep_record_ids=True), inputs.stopwords()
    )
    return union_panels(dashboard.previews())


DASHBOARD_PREVIEWS_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE},
largest AS (
    SELECT category, count(*) AS count FROM categorised GROUP BY ALL
    ORDER BY count DESC, category LIMIT 5),
corpus AS (SELECT 0 AS grp, record_id, headline FROM categorised ORDER BY record_id LIMIT 100),
{WORD_CLOUD_CTE}
SELECT 'category' AS panel, category, NULL::VARCHAR AS item, count FROM largest
UNION ALL
SELECT 'trend', category, publish_date::VARCHAR, count(*) FROM categorised
WHERE category = (SELECT first(category ORDER BY count DESC, category) FROM largest) GROUP BY ALL
UNION ALL
SELECT 'sentiment', NULL, sentiment_label, count(*) FROM {scored_sql("categorised")} GROUP BY ALL
UNION ALL
(SELECT 'busiest_day', NULL, publish_date::VARCHAR, count(*) FROM categorised
 GROUP BY publish_date ORDER BY count(*) DESC, publish_date LIMIT 5)
UNION ALL
SELECT 'term', NULL, term, count FROM cloud WHERE rank <= 30"""


def top_categories_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories per saved filter, with names abbreviated for axis labels."""
    inputs = InputTables(spark, data_dir)
    counts_by_filter = selection.expand_by_filter(
        counts.category_counts(inputs.articles()), inputs.filters()
    )
    return counts.top_categories(counts_by_filter, by=["filter_id"]).select(
        "filter_id",
        "rank",
        "category",
        abbreviate(F.col("category")).alias("short_name"),
        "count",
    )


TOP_CATEGORIES_BY_FILTER_SQL = f"""
WITH {ARTICLES_CTE}, {SELECTED_CTE}
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, category)::INT AS rank,
       category, if(length(category) > 8, left(category, 8) || '..', category) AS short_name,
       count(*) AS count
FROM selected GROUP BY filter_id, category QUALIFY rank <= 5"""


def filter_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts per saved filter and whether it triggers a no-data notice."""
    inputs = InputTables(spark, data_dir)
    category_counts = counts.category_counts(inputs.articles())
    return selection.filter_match_counts(category_counts, inputs.filters())


FILTER_MATCH_COUNTS_SQL = f"""
WITH {ARTICLES_CTE}, {SELECTED_CTE},
unknown AS (
    SELECT filter_id, count(DISTINCT name) AS names
    FROM (SELECT filter_id, unnest(categories) AS name FROM dashboard_filters)
    WHERE name NOT IN (SELECT category FROM categorised) GROUP BY ALL)
SELECT filter_id, count(record_id) AS articles, count(DISTINCT category) AS matched_categories,
       count(record_id) > 0 AS has_rows, coalesce(max(names), 0) AS unknown_names
FROM dashboard_filters LEFT JOIN selected USING (filter_id) LEFT JOIN unknown USING (filter_id)
GROUP BY filter_id"""


def trend_preview_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of each saved filter's first category, at the filter's resolution."""
    inputs = InputTables(spark, data_dir)
    daily_counts = materialize(counts.daily_counts(inputs.categorised()))
    preview_categories = selection.previewed_categories(
        counts.sum_counts(daily_counts, "category"), inputs.filters()
    )
    return trends.resample(
        daily_counts.join(preview_categories, "category"),
        F.col("resolution"),
        ["filter_id"],
    )


TREND_PREVIEW_BY_FILTER_SQL = f"""
WITH {ARTICLES_CTE},
known AS (
    SELECT list(category ORDER BY n DESC, category) AS names
    FROM (SELECT category, count(*) AS n FROM categorised GROUP BY ALL)),
chosen AS (
    SELECT filter_id AS grp, resolution,
           list_filter(coalesce(categories, names), lambda c: list_contains(names, c))[1]
               AS category
    FROM (SELECT *, (SELECT names FROM known) AS names FROM dashboard_filters)),
series AS (SELECT * FROM chosen JOIN categorised USING (category))
SELECT grp AS filter_id, * EXCLUDE (grp) FROM {resampled_sql("series")}"""


def sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per saved filter and sentiment label, adding the short label and colour."""
    inputs = InputTables(spark, data_dir)
    counts_by_filter = selection.expand_by_filter(
        counts.sentiment_by_category(inputs.scored()), inputs.filters()
    )
    label = F.col("sentiment_label")
    return counts.sentiment_totals(counts_by_filter, ["filter_id"]).select(
        "filter_id",
        "sentiment_label",
        label_prefix(label).alias("short_label"),
        label_colour(label).alias("colour"),
        "count",
    )


SENTIMENT_TOTALS_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE}, {SELECTED_CTE}
SELECT filter_id, sentiment_label, left(sentiment_label, 3) AS short_label,
       CASE sentiment_label WHEN 'Positive' THEN 'green' WHEN 'Neutral' THEN 'gray' ELSE 'red' END
           AS colour,
       count(*) AS count
FROM {scored_sql("selected")} GROUP BY ALL"""


def _first_headlines(inputs: InputTables) -> DataFrame:
    articles = inputs.articles().select("record_id", "category", "headline")
    return selection.first_headlines_per_filter(
        articles, inputs.filters(), ["record_id"]
    )


_FIRST_HEADLINES_CTE = """
corpus AS (
    SELECT filter_id AS grp, record_id, headline FROM selected
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY record_id) <= 100)"""


def headline_preview_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the first 100 headlines of each saved filter into one string."""
    return selection.concat_headlines(
        _first_headlines(InputTables(spark, data_dir)), ["filter_id"]
    )


HEADLINE_PREVIEW_TEXT_SQL = f"""
WITH {ARTICLES_CTE}, {SELECTED_CTE}, {_FIRST_HEADLINES_CTE}
SELECT grp AS filter_id, count(*) AS headlines,
       string_agg(coalesce(headline, ''), ' ' ORDER BY record_id) AS preview_text
FROM corpus GROUP BY grp"""


def preview_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 word cloud terms in the first 100 headlines of each saved filter."""
    inputs = InputTables(spark, data_dir)
    first_headlines = _first_headlines(inputs)
    return terms.top_terms(
        first_headlines, inputs.stopwords(), terms.PREVIEW_TERMS, ["filter_id"]
    )


PREVIEW_TERMS_SQL = f"""
WITH {ARTICLES_CTE}, {SELECTED_CTE}, {_FIRST_HEADLINES_CTE}, {WORD_CLOUD_CTE}
SELECT grp AS filter_id, * EXCLUDE (grp) FROM cloud WHERE rank <= 30"""
