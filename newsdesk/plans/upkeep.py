"""Query plans for warehouse maintenance: feed profiling, load checks, backfills and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.jobs import checks, corrections, repair
from newsdesk.operators.articles import classify_dates
from newsdesk.operators.quality import profile_feed_quality
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    ARTICLES_CTE,
    LEXICON_CTE,
    parse_date_sql,
    scored_sql,
)
from newsdesk.schemas import RAW_NEWS
from newsdesk.storage.scratch import materialize, make_scratch_path


def publish_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record's date format and flag whether the standard load keeps the record."""
    records = InputTables(spark, data_dir).records().select("record_id", "date_text")
    return classify_dates(records).drop("date_text")


_PARSED_DATES_CTE = rf"""
forms AS (
    SELECT record_id, category, {parse_date_sql("date_text")}::TIMESTAMP AS plain,
           CASE WHEN regexp_full_match(date_text, '.{{10}} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN {parse_date_sql("date_text[:10]")} + try_cast(date_text[12:] AS TIME) END AS timed,
           CASE WHEN regexp_full_match(date_text, '../../....') THEN
               {parse_date_sql("concat_ws('-', date_text[7:], date_text[:2], date_text[4:5])")}::TIMESTAMP
           END AS slashed
    FROM news_records),
parsed AS (SELECT *, coalesce(plain, timed, slashed) AS published_at FROM forms)"""

PUBLISH_DATE_PARSING_SQL = f"""
WITH {_PARSED_DATES_CTE}
SELECT record_id,
       CASE WHEN plain IS NOT NULL THEN 'day' WHEN timed IS NOT NULL THEN 'day_time'
            WHEN slashed IS NOT NULL THEN 'slashed' END AS date_form,
       published_at, published_at::DATE AS publish_date,
       published_at::DATE::TIMESTAMP AS day_start, plain IS NOT NULL AS kept
FROM parsed"""


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, incomplete, late and redelivered records by month received."""
    return profile_feed_quality(InputTables(spark, data_dir).records())


FEED_QUALITY_PROFILE_SQL = f"""
WITH {ARTICLES_CTE},
judged AS (
    SELECT *, publish_date IS NOT NULL AS is_kept,
           link IS NOT NULL AND record_id > min(record_id) OVER (PARTITION BY link) AS again
    FROM dated)
SELECT last_day(received_at::DATE) AS month_end, count(*) AS records,
       count(*) FILTER (date_text IS NULL) AS missing_dates,
       count(*) FILTER (date_text IS NOT NULL AND NOT is_kept) AS bad_dates,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND category IS NULL) AS no_category,
       count(*) FILTER (is_kept AND coalesce(headline, '') = '') AS no_headline,
       count(*) FILTER (received_at::DATE - publish_date > 7) AS late,
       count(*) FILTER (is_kept AND again) AS redelivered
FROM judged GROUP BY ALL"""


def warehouse_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then count each table's rows and list the ten largest categories."""
    return checks.load_check(InputTables(spark, data_dir).load_warehouse())


WAREHOUSE_LOAD_CHECK_SQL = f"""
WITH {ARTICLES_CTE}
SELECT 'row_count' AS section, unnest(['raw_news', 'sentiment_news', 'category_stats']) AS name,
       unnest([count(*), count(*), count(DISTINCT category)]) AS count, NULL::INT AS rank
FROM articles
UNION ALL
SELECT 'top_category', category, count(*),
       row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank
FROM categorised GROUP BY category QUALIFY rank <= 10"""


def year_backfill(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Load the warehouse, backfill one year accepting all date formats, and compare row counts."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.load_warehouse()

    def count_stored_articles(name: str) -> DataFrame:
        articles = warehouse.read_table(RAW_NEWS).withColumn(
            "year", F.year("publish_date")
        )
        return articles.groupBy("year", "category").agg(F.count("*").alias(name))

    counts_before = materialize(count_stored_articles("count_before"))
    repair.backfill_year(inputs.records(), inputs.dictionary(), warehouse, year)
    return (
        counts_before.unionByName(
            count_stored_articles("count_after"), allowMissingColumns=True
        )
        .fillna(0, ["count_before", "count_after"])
        .groupBy("year", "category")
        .agg(*(F.sum(name).alias(name) for name in ("count_before", "count_after")))
    )


YEAR_BACKFILL_SQL = f"""
WITH {_PARSED_DATES_CTE}
SELECT year(published_at)::INT AS year, category, count(plain) AS count_before,
       count(*) AS count_after
FROM parsed WHERE plain IS NOT NULL OR year(published_at) = 2022 GROUP BY ALL"""


def rescore_after_lexicon_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, apply the lexicon updates, and return articles whose score changed."""
    inputs = InputTables(spark, data_dir)
    score_changes = repair.apply_lexicon_updates(
        inputs.load_warehouse(keep_record_ids=True),
        inputs.lexicon(),
        inputs.table("lexicon_updates"),
        make_scratch_path(spark, "updated_lexicon"),
        inputs.table("rule_words"),
    )
    return score_changes.select(
        "record_id", "old_sentiment", "new_sentiment", "old_label", "new_label"
    )


RESCORED_ARTICLES_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE},
changes AS (
    SELECT token, valence FROM lexicon_updates WHERE token <> ''
    QUALIFY update_id = max(update_id) OVER (PARTITION BY token)),
new_lexicon AS (
    SELECT token, valence FROM lexicon ANTI JOIN changes USING (token)
    UNION ALL SELECT * FROM changes WHERE isfinite(valence))
SELECT record_id, o.sentiment AS old_sentiment, n.sentiment AS new_sentiment,
       o.sentiment_label AS old_label, n.sentiment_label AS new_label
FROM {scored_sql("articles")} o JOIN {scored_sql("articles", "new_lexicon")} n USING (record_id)
WHERE o.sentiment <> n.sentiment"""


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest record per link, merge in the edits, and return the current articles."""
    inputs = InputTables(spark, data_dir)
    root = make_scratch_path(spark, "articles")
    current_articles = corrections.CurrentArticles(spark, root, inputs.dictionary())
    current_articles.start_from(inputs.records())
    current_articles.merge("all", inputs.table("news_edits"))
    return current_articles.read()


_VERSIONS_CTE = """
starting AS (
    SELECT link, headline, category, date_text FROM news_records WHERE link IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY link)),
deciding AS (
    SELECT * FROM news_edits WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY edited_at DESC, edit_id DESC) = 1),
final AS (
    SELECT *, NULL::BIGINT AS edit_id FROM starting ANTI JOIN deciding USING (link)
    UNION ALL
    SELECT link, headline, category, date_text, edit_id
    FROM deciding WHERE edit_kind <> 'withdraw')"""

CURRENT_ARTICLES_SQL = f"""
WITH {LEXICON_CTE}, {_VERSIONS_CTE}
SELECT link, headline, category, {parse_date_sql("date_text")} AS publish_date, sentiment, sentiment_label,
       edit_id
FROM {scored_sql("final")} WHERE publish_date IS NOT NULL"""


def category_stats_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store link counts per category, apply the edits to them, and report the changes."""
    inputs = InputTables(spark, data_dir)
    return corrections.update_category_stats(
        inputs.records(), inputs.table("news_edits"), make_scratch_path(spark, "stats")
    )


CATEGORY_STATS_AFTER_EDITS_SQL = f"""
WITH {_VERSIONS_CTE},
was AS (SELECT link, category, 1 AS before FROM starting WHERE {parse_date_sql("date_text")} IS NOT NULL),
now AS (SELECT link, category, 1 AS after FROM final WHERE {parse_date_sql("date_text")} IS NOT NULL)
SELECT category, count(before) AS count_before, count(*) FILTER (before IS NULL) AS added,
       count(*) FILTER (after IS NULL) AS removed, count(after) AS count_after
FROM was FULL JOIN now USING (link, category) WHERE category IS NOT NULL GROUP BY ALL"""


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every article version with its validity interval (SCD Type 2)."""
    inputs = InputTables(spark, data_dir)
    return corrections.store_version_history(
        inputs.records(),
        inputs.table("news_edits"),
        make_scratch_path(spark, "history"),
    )


ARTICLE_VERSION_HISTORY_SQL = f"""
WITH {_VERSIONS_CTE},
versions AS (
    SELECT *, false AS withdrawn, NULL::TIMESTAMP AS edited_at, NULL::BIGINT AS edit_id
    FROM starting
    UNION ALL
    SELECT DISTINCT link, headline, category, date_text, false, edited_at, edit_id
    FROM news_edits WHERE edit_kind <> 'withdraw'
    UNION ALL
    SELECT DISTINCT link, NULL, NULL, NULL, true, edited_at, edit_id
    FROM news_edits WHERE edit_kind = 'withdraw'),
changes AS (
    SELECT *, [headline, category, date_text, withdrawn::VARCHAR] AS state
    FROM versions WHERE link IS NOT NULL
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY link ORDER BY edited_at NULLS FIRST, edit_id))
SELECT link, row_number() OVER history::INT AS version, headline, category, date_text, withdrawn,
       edited_at AS valid_from, lead(edited_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY link ORDER BY edited_at NULLS FIRST, edit_id)"""
