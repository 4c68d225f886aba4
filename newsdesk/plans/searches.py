"""Relevance ranking and mention trends for editors' saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import search
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    ARTICLES_CTE,
    LEXICON_CTE,
    content_words_sql,
    scored_sql,
)

# Defines `wanted`: the distinct query terms of each saved search.
SEARCH_WORDS_CTE = f"""
wanted AS (
    SELECT DISTINCT search_id, word FROM {content_words_sql("saved_searches", "query_text")})"""


def matches_sql(relation: str) -> str:
    """Build a subquery joining each record to the searches whose terms are all in its headline."""
    return f"""(
    SELECT * FROM {relation} JOIN (
        SELECT search_id, record_id FROM {content_words_sql(relation)} JOIN wanted w USING (word)
        GROUP BY search_id, record_id
        HAVING count(DISTINCT word) = (SELECT count(*) FROM wanted WHERE search_id = w.search_id)
    ) USING (record_id))"""


def headline_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles for each saved search, ranked by BM25."""
    inputs = InputTables(spark, data_dir)
    searches = inputs.table("saved_searches")
    return search.rank_by_bm25(inputs.articles(), searches, inputs.stopwords())


HEADLINE_SEARCH_SQL = f"""
WITH {ARTICLES_CTE}, {SEARCH_WORDS_CTE},
postings AS (
    SELECT record_id, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY record_id) AS n,
           count(*) OVER (PARTITION BY word) AS d, (SELECT count(*) FROM articles) AS total,
           sum(count(*)) OVER () / (SELECT count(*) FROM articles) AS m
    FROM {content_words_sql("articles")} GROUP BY record_id, word),
scores AS (
    SELECT search_id, record_id,
           sum(ln(1 + (total - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n / m)))
               AS score
    FROM postings JOIN wanted USING (word) GROUP BY ALL)
SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id ORDER BY round(score, 6) DESC, record_id)::INT AS rank,
       record_id, headline, score
FROM scores JOIN articles USING (record_id) QUALIFY rank <= 10"""


def search_mention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly count, share and mean sentiment of headlines matching each search."""
    inputs = InputTables(spark, data_dir)
    return search.mention_trend(
        inputs.articles(),
        inputs.table("saved_searches"),
        inputs.stopwords(),
        inputs.dictionary(),
    )


SEARCH_MENTION_TREND_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE}, {SEARCH_WORDS_CTE},
monthly AS (
    SELECT record_id, headline, last_day(publish_date) AS month_end,
           count(*) OVER (PARTITION BY month_end) AS month_articles
    FROM articles),
mentioning AS {matches_sql("monthly")}
SELECT search_id, month_end, count(*) AS mentions, count(*) / max(month_articles) AS share,
       avg(sentiment) AS mean_sentiment
FROM {scored_sql("mentioning")} GROUP BY ALL"""
