"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import estimates
from newsdesk.operators.articles import select_articles
from newsdesk.operators.words import content_words
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import ARTICLES_CTE, LEXICON_CTE, scored_sql
from newsdesk.storage.scratch import store_scratch


def _words(inputs: InputTables) -> DataFrame:
    return content_words(select_articles(inputs.categorised()), inputs.stopwords())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find words with a relative frequency of at least 0.5% in a category."""
    return estimates.frequent_words(_words(InputTables(spark, data_dir)), ["category"])


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per category and year, then estimate distinct word counts per saved filter."""
    inputs = InputTables(spark, data_dir)
    sketches = estimates.vocabulary_sketches(_words(inputs))
    stored_sketches = store_scratch(sketches, "vocabulary_sketches")
    return estimates.vocabulary_size_per_filter(stored_sketches, inputs.filters())


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5th, 25th, 50th, 75th and 95th sentiment score percentiles per category."""
    return estimates.sentiment_quantiles(InputTables(spark, data_dir).scored())


SENTIMENT_QUANTILES_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE},
ordered AS (
    SELECT category, list(sentiment ORDER BY sentiment) AS scores
    FROM {scored_sql("categorised")} GROUP BY category)
SELECT category, "percent", length(scores) AS articles,
       scores[(length(scores) * "percent" + 99) // 100] AS sentiment
FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS "percent" FROM ordered)"""


def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the label distribution from a random sample of 1,000 articles per category."""
    inputs = InputTables(spark, data_dir)
    return estimates.sampled_label_shares(inputs.categorised(), inputs.dictionary())
