"""Queries for each stage of headline sentiment scoring and for alternative scorers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import scorers, sentiment
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    LEXICON_CTE,
    hits_sql,
    label_sql,
    scored_sql,
    tokens_sql,
)


def _hit_rows_sql(valence_col: str) -> str:
    return f"""
WITH {LEXICON_CTE}
SELECT record_id, position, token, {valence_col} AS valence
FROM news_records JOIN {hits_sql("news_records")} USING (headline)"""


def sentiment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each headline into the tokens used for sentiment scoring."""
    return sentiment.sentiment_tokens(InputTables(spark, data_dir).headlines())


SENTIMENT_TOKENS_SQL = (
    f"SELECT record_id, position, token FROM {tokens_sql('news_records')}"
)


def token_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment-bearing tokens with their base valence from the lexicon."""
    inputs = InputTables(spark, data_dir)
    return sentiment.token_valence(inputs.headlines(), inputs.dictionary())


TOKEN_VALENCE_SQL = _hit_rows_sql("base")


def modified_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token valences adjusted for all-caps emphasis, boosters, dampeners and negators."""
    inputs = InputTables(spark, data_dir)
    return sentiment.modified_valence(inputs.headlines(), inputs.dictionary())


MODIFIED_VALENCE_SQL = _hit_rows_sql("modified")


def contextual_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentiment-bearing token's final contribution to its headline's score."""
    inputs = InputTables(spark, data_dir)
    return sentiment.contextual_valence(inputs.headlines(), inputs.dictionary())


CONTEXTUAL_VALENCE_SQL = _hit_rows_sql("contextual")


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment score and label for each record."""
    inputs = InputTables(spark, data_dir)
    return sentiment.sentiment_score(inputs.headlines(), inputs.dictionary()).drop(
        "headline"
    )


HEADLINE_SENTIMENT_SQL = f"""
WITH {LEXICON_CTE} SELECT record_id, sentiment, sentiment_label FROM {scored_sql("news_records")}"""


def custom_scorer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each record with a custom Python scorer that sums word valences."""
    inputs = InputTables(spark, data_dir)
    scorer_factory = scorers.make_word_sum_scorer(inputs.lexicon())
    return sentiment.apply_text_scorer(inputs.headlines(), scorer_factory).drop(
        "headline"
    )


_WORD_SUMS_CTE = """
word_sums AS (
    SELECT record_id, round(greatest(-1, least(1, coalesce(sum(valence), 0) / 4)), 4) AS word_sum
    FROM (
        SELECT record_id, unnest(string_split(lower(coalesce(headline, '')), ' ')) AS token
        FROM news_records)
    LEFT JOIN lexicon USING (token) GROUP BY record_id)"""

CUSTOM_SCORER_SENTIMENT_SQL = f"""
WITH {LEXICON_CTE}, {_WORD_SUMS_CTE}
SELECT record_id, word_sum AS sentiment, {label_sql("word_sum")} AS sentiment_label
FROM word_sums"""


def scorer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headlines whose scores differ between the word-sum scorer and the built-in rules."""
    inputs = InputTables(spark, data_dir)
    word_sum_scorer = partial(scorers.word_sum_score, lexicon=inputs.lexicon())
    return scorers.compare_scorers(
        inputs.records(), inputs.dictionary(), word_sum_scorer
    )


SCORER_DIFFERENCES_SQL = f"""
WITH {LEXICON_CTE}, {_WORD_SUMS_CTE}
SELECT headline, count(*) AS records, word_sum AS other_sentiment,
       {label_sql("word_sum")} AS other_label, sentiment, sentiment_label,
       round(sentiment - word_sum, 4) AS difference, sentiment_label <> other_label AS label_changes
FROM {scored_sql("news_records")} JOIN word_sums USING (record_id)
WHERE sentiment <> word_sum GROUP BY headline, word_sum, sentiment, sentiment_label"""
