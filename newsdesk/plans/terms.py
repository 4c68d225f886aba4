"""Query plans for headline tokenization, term counts, collocations and word clouds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import terms, words
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    ARTICLES_CTE,
    WORD_CLOUD_CTE,
    LEXICON_CTE,
    content_words_sql,
    scored_sql,
    words_sql,
)

_GLOBAL_CLOUD_CTE = f"""{ARTICLES_CTE},
corpus AS (SELECT 0 AS grp, record_id, headline FROM categorised), {WORD_CLOUD_CTE}"""


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each headline into words with their positions."""
    return words.word_tokens(InputTables(spark, data_dir).headlines())


WORD_TOKENS_SQL = (
    f"SELECT record_id, position, spelling AS word FROM {words_sql('news_records')}"
)


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each headline and remove stop words."""
    inputs = InputTables(spark, data_dir)
    return words.content_words(inputs.headlines(), inputs.stopwords())


CONTENT_WORDS_SQL = f"""
SELECT record_id, position, spelling, word FROM {content_words_sql("news_records")}"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-word terms, merging case variants and plurals."""
    inputs = InputTables(spark, data_dir)
    spelling_counts = terms.word_spelling_counts(
        inputs.categorised(), inputs.stopwords()
    )
    return terms.term_counts(spelling_counts).select("term", "count")


TERM_COUNTS_SQL = (
    f"WITH {_GLOBAL_CLOUD_CTE} SELECT term, count FROM terms WHERE second_word IS NULL"
)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that qualify as collocations."""
    inputs = InputTables(spark, data_dir)
    return terms.collocations(
        terms.spelling_counts(inputs.categorised(), inputs.stopwords())
    )


COLLOCATIONS_SQL = f"""
WITH {_GLOBAL_CLOUD_CTE}
SELECT term, c AS count, a AS first_count, b AS second_count, score FROM phrases"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top word cloud terms across all headlines."""
    inputs = InputTables(spark, data_dir)
    return terms.top_terms(inputs.categorised(), inputs.stopwords())


TOP_TERMS_SQL = (
    f"WITH {_GLOBAL_CLOUD_CTE} SELECT * EXCLUDE (grp) FROM cloud WHERE rank <= 200"
)


def top_terms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top word cloud terms for each category."""
    inputs = InputTables(spark, data_dir)
    return terms.top_terms(inputs.categorised(), inputs.stopwords(), by=["category"])


TOP_TERMS_BY_CATEGORY_SQL = f"""
WITH {ARTICLES_CTE}, corpus AS (SELECT category AS grp, record_id, headline FROM categorised), {WORD_CLOUD_CTE}
SELECT grp AS category, * EXCLUDE (grp) FROM cloud WHERE rank <= 200"""


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top word cloud terms for each sentiment label (positive, neutral, negative)."""
    inputs = InputTables(spark, data_dir)
    return terms.top_terms(inputs.scored(), inputs.stopwords(), by=["sentiment_label"])


TOP_TERMS_BY_SENTIMENT_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE},
corpus AS (SELECT sentiment_label AS grp, record_id, headline FROM {scored_sql("categorised")}),
{WORD_CLOUD_CTE}
SELECT grp AS sentiment_label, * EXCLUDE (grp) FROM cloud WHERE rank <= 200"""
