"""Word tokenization into rows or arrays, with optional stop word removal.

``stopwords`` is always a DataFrame with a ``word`` column. Matching is case-insensitive, and null
or duplicate entries have no effect. A *content word* is a lowercased word that is not a stop word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.text import lowercase_words, split_words, with_next_words
from newsdesk.operators.columns import with_column_once
from newsdesk.operators.joins import broadcast_if_small
from newsdesk.operators.lookup import WordSet


def normalise_stopwords(stopwords: DataFrame) -> DataFrame:
    """Lowercase the stop words for case-insensitive matching."""
    return stopwords.select(F.lower("word").alias("word"))


def word_tokens(df: DataFrame, text_col: str = "headline") -> DataFrame:
    """Replace the text with one row per ``word``, in original case, with a 1-based ``position``."""
    return (
        df.select(
            "*", F.posexplode(split_words(F.col(text_col))).alias("position", "word")
        )
        .withColumn("position", F.col("position") + 1)
        .drop(text_col)
    )


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop stop words and lowercase ``word``, keeping its original form in ``spelling``."""
    other_cols = [name for name in tokens.columns if name != "word"]
    return (
        tokens.withColumnRenamed("word", "spelling")
        .withColumn("word", F.lower("spelling"))
        .join(broadcast_if_small(normalise_stopwords(stopwords)), "word", "left_anti")
        .select(*other_cols, "spelling", "word")
    )


def content_words(
    df: DataFrame, stopwords: DataFrame, text_col: str = "headline"
) -> DataFrame:
    """Return one row per content word. Removed stop words leave gaps in ``position``."""
    return remove_stopwords(word_tokens(df, text_col), stopwords)


def word_counts(
    df: DataFrame,
    stopwords: DataFrame,
    by: Sequence[str] = (),
    text_col: str = "headline",
) -> DataFrame:
    """Count the occurrences of each content ``word`` per group."""
    return (
        content_words(df.select(*by, text_col), stopwords, text_col)
        .groupBy(*by, "word")
        .count()
    )


def with_lower_words(df: DataFrame, text_col: str = "headline") -> DataFrame:
    """Add ``words``, an array of all the text's words in lowercase."""
    return df.withColumn("words", lowercase_words(split_words(F.col(text_col))))


def with_word_list(
    df: DataFrame, stopwords: DataFrame, text_col: str = "headline"
) -> DataFrame:
    """Add ``words``, an array of the text's content words in their original order."""
    filtered = WordSet(normalise_stopwords(stopwords)).drop(
        with_lower_words(df, text_col), "words"
    )
    return with_column_once(filtered, "words", F.col("words"))


def with_word_set(
    df: DataFrame, stopwords: DataFrame, text_col: str = "headline"
) -> DataFrame:
    """Add ``words``, a sorted array of the text's distinct content words."""
    distinct_words = F.sort_array(F.array_distinct("words"))
    return with_word_list(df, stopwords, text_col).withColumn("words", distinct_words)


def with_article_words(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add ``words``, the content words of the headline followed by those of the short description."""
    with_text = articles.withColumn(
        "_text", F.concat_ws(" ", "headline", "short_description")
    )
    return with_word_list(with_text, stopwords, "_text").drop("_text")


def content_ngrams(
    df: DataFrame, stopwords: DataFrame, length: int, text_col: str = "headline"
) -> DataFrame:
    """Return one row per n-gram of ``length`` adjacent content words, as the array ``run``."""
    word_cols = [f"_word{offset}" for offset in range(length)]
    other_cols = [name for name in df.columns if name != text_col]
    return (
        WordSet(normalise_stopwords(stopwords))
        .blank_out(with_lower_words(df, text_col), "words")
        .select(
            *other_cols,
            F.inline(with_next_words(F.col("words"), length - 1)).alias(*word_cols),
        )
        .dropna(subset=word_cols)
        .select(*other_cols, F.array(*word_cols).alias("run"))
    )
