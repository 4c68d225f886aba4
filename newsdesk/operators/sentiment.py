"""Sentiment analysis: tokenization, the valence of each lexicon hit, and the final score.

Every operator preserves the other input columns. The rules are evaluated per row in the JVM, so
scoring needs no key, shuffle or state, regardless of how often a headline is duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.labels import sentiment_label
from newsdesk.functions.text import (
    to_string_or_empty,
    lowercase_words,
    shouts,
    split_tokens,
)
from newsdesk.functions.valence import TokenContext, compound_score, exact_sum
from newsdesk.operators.columns import with_column_once
from newsdesk.operators.lexicon import SentimentDictionary

TextScorer = Callable[[str], float | None]
_ValenceRule = Callable[[TokenContext, Column], Column]

_CONTEXT_COLUMNS = ("_tokens", "_words", "_entries", "_all_shout", "_but_index")


def sentiment_tokens(df: DataFrame, text_col: str = "headline") -> DataFrame:
    """Explode the text into one row per token with a 1-based ``position``, dropping the text."""
    return (
        df.select(
            "*", F.posexplode(split_tokens(F.col(text_col))).alias("position", "token")
        )
        .withColumn("position", F.col("position") + 1)
        .drop(text_col)
    )


def token_valence(
    df: DataFrame, dictionary: SentimentDictionary, text_col: str = "headline"
) -> DataFrame:
    """Return one ``(position, token, valence)`` row per lexicon hit, with its raw valence."""
    return _explode_hits(df, dictionary, text_col, TokenContext.dictionary_valence)


def modified_valence(
    df: DataFrame, dictionary: SentimentDictionary, text_col: str = "headline"
) -> DataFrame:
    """Return the lexicon hits adjusted for capitalization, boosters, dampeners and negators."""
    return _explode_hits(df, dictionary, text_col, TokenContext.modified_valence)


def contextual_valence(
    df: DataFrame, dictionary: SentimentDictionary, text_col: str = "headline"
) -> DataFrame:
    """Return the lexicon hits with their final contribution to the text's score."""
    return _explode_hits(df, dictionary, text_col, TokenContext.contextual_valence)


def sentiment_score(
    df: DataFrame, dictionary: SentimentDictionary, text_col: str = "headline"
) -> DataFrame:
    """Add ``sentiment`` in [-1, 1] and ``sentiment_label``. Null text or no hits scores 0."""
    return _with_score(_with_context_columns(df, dictionary, text_col), text_col).drop(
        *_CONTEXT_COLUMNS
    )


def explain_score(
    df: DataFrame, dictionary: SentimentDictionary, text_col: str = "headline"
) -> DataFrame:
    """Add the ``sentiment_score`` columns, a ``tokens`` count and the lowercase ``hit_words``."""
    context = _token_context()
    hit_words = F.filter(context.words, lambda _, index: context.is_hit(index))
    return (
        _with_score(_with_context_columns(df, dictionary, text_col), text_col)
        .withColumns({"tokens": F.size(context.tokens), "hit_words": hit_words})
        .drop(*_CONTEXT_COLUMNS)
    )


def apply_text_scorer(
    df: DataFrame, make_scorer: Callable[[], TextScorer], text_col: str = "headline"
) -> DataFrame:
    """Add ``sentiment`` and ``sentiment_label`` using a custom scorer.

    ``make_scorer`` runs once per task and returns a function that maps text to a score. Null text
    is passed as an empty string, and a null or NaN score is labelled Neutral.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()
        for texts in batches:
            yield texts.map(scorer).astype("float64")

    scored = df.withColumn("sentiment", score(to_string_or_empty(F.col(text_col))))
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment")))


def _with_context_columns(
    df: DataFrame, dictionary: SentimentDictionary, text_col: str
) -> DataFrame:
    """Add the context columns that the valence rules read, each computed once per row."""
    tokenized = df.withColumn("_tokens", split_tokens(F.col(text_col))).withColumn(
        "_words", lowercase_words(F.col("_tokens"))
    )
    return dictionary.attach(tokenized, "_words", "_entries").withColumns(
        {
            "_all_shout": F.forall("_tokens", shouts),
            "_but_index": F.array_position("_words", "but") - 1,
        }
    )


def _token_context() -> TokenContext:
    return TokenContext(*map(F.col, _CONTEXT_COLUMNS))


def _map_hits(context: TokenContext, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the index of each lexicon hit and return the results as an array."""
    return F.array_compact(
        F.transform(
            context.entries, lambda _, index: F.when(context.is_hit(index), func(index))
        )
    )


@lru_cache(maxsize=16)
def _build_cached(_application: SparkContext, build: Callable, argument: Hashable):
    """Cache ``build(argument)`` per application, as the rules take hundreds of JVM calls to build."""
    return build(argument)


def _inline_hits(rule: _ValenceRule) -> Column:
    context = _token_context()

    def build_hit_struct(index: Column) -> Column:
        return F.struct(index + 1, F.get(context.tokens, index), rule(context, index))

    return F.inline(_map_hits(context, build_hit_struct)).alias(
        "position", "token", "valence"
    )


def _explode_hits(
    df: DataFrame, dictionary: SentimentDictionary, text_col: str, rule: _ValenceRule
) -> DataFrame:
    other_cols = [name for name in df.columns if name != text_col]
    hit_rows = _build_cached(df.sparkSession.sparkContext, _inline_hits, rule)
    return _with_context_columns(df, dictionary, text_col).select(*other_cols, hit_rows)


def _build_score_columns(text_col: str) -> tuple[Column, Column, Column]:
    context = _token_context()
    return (
        exact_sum(_map_hits(context, context.contextual_valence)),
        compound_score(F.col("_total"), F.col(text_col)),
        sentiment_label(F.col("sentiment")),
    )


def _with_score(context_df: DataFrame, text_col: str) -> DataFrame:
    total, score, label = _build_cached(
        context_df.sparkSession.sparkContext, _build_score_columns, text_col
    )
    scored = with_column_once(
        with_column_once(context_df, "_total", total), "sentiment", score
    )
    return scored.withColumn("sentiment_label", label).drop("_total")
