"""Alternative scorers for ``apply_text_scorer``, and comparison against the built-in scorer."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.labels import sentiment_label
from newsdesk.functions.text import to_string_or_empty
from newsdesk.functions.valence import SCORE_DECIMALS
from newsdesk.operators.columns import with_column_once
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.lookup import WordTable
from newsdesk.operators.sentiment import TextScorer, sentiment_score
from newsdesk.storage.scratch import store_scratch

# The sum of valences at which the baseline score saturates at 1.
FULL_SCALE = 4.0


def word_sum_score(
    df: DataFrame, lexicon: DataFrame, text_col: str = "headline"
) -> DataFrame:
    """Add a baseline ``sentiment`` without context rules, and its ``sentiment_label``.

    The text is lowercased and split on spaces. The token valences are summed, divided by
    ``FULL_SCALE`` and clamped to [-1, 1].
    """
    valences = WordTable(lexicon.select("token", "valence").toDF("word", "value"))
    tokenized = df.withColumn(
        "_pieces", F.split(F.lower(to_string_or_empty(F.col(text_col))), " ")
    )
    total = F.aggregate(
        F.array_compact("_valences"), F.lit(0.0), lambda acc, x: acc + x
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), total / FULL_SCALE))
    score = F.round(clamped, SCORE_DECIMALS)
    return (
        with_column_once(
            valences.attach(tokenized, "_pieces", "_valences"), "sentiment", score
        )
        .withColumn("sentiment_label", sentiment_label(F.col("sentiment")))
        .drop("_pieces", "_valences")
    )


def make_word_sum_scorer(lexicon: DataFrame) -> Callable[[], TextScorer]:
    """Return a factory for a Python scorer equivalent to ``word_sum_score``.

    The lexicon is written to shared scratch storage and distributed to executors with
    ``SparkContext.addFile``. Other scorers that need a lookup table can follow this pattern.
    """
    paths = store_scratch(
        lexicon.select("token", "valence"), "scorer_lexicon"
    ).inputFiles()
    for path in paths:
        lexicon.sparkSession.sparkContext.addFile(path)
    filenames = [path.rpartition("/")[2] for path in paths]

    def make_scorer() -> TextScorer:
        valences = {}
        for filename in filenames:
            valences.update(
                zip(*pq.read_table(SparkFiles.get(filename)).to_pydict().values())
            )

        def score(text: str) -> float:
            total = math.fsum(
                valences.get(token, 0.0) for token in text.lower().split(" ")
            )
            return round(max(-1.0, min(1.0, total / FULL_SCALE)), SCORE_DECIMALS) + 0.0

        return score

    return make_scorer


def make_nltk_scorer() -> Callable[[], TextScorer]:
    """Return a factory for a scorer that uses NLTK's VADER compound score.

    Executors need the nltk package and its ``vader_lexicon`` data.
    """
    try:
        from nltk.sentiment.vader import SentimentIntensityAnalyzer
    except ImportError as error:
        raise ImportError("nltk_scorer needs the optional nltk package") from error

    def make_scorer() -> TextScorer:
        analyzer = SentimentIntensityAnalyzer()
        return lambda text: analyzer.polarity_scores(text)["compound"]

    return make_scorer


def compare_scorers(
    records: DataFrame,
    dictionary: SentimentDictionary,
    other_scorer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the headlines that another scorer scores differently, to assess a migration's impact.

    ``other_scorer`` must add ``sentiment`` and ``sentiment_label`` to a DataFrame. Each distinct
    headline is scored once, and ``records`` holds the number of records that share it.
    """
    headlines = records.groupBy("headline").agg(F.count("*").alias("records"))
    other_scores = other_scorer(headlines).withColumnsRenamed(
        {"sentiment": "other_sentiment", "sentiment_label": "other_label"}
    )
    difference = F.round(F.col("sentiment") - F.col("other_sentiment"), SCORE_DECIMALS)
    return (
        sentiment_score(other_scores, dictionary)
        .withColumn("difference", difference)
        .where(~F.col("difference").eqNullSafe(0))
        .withColumn("label_changes", F.col("sentiment_label") != F.col("other_label"))
    )
