"""Reader ratings of headlines and their agreement with the dictionary's sentiment labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.labels import (
    LABELS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    sentiment_label,
)
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.sentiment import sentiment_score

# Valid ratings are in [-MAX_RATING, MAX_RATING]. A mean rating with an absolute value of at least
# READER_THRESHOLD is labeled Positive or Negative.
MAX_RATING = 4
READER_THRESHOLD = 0.5


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(record_id, mean_rating)``, ignoring out-of-range ratings and duplicate rows."""
    return (
        ratings.where(F.col("rating").between(-MAX_RATING, MAX_RATING))
        .select("record_id", "rater_id", "rating")
        .distinct()
        .groupBy("record_id")
        .agg(F.avg("rating").alias("mean_rating"))
    )


def rated_headlines(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``(record_id, headline, mean_rating)`` for records that have a valid rating."""
    return records.select("record_id", "headline").join(
        mean_ratings(ratings), "record_id"
    )


def rating_agreement(
    rated: DataFrame,
    dictionary: SentimentDictionary,
    thresholds_pct: Sequence[int] = (5, 10, 25, 50),
) -> DataFrame:
    """Build a dense confusion matrix of reader vs. dictionary labels for each label threshold."""
    rating = F.col("mean_rating")
    reader_label = (
        F.when(rating >= READER_THRESHOLD, POSITIVE)
        .when(rating <= -READER_THRESHOLD, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    exploded_thresholds = F.explode(F.lit(list(thresholds_pct))).alias("threshold_pct")
    predicted_label = sentiment_label(F.col("sentiment"), F.col("threshold_pct") / 100)
    observed = (
        sentiment_score(rated, dictionary)
        .select(reader_label.alias("reader_label"), "sentiment", exploded_thresholds)
        .select(
            "threshold_pct", "reader_label", predicted_label.alias("sentiment_label")
        )
        .withColumn("records", F.lit(1))
    )
    zero_counts = (
        rated.sparkSession.range(1)
        .select(exploded_thresholds)
        .withColumn("reader_label", F.explode(F.lit(list(LABELS))))
        .withColumn("sentiment_label", F.explode(F.lit(list(LABELS))))
        .withColumn("records", F.lit(0))
    )
    return (
        observed.unionByName(zero_counts)
        .groupBy("threshold_pct", "reader_label", "sentiment_label")
        .agg(F.sum("records").alias("records"))
    )
