"""Predict reader ratings for headlines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.models.holdout import TEST, TRAIN, filter_by_role, with_split_role
from newsdesk.models.ridge import fit_word_weights
from newsdesk.operators.joins import join_side_table
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.ratings import MAX_RATING, mean_ratings
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.operators.words import with_lower_words
from newsdesk.storage.scratch import materialize, staged

log = logging.getLogger(__name__)

# Shrinks each word's weight towards 0, as if this many extra headlines had shown it has no effect.
L2_PENALTY = 8.0


def train_rating_model(train_df: DataFrame, model_path: str) -> None:
    """Fit a model to ``(record_id, sentiment, words, mean_rating)`` and save it to a new directory.

    A linear regression on the dictionary's sentiment score captures negation and emphasis. A ridge
    regression of its residuals on all words then corrects for missing or inaccurate dictionary
    entries. Each stage is saved as a table.
    """
    slope = F.zeroifnull(F.regr_slope("mean_rating", "sentiment"))
    intercept = F.avg("mean_rating") - slope * F.avg("sentiment")
    coefficients = train_df.agg(intercept.alias("intercept"), slope.alias("slope"))
    coefficients.write.parquet(f"{model_path}/line")
    residual = F.col("mean_rating") - _linear_prediction(
        train_df.sparkSession, model_path
    )
    residuals_df = train_df.select("record_id", "words", residual.alias("mean_rating"))
    weights = fit_word_weights(residuals_df, min_records=1, penalty=L2_PENALTY)
    weights.write.parquet(f"{model_path}/words")


def predict_ratings(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted_rating`` to rows of ``(record_id, sentiment, words)``."""
    spark = df.sparkSession
    schema = "word STRING, learned_valence DOUBLE"
    weights = spark.read.schema(schema).parquet(f"{model_path}/words")
    # Decimal sums are order-independent, so identical headlines get identical predictions.
    correction = F.sum(F.col("learned_valence").cast("decimal(18,12)")).alias(
        "correction"
    )
    record_words = df.select("record_id", F.explode("words").alias("word"))
    corrections = (
        join_side_table(record_words, weights, ["word"])
        .groupBy("record_id")
        .agg(correction)
    )
    prediction = _linear_prediction(spark, model_path) + F.zeroifnull("correction")
    clipped = F.greatest(F.lit(-MAX_RATING), F.least(F.lit(MAX_RATING), prediction))
    predicted = df.join(corrections, "record_id", "left")
    return predicted.select(*df.columns, clipped.alias("predicted_rating"))


def _linear_prediction(spark: SparkSession, model_path: str) -> Column:
    coefficients = (
        spark.read.schema("intercept DOUBLE, slope DOUBLE")
        .parquet(f"{model_path}/line")
        .first()
    )
    return coefficients["intercept"] + coefficients["slope"] * F.col("sentiment")


def rate_headlines(
    records: DataFrame,
    ratings: DataFrame,
    dictionary: SentimentDictionary,
    model_path: str,
) -> tuple[DataFrame, float | None]:
    """Train on 80% of the rated records and predict a rating for every record.

    Returns ``(record_id, role, mean_rating, predicted_rating)`` and the root mean squared error
    on the held-out 20%. If the training set is empty, every prediction is 0.
    """
    scored = sentiment_score(records, dictionary)
    words = F.array_distinct("words").alias("words")
    features = with_lower_words(scored).select("record_id", "sentiment", words)
    rated = features.join(mean_ratings(ratings), "record_id", "left")
    with staged(with_split_role(rated, F.col("mean_rating"), "unrated")) as dataset:
        if filter_by_role(dataset, TRAIN).isEmpty():
            predicted = dataset.withColumn("predicted_rating", F.lit(0.0))
        else:
            train_rating_model(filter_by_role(dataset, TRAIN), model_path)
            predicted = predict_ratings(dataset, model_path)
        predicted = materialize(
            predicted.select("record_id", "role", "mean_rating", "predicted_rating")
        )
    error = F.col("predicted_rating") - F.col("mean_rating")
    rmse = filter_by_role(predicted, TEST).agg(F.sqrt(F.avg(error * error))).first()[0]
    log.info("root mean squared error on the held-out records: %s", rmse)
    return predicted, rmse
