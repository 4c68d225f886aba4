"""Queries that train a model on articles or reader ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.models.categories import classify_articles
from newsdesk.models.forecast import backtest_latest_year
from newsdesk.models.neighbours import find_nearest_neighbours
from newsdesk.models.reader_rating import rate_headlines
from newsdesk.models.ridge import learn_lexicon
from newsdesk.models.themes import cluster_headlines, describe_clusters, monthly_topics
from newsdesk.models.word_vectors import train_word_vectors
from newsdesk.operators.counts import daily_counts
from newsdesk.operators.ratings import rated_headlines
from newsdesk.plans.inputs import InputTables
from newsdesk.sources.word_lists import write_lexicon
from newsdesk.storage.scratch import materialize, make_scratch_path, store_scratch


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's category from its text."""
    inputs = InputTables(spark, data_dir)
    model_path = make_scratch_path(spark, "category_model")
    predictions, _ = classify_articles(
        inputs.articles(), inputs.stopwords(), model_path
    )
    return predictions


def learned_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's reader rating from its headline."""
    inputs = InputTables(spark, data_dir)
    ratings = inputs.table("headline_ratings")
    model_path = make_scratch_path(spark, "rating_model")
    predictions, _ = rate_headlines(
        inputs.records(), ratings, inputs.dictionary(), model_path
    )
    return predictions


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lexicon to reader ratings, write it, and left join the current lexicon's valences."""
    inputs = InputTables(spark, data_dir)
    rated_df = rated_headlines(inputs.records(), inputs.table("headline_ratings"))
    learned_df = materialize(learn_lexicon(rated_df, inputs.stopwords()))
    entries = learned_df.select("word", "learned_valence").toDF("token", "valence")
    write_lexicon(entries, make_scratch_path(spark, "learned_lexicon"))
    current_lexicon = (
        inputs.lexicon().select("token", "valence").toDF("word", "lexicon_valence")
    )
    return learned_df.join(current_lexicon, "word", "left")


def headline_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign headlines to 40 clusters and store each cluster's size and top words."""
    inputs = InputTables(spark, data_dir)
    articles = inputs.articles().select("record_id", "category", "headline")
    clustered_df = cluster_headlines(articles, inputs.stopwords())
    store_scratch(describe_clusters(clustered_df), "cluster_summary")
    return clustered_df.drop("words")


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 20-topic model and return each topic's top words and monthly share."""
    inputs = InputTables(spark, data_dir)
    return monthly_topics(inputs.articles(), inputs.stopwords())


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline word's ten nearest neighbours by word vector similarity."""
    inputs = InputTables(spark, data_dir)
    return find_nearest_neighbours(
        train_word_vectors(inputs.records(), inputs.stopwords())
    )


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's latest year from prior years and compare with actual volumes."""
    return backtest_latest_year(
        daily_counts(InputTables(spark, data_dir).categorised())
    )
