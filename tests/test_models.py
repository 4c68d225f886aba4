"""Tests that evaluate the models on held-out data or against an exact solution."""

from __future__ import annotations

import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsdesk.models import ridge, word_blocks
from newsdesk.models.categories import classify_articles
from newsdesk.models.forecast import backtest_latest_year
from newsdesk.models.neighbours import find_nearest_neighbours
from newsdesk.models.reader_rating import (
    predict_ratings,
    rate_headlines,
    train_rating_model,
)
from newsdesk.models.themes import cluster_headlines, describe_clusters, monthly_topics
from newsdesk.models.word_vectors import train_word_vectors
from newsdesk.operators.ratings import rated_headlines
from newsdesk.plans import learning
from newsdesk.plans.inputs import InputTables
from newsdesk.schemas import INPUT_SCHEMAS
from newsdesk.storage.scratch import materialize
from tests import brute_force
from tests.support import assert_rows_equal, data_dir, create_df, collect_sorted_rows

ARTICLE_SCHEMA = (
    "record_id BIGINT, headline STRING, short_description STRING, category STRING, "
    "publish_date DATE"
)


@pytest.fixture(scope="module")
def themed(spark):
    """Return articles on three themes with disjoint vocabularies, one theme per month."""
    rng = random.Random(2)
    rows = [
        (-1, None, None, None, date(2020, 1, 1)),
        (-2, "the", "", None, date(2020, 1, 1)),
    ]
    for record_id in range(900):
        theme = "abc"[record_id % 3]
        headline = " ".join(f"{theme}{word_id}" for word_id in rng.sample(range(20), 6))
        rows.append(
            (record_id, headline, None, theme, date(2020, record_id % 3 + 1, 1))
        )
    return create_df(spark, rows, ARTICLE_SCHEMA)


@pytest.mark.parametrize(("scale", "least"), [("sf0.001", 0.5), ("sf0.01", 0.8)])
def test_classifier_accuracy_on_held_out_articles(spark, scale, least):
    predictions_pdf = learning.category_classifier(spark, data_dir(scale)).toPandas()
    test_pdf = predictions_pdf[predictions_pdf["role"] == "test"]
    assert (test_pdf["category"] == test_pdf["predicted_category"]).mean() >= least
    train_categories = set(
        predictions_pdf.loc[predictions_pdf["role"] == "train", "category"]
    )
    assert set(predictions_pdf["predicted_category"]) <= train_categories


def test_classifier_is_robust_to_very_long_article(spark, tmp_path):
    inputs = InputTables(spark, data_dir("sf0.001"))
    corpus_df = inputs.articles().agg(
        F.array_join(F.collect_list("headline"), " ").alias("text")
    )
    outlier_df = corpus_df.select(F.lit(1), F.repeat("text", 20), F.lit("HUGE"))
    articles_df = inputs.articles().unionByName(
        outlier_df.toDF("record_id", "headline", "category"), allowMissingColumns=True
    )
    assert classify_articles(articles_df, inputs.stopwords(), f"{tmp_path}/m")[1] >= 0.5


@pytest.mark.parametrize("headline", ["owl", None])
def test_classifier_does_not_train_on_held_out_articles(
    spark, stopwords, tmp_path, headline
):
    rows = [
        (1, headline, None, "", None),
        (5, "fox", None, "UNSEEN", None),
        (6, *[None] * 4),
    ]
    predictions_df, accuracy = classify_articles(
        create_df(spark, rows, ARTICLE_SCHEMA), stopwords, f"{tmp_path}/m"
    )
    expected = [(1, "train", ""), (5, "test", ""), (6, "unlabelled", "")]
    assert_rows_equal(predictions_df.drop("category"), expected)
    assert accuracy == 0


def test_models_use_rare_words_in_large_vocabulary(spark, stopwords, tmp_path):
    common_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, common_text, None, "A", None), (2, common_text, None, "B", None)]
    rows += [(3, "owl", None, "A", None), (4, "fox", None, "B", None)]
    rows += [(5, "owl", None, "A", None), (10, "fox w1", None, "B", None)]
    articles_df = create_df(spark, rows, ARTICLE_SCHEMA)
    assert classify_articles(articles_df, stopwords, f"{tmp_path}/m")[1] == 1

    rated_df = create_df(
        spark,
        [(n, 0.0, text.split(), {3: 3.0, 4: -3.0}.get(n, 0.0)) for n, text, *_ in rows],
        "record_id BIGINT, sentiment DOUBLE, words ARRAY<STRING>, mean_rating DOUBLE",
    )
    train_rating_model(rated_df.where("record_id < 5"), f"{tmp_path}/r")
    predictions_df = predict_ratings(rated_df, f"{tmp_path}/r").select(
        "record_id", "predicted_rating"
    )
    ratings = dict(predictions_df.collect())
    assert ratings[5] > 0.3 and ratings[10] < -0.3


def test_rating_model_beats_mean_baseline_on_held_out_headlines(spark):
    predictions_pdf = learning.learned_sentiment_model(
        spark, data_dir("sf0.01")
    ).toPandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf["role"] == role] for role in ("train", "test")
    )
    error = math.dist(test_pdf["mean_rating"], test_pdf["predicted_rating"])
    assert error <= 0.8 * math.hypot(
        *(test_pdf["mean_rating"] - train_pdf["mean_rating"].mean())
    )
    assert predictions_pdf["predicted_rating"].between(-4, 4).all()


def test_rating_model_does_not_train_on_held_out_ratings(spark, dictionary, tmp_path):
    records_df = create_df(
        spark, [(1, "owl"), (5, "fox"), (6, None)], "record_id BIGINT, headline STRING"
    )
    ratings_df = create_df(
        spark, [(1, 1, 3), (5, 1, -4), (6, 1, 9)], INPUT_SCHEMAS["headline_ratings"]
    )
    predictions_df, error = rate_headlines(
        records_df, ratings_df, dictionary, f"{tmp_path}/m"
    )
    expected = [
        (1, "train", 3.0, 3.0),
        (5, "test", -4.0, 3.0),
        (6, "unrated", None, 3.0),
    ]
    assert_rows_equal(predictions_df, expected)
    assert error == 7


@pytest.mark.parametrize(
    ("scale", "vector_words"), [("sf0.01", 10**6), ("odd", 10**6), ("odd", 0)]
)
def test_learned_valences_match_closed_form_ridge_solution(
    spark, odd_dir, monkeypatch, scale, vector_words
):
    monkeypatch.setattr(ridge, "MAX_VECTOR_WORDS", vector_words)
    input_dir = odd_dir if scale == "odd" else data_dir(scale)
    inputs = InputTables(spark, input_dir)
    stopwords = [word for (word,) in collect_sorted_rows(inputs.stopwords())]
    rated_rows = collect_sorted_rows(
        rated_headlines(inputs.records(), inputs.table("headline_ratings"))
    )
    word_sets = [
        set(brute_force.mask_stopwords(text, stopwords)) - {None}
        for _, text, _ in rated_rows
    ]
    doc_freqs = {
        w: n
        for w, n in Counter(w for words in word_sets for w in words).items()
        if n >= 5
    }
    design = np.array(
        [[word in words for word in doc_freqs] for words in word_sets], dtype=float
    )
    targets = np.array([rating for _, _, rating in rated_rows])
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(doc_freqs)), design.T @ targets
    )

    learned = {
        row["word"]: row for row in learning.learned_lexicon(spark, input_dir).collect()
    }
    assert {word: row["records"] for word, row in learned.items()} == doc_freqs
    assert [learned[word]["learned_valence"] for word in doc_freqs] == pytest.approx(
        expected, abs=0.01
    )


def test_unsupervised_clusters_align_with_categories(spark):
    clustered_pdf = learning.headline_clusters(spark, data_dir("sf0.01")).toPandas()
    assert clustered_pdf["cluster"].between(0, 39).all()
    assert clustered_pdf["cluster"].value_counts(normalize=True).max() <= 0.5
    contingency = clustered_pdf.dropna().groupby(["cluster", "category"]).size()
    assert contingency.groupby("cluster").max().sum() >= 0.15 * contingency.sum()


def test_cluster_top_words_come_from_one_theme(themed, stopwords, monkeypatch):
    monkeypatch.setattr(word_blocks, "BLOCK_ENTRIES", 2_000)
    summaries = describe_clusters(
        cluster_headlines(themed, stopwords, k=12), words=3
    ).collect()
    assert sum(row["size"] for row in summaries) == 900
    assert all(
        len({word[0] for word in row["leading_words"]}) == 1 for row in summaries
    )


@pytest.mark.parametrize("headlines", [["owl"], ["owl", "fox"], ["owl fox"] * 3])
def test_clustering_handles_fewer_headlines_than_clusters(spark, stopwords, headlines):
    clustered_df = cluster_headlines(
        create_df(spark, zip(headlines), "headline STRING"), stopwords
    )
    assert clustered_df.where(F.col("cluster").between(0, 39)).count() == len(headlines)


def test_dominant_topic_matches_monthly_theme(themed, stopwords):
    topics_pdf = monthly_topics(themed, stopwords, k=6, words=3).toPandas()
    assert topics_pdf.groupby("month_end")["share"].sum().tolist() == pytest.approx(
        [1, 1, 1]
    )
    top_topic_words = topics_pdf.loc[
        topics_pdf.groupby("month_end")["share"].idxmax(), "leading_words"
    ]
    assert [{word[0] for word in words} for words in top_topic_words] == [
        {"a"},
        {"b"},
        {"c"},
    ]


def test_topics_are_stable_across_partition_counts(spark):
    inputs = InputTables(spark, data_dir("sf0.01"))

    def get_top_words(num_partitions):
        topics_df = monthly_topics(
            inputs.articles().repartition(num_partitions), inputs.stopwords()
        )
        return dict(topics_df.select("topic", "leading_words").collect())

    with ThreadPoolExecutor(2) as pool:
        baseline, repartitioned = pool.map(get_top_words, (1, 4))
    assert len(baseline) == 20 and all(
        len(set(baseline[topic]) & set(repartitioned[topic])) >= 8 for topic in baseline
    )
    assert len({word for words in baseline.values() for word in words}) > 100


def test_nearest_neighbour_recall_with_far_more_cells_than_probes(spark):
    inputs = InputTables(spark, data_dir("sf0.1"))
    vectors_df = materialize(train_word_vectors(inputs.records(), inputs.stopwords()))
    words, embeddings = zip(*vectors_df.collect())
    embeddings = np.array(embeddings)
    approx_pairs = set(
        collect_sorted_rows(
            find_nearest_neighbours(vectors_df).select("word", "neighbour")
        )
    )
    exact_pairs = {
        (words[i], words[j])
        for i in range(0, len(words), 10)
        for j in np.argsort(-embeddings @ embeddings[i])[1:11]
    }
    assert 2 * len(words) ** 0.5 > 10 * 16
    assert len(exact_pairs & approx_pairs) >= 0.9 * len(exact_pairs)


def test_nearest_neighbours_share_a_theme(themed, stopwords):
    neighbours = find_nearest_neighbours(
        train_word_vectors(themed, stopwords, dimensions=4), k=5
    ).collect()
    assert len(neighbours) == 60 * 5
    assert all(row["word"][0] == row["neighbour"][0] for row in neighbours)


@pytest.mark.parametrize(("probes", "least_recall"), [(20, 1.0), (6, 0.9)])
def test_nearest_neighbour_recall_against_brute_force(spark, probes, least_recall):
    embeddings = np.random.default_rng(1).normal(size=(1_000, 6))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    rows = [(str(i), embedding.tolist()) for i, embedding in enumerate(embeddings)]
    vectors_df = create_df(spark, rows, "word STRING, vector ARRAY<DOUBLE>")
    approx_pairs = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, 3, 50, probes).select("word", "neighbour")
    )
    nearest = np.argsort(-embeddings @ embeddings.T, axis=1)[:, 1:4]
    exact_pairs = {
        (str(i), str(j)) for i, neighbours in enumerate(nearest) for j in neighbours
    }
    assert len(approx_pairs) == len(exact_pairs) and len(
        exact_pairs & set(approx_pairs)
    ) >= least_recall * len(exact_pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    forecast_pdf = learning.monthly_volume_forecast(spark, data_dir(scale)).toPandas()
    error, naive_error = (
        (forecast_pdf[c] - forecast_pdf["actual"]).abs().sum()
        for c in ("forecast", "last_year")
    )
    assert error <= 0.95 * naive_error
    assert (forecast_pdf["forecast"] >= 0).all() and (
        forecast_pdf.groupby("category").size() == 12
    ).all()


@pytest.mark.parametrize("latest_count", [1, 1_000])
def test_forecast_does_not_leak_backtest_year(spark, latest_count):
    rows = [("steady", date(2023, month, 1), 10) for month in range(2, 13)]
    rows += [("steady", date(2024, 2, 1), latest_count), ("new", date(2024, 1, 1), 5)]
    daily_df = create_df(
        spark, rows, "category STRING, publish_date DATE, count BIGINT"
    )
    result_df = backtest_latest_year(daily_df)
    assert_rows_equal(result_df.select("category", "forecast"), [("steady", 10.0)] * 12)
    february_df = result_df.where(F.col("actual") > 0).drop("category", "forecast")
    assert_rows_equal(february_df, [(date(2024, 2, 29), latest_count, 10)])
