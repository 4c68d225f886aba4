"""Tests for block-wise category scoring of texts."""

from __future__ import annotations

import random

from newsdesk.models import categories
from newsdesk.models.categories import predict_categories, train_classifier
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    collect_shuffle_metrics,
)

TEXT_SCHEMA = "record_id BIGINT, words ARRAY<STRING>, category STRING"


def test_prediction_does_not_shuffle_article_category_pairs(spark, tmp_path):
    rows = [(i, ["news", f"w{i % 30}"], f"c{i % 30}") for i in range(600)]
    texts_df = create_df(spark, rows, TEXT_SCHEMA)
    train_classifier(texts_df, f"{tmp_path}/m")
    predictions_df = predict_categories(texts_df, f"{tmp_path}/m")
    assert max(
        shuffled_rows for shuffled_rows, _ in collect_shuffle_metrics(predictions_df)
    ) <= len(rows)
    assert_rows_equal(predictions_df, [(*row, row[-1]) for row in rows])


def test_predicts_highest_scoring_category_across_blocks_and_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(categories, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(categories, "TILE_CATEGORIES", 2)
    rng = random.Random(3)
    rows = [
        (i, [f"w{rng.randrange(40)}" for _ in range(i % 7)], f"c{i % 5}")
        for i in range(99)
    ]
    rows += [(100, ["tie"], "z"), (101, ["tie"], "a"), (102, [], "c3")]
    train_classifier(create_df(spark, rows, TEXT_SCHEMA), f"{tmp_path}/m")
    rows += [(None, ["tie"], None), (1, ["unknown"], None), (1, None, None)]
    weights = {
        row[:2]: row[2]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/m/weights"))
    }
    labels = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/m/categories"))

    def brute_force_predict(words):
        known_words = set(words or ()) & {word for word, _ in weights}
        scores = [
            (
                -sum(
                    base_weight + weights.get((word, label), 0) for word in known_words
                ),
                category,
            )
            for label, category, _, base_weight in labels
        ]
        return min(scores)[1] if known_words else "c3"

    predictions_df = predict_categories(
        create_df(spark, rows, TEXT_SCHEMA), f"{tmp_path}/m"
    )
    assert brute_force_predict(["tie"]) == "a"
    assert_rows_equal(
        predictions_df, [(*row, brute_force_predict(row[1])) for row in rows]
    )
