"""Tests for ridge regression on a large vocabulary."""

from __future__ import annotations

from unittest import mock

import numpy as np

from newsdesk.models import ridge
from tests.support import create_df


def test_fits_large_vocabulary_without_collecting_weights(spark):
    ratings = np.array([3.0, -2.0, 1.0])
    num_unique_words = 20_000
    penalty = 8.0
    rows = [
        (
            n,
            ["shared", *(f"{n}_{word_id}" for word_id in range(num_unique_words))],
            rating,
        )
        for n, rating in enumerate(ratings)
    ]
    schema = "record_id BIGINT, words ARRAY<STRING>, mean_rating DOUBLE"
    with mock.patch.object(
        ridge, "LinearRegression", side_effect=AssertionError("collected")
    ):
        weights_df = ridge.fit_word_weights(
            create_df(spark, [*rows, (None, [], 1.0)], schema), 1, penalty
        )
    weights = dict(weights_df.select("word", "learned_valence").collect())

    # A word's exact weight is the sum of the dual coefficients of the headlines containing it.
    dual_coefs = np.linalg.solve(1 + (num_unique_words + penalty) * np.eye(3), ratings)
    assert len(weights) == 3 * num_unique_words + 1
    actual_weights = [weights[word] for word in ("0_7", "1_7", "2_7", "shared")]
    assert np.allclose(
        actual_weights,
        [*dual_coefs, dual_coefs.sum()],
        rtol=0,
        atol=ridge.WEIGHT_TOLERANCE,
    )
    predictions = [sum(weights[word] for word in words) for _, words, _ in rows]
    assert np.allclose(predictions, ratings - penalty * dual_coefs, rtol=0, atol=0.01)
