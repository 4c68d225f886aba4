"""Tests for term normalization and phrase (collocation) detection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsdesk.operators import terms
from tests.support import assert_rows_equal, create_df


def compute_top_terms(spark, stopwords, texts):
    return terms.top_terms(
        create_df(spark, [(text,) for text in texts], "headline STRING"), stopwords
    )


def test_possessives_plurals_and_case_normalize_to_one_term(spark, stopwords):
    texts = ["Cat's toys and cats", "Cat toy 2020 boss", "the Cat çréoi", None]
    expected = [
        (1, "Cat", 4, 1.0),
        (2, "toy", 2, 0.5),
        (3, "boss", 1, 0.25),
        (4, "çréoi", 1, 0.25),
    ]
    assert_rows_equal(compute_top_terms(spark, stopwords, texts), expected)


def test_plural_counts_toward_singular_spelling_only_if_singular_exists(spark):
    rows = [
        ("dog", 2),
        ("DOGS", 2),
        ("DOG", 1),
        ("News", 2),
        ("NewS", 2),
        ("news", 3),
        ("s", 1),
    ]
    term_counts_df = terms.term_counts(
        create_df(spark, rows, "spelling STRING, count BIGINT")
    )
    assert_rows_equal(term_counts_df.drop("stem"), [("DOG", 5), ("news", 7), ("s", 1)])


@pytest.mark.parametrize(
    ("figures", "score"),
    [
        ((10, 10, 10, 1000), 112.003),
        ((2, 2, 2, 1000), 28.854),
        ((1, 50, 20, 1000), 0.0),
        ((4, 5, 5, 5), 0.0),
    ],
)
def test_likelihood_ratio(spark, figures, score):
    df = create_df(
        spark, [figures], "c BIGINT, a BIGINT, b BIGINT, n BIGINT"
    ).repartition(1)
    ratio = df.select(terms.likelihood_ratio(*map(F.col, df.columns))).first()[0]
    assert ratio == pytest.approx(score, abs=1e-3)


def test_phrase_count_is_subtracted_from_word_counts(spark, stopwords):
    texts = ["red fox"] * 10 + ["red", "red the fox"] + [f"word{n}" for n in range(200)]
    top_terms_df = compute_top_terms(spark, stopwords, texts).where(
        ~F.col("term").startswith("word")
    )
    assert_rows_equal(
        top_terms_df.select("term", "count"), [("red fox", 10), ("red", 2), ("fox", 1)]
    )


def test_repeated_word_is_not_a_phrase(spark, stopwords):
    assert_rows_equal(
        compute_top_terms(spark, stopwords, ["echo echo echo"] * 40),
        [(1, "echo", 120, 1.0)],
    )
