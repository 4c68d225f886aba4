"""Tests comparing block-wise model updates with per-document reference implementations."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest

from newsdesk.models import themes, word_blocks
from newsdesk.storage.scratch import IterationCheckpoint
from tests.support import create_df, collect_shuffle_metrics

WORDS, THEMES, BLOCKS, SHARDS = 50, 3, 6, 3


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [rng.sample(range(WORDS), 1 + doc_id % 9) for doc_id in range(360)]


@pytest.fixture(scope="module")
def weights():
    """Return a weight matrix with zero weights for the first ten words, which the model omits."""
    matrix = np.random.default_rng(4).normal(size=(WORDS, THEMES)).clip(0)
    matrix[:10] = 0
    return matrix


@pytest.fixture
def one_pass(spark, texts, weights, monkeypatch):
    """Return a function that runs one update and returns (weights, fit score, max shuffle rows)."""
    monkeypatch.setattr(word_blocks, "BLOCK_ENTRIES", sum(map(len, texts)) // BLOCKS)
    monkeypatch.setattr(word_blocks, "SHARD_VECTORS", WORDS * BLOCKS // SHARDS)
    rows = [(doc_id, list(map(str, words))) for doc_id, words in enumerate(texts)]
    documents_df = create_df(spark, rows, "text BIGINT, words ARRAY<STRING>")
    model_rows = [(str(word), weights[word].tolist()) for word in range(10, WORDS)]
    model_df = create_df(spark, model_rows, "word STRING, vector ARRAY<DOUBLE>")
    totals = themes._WeightTotals(weights.sum(axis=0), (weights**2).sum(axis=0), WORDS)

    def run_update(update_fn):
        with word_blocks.word_blocks(documents_df, THEMES) as blocks:
            sums_df = blocks.sum_by_word(
                model_df, partial(update_fn, totals=totals), THEMES + 1
            )
            max_shuffle_rows = max(
                num_rows for num_rows, _ in collect_shuffle_metrics(sums_df)
            )
            vectors = dict(sums_df.select("word", "vector").collect())
        matrix = np.array([vectors[str(word)] for word in range(WORDS)])
        return matrix[:, :-1], matrix[:, -1].sum(), max_shuffle_rows

    return run_update


def test_topic_update_matches_reference_with_bounded_shuffle(one_pass, texts, weights):
    word_probs = (weights + themes.TOPIC_WORD_PRIOR) / (
        weights + themes.TOPIC_WORD_PRIOR
    ).sum(axis=0)
    counts = np.zeros_like(weights)
    log_likelihood = 0.0
    for words in texts:
        mixture = np.ones(THEMES)
        for _ in range(themes.MIXTURE_UPDATES):
            joint_probs = word_probs[words] * mixture / mixture.sum()
            responsibilities = joint_probs / joint_probs.sum(axis=1, keepdims=True)
            mixture = responsibilities.sum(axis=0) + themes.DOC_TOPIC_PRIOR
        counts[words] += responsibilities
        log_likelihood += np.log(joint_probs.sum(axis=1)).sum()

    updated_weights, fit_score, max_shuffle_rows = one_pass(themes._update_topics)
    assert updated_weights == pytest.approx(counts, rel=1e-4)
    assert fit_score == pytest.approx(log_likelihood)
    assert max_shuffle_rows <= WORDS


def test_centroid_update_matches_reference_with_bounded_shuffle(
    one_pass, texts, weights
):
    idf = np.log((len(texts) + 1) / np.bincount(np.concatenate(texts)))
    centroids = np.zeros_like(weights)
    total_similarity = 0.0
    for words in texts:
        unit_vector = idf[words] / np.linalg.norm(idf[words])
        similarities = unit_vector @ weights[words] / np.linalg.norm(weights, axis=0)
        if similarities.max() > 0:
            centroids[words, similarities.argmax()] += unit_vector
            total_similarity += similarities.max()

    updated_weights, fit_score, max_shuffle_rows = one_pass(themes._update_centroids)
    assert updated_weights == pytest.approx(centroids, rel=1e-12)
    assert fit_score == pytest.approx(total_similarity, rel=1e-12)
    assert max_shuffle_rows <= WORDS


def test_fit_checkpoints_one_row_per_shard_between_iterations(
    spark, stopwords, texts, monkeypatch
):
    original_advance = IterationCheckpoint.advance
    row_counts = []

    def advance_and_count(checkpoint, df):
        checkpointed_df = original_advance(checkpoint, df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(IterationCheckpoint, "advance", advance_and_count)
    monkeypatch.setattr(word_blocks, "SHARD_VECTORS", WORDS // 2)
    headlines = [(" ".join(f"w{word}" for word in words),) for words in texts]
    clustered_df = themes.cluster_headlines(
        create_df(spark, headlines, "headline STRING"), stopwords, 3
    )
    assert clustered_df.where("cluster BETWEEN 0 AND 2").count() == len(texts)
    assert len(row_counts) > 2 and set(row_counts) == {2}
