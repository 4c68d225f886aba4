"""Tests for the attention-based document quality classifier. The spam text is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsdesk.llm import queries
from newsdesk.llm.arrays import RaggedArray
from newsdesk.llm.attention import AttentionModel
from newsdesk.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.llm.support import TEXT_SCHEMA, generate_random_text
from tests.support import assert_rows_equal, data_dir, create_df

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_passages(
    rng: random.Random, num_passages: int, spam_index: int | None = None
) -> str:
    """Generate a text of exactly ``num_passages`` passages, with spam at ``spam_index`` if given."""
    passages = [
        "WIN $$$ " * 64 if i == spam_index else generate_random_text(rng, 200)[:512]
        for i in range(num_passages)
    ]
    return "".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (n, generate_passages(rng, 6, None if n % 2 else rng.randrange(6)))
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(120)] + [(None, 0), (1, None), (1, 1), (999, 0)]
    return train_quality_model(
        create_df(spark, docs * 2, TEXT_SCHEMA), create_df(spark, labels, LABEL_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = RaggedArray.from_lengths(rng.random((9, 5)), [1, 3, 5])
    labels = np.array([1.0, 0.0, 1.0])
    model = AttentionModel.untrained(5)
    model.weights = {
        name: rng.normal(0, 0.5, weight.shape) for name, weight in model.weights.items()
    }

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        perturbed_model = AttentionModel(
            model.weights | {name: model.weights[name] + perturbation}
        )
        scores = perturbed_model.read(bags).scores
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_attention_detects_single_spam_passage_at_end_of_long_text(spark, model):
    rng = random.Random(1)
    docs_df = create_df(
        spark,
        [(0, generate_passages(rng, 60, 59)), (1, generate_passages(rng, 60))],
        TEXT_SCHEMA,
    )
    spam_row, clean_row = score_quality(docs_df, model).orderBy("doc_id").collect()
    assert (spam_row["predicted"], clean_row["predicted"]) == (0, 1)
    assert spam_row["attention"][59] > 0.5 and sum(
        spam_row["attention"]
    ) == pytest.approx(1)


def test_handles_edge_case_rows_and_column_name_conflicts(spark, model):
    rng = random.Random(2)
    clean_text = generate_passages(rng, 2)
    spam_text = generate_passages(rng, 1, 0)
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (3, clean_text),
        (3, clean_text),
        (4, spam_text),
    ]
    rows.append((5, generate_passages(rng, 2_000)))
    docs_df = create_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{TEXT_SCHEMA}, score STRING, id STRING",
    )
    scored_rows = score_quality(docs_df, model).collect()
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert (
        len(scored_rows) == 7 and scores[1] == scores[2] and scores[None] == scores[3]
    )
    assert 0 <= scores[1] <= 1 and scores[4] < 0.5 < scores[5]
    accepted_rows = [
        (row["doc_id"], "x", "y") for row in scored_rows if row["predicted"]
    ]
    assert_rows_equal(filter_by_quality(docs_df, model).drop("text"), accepted_rows)
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_accepts_all_documents_without_labels(spark):
    docs_df = create_df(spark, [(1, "a"), (2, None)], TEXT_SCHEMA)
    untrained_model = train_quality_model(docs_df, create_df(spark, [], LABEL_SCHEMA))
    assert_rows_equal(
        score_quality(docs_df, untrained_model).drop("attention"),
        [(1, 0.5, 1), (2, 0.5, 1)],
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    captured_bags = []
    monkeypatch.setattr(
        AttentionModel, "fit", lambda _, bags, labels: captured_bags.append(bags)
    )
    rng = random.Random(3)
    docs_df = create_df(
        spark, [(n, generate_passages(rng, 3)) for n in range(50)], TEXT_SCHEMA
    )
    labels_df = create_df(spark, [(n, 1) for n in range(50)], LABEL_SCHEMA)
    train_quality_model(docs_df, labels_df, max_documents=7)
    train_quality_model(docs_df, labels_df, max_passages=40)
    assert [(len(bags), len(bags.values)) for bags in captured_bags] == [
        (7, 21),
        (13, 39),
    ]


def test_held_out_recall_per_class(spark):
    data_path = data_dir("sf0.01")
    labels_df = queries.read_table(spark, data_path, "labels")
    predictions_df = (
        queries.quality_scores(spark, data_path)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recalls = dict(predictions_df.groupBy("quality").agg(F.avg(is_correct)).collect())
    assert recalls[0] > 0.9 and recalls[1] > 0.98
