"""Tests for embedding deduplication with lattice LSH, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from newsdesk.llm import embedding_dedup, queries
from newsdesk.llm.embedding_dedup import find_near_duplicate_vectors
from newsdesk.llm.lattice import (
    NEIGHBOUR_OFFSETS,
    LatticeHash,
    nearest_e8_points,
    probes_home_cell,
)
from tests.llm.support import VECTOR_SCHEMA, compute_component_ids, read_table_rows
from tests.support import assert_rows_equal, data_dir, create_df


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_randomly(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector in a random direction by the angle with the given cosine."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Compute the expected rows by comparing all pairs, using row indices as vector IDs."""
    normalized = normalize_vectors(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = compute_component_ids(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), min_id, min_id == n)
        for n, min_id in component_ids.items()
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5_000, 8))
    nearest = nearest_e8_points(points)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert (
        len(NEIGHBOUR_OFFSETS) == 240
        and ((points - nearest) @ NEIGHBOUR_OFFSETS.T).max() <= 1
    )


@pytest.mark.parametrize(
    ("count", "threshold"), [(10**3, 0.98), (10**10, 0.98), (10**5, 0.9)]
)
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(count, threshold):
    rng = np.random.default_rng(0)
    lattice = LatticeHash.design(count, threshold, recall=0.99)
    vectors = normalize_vectors(rng.standard_normal((500, 64)))

    def collision_rate(cosine: float) -> float:
        keys = [
            lattice.cells(side).swapaxes(0, 1)
            for side in (vectors, rotate_randomly(rng, vectors, cosine))
        ]
        return np.any(
            [probes_home_cell(a, b) | probes_home_cell(b, a) for a, b in zip(*keys)],
            axis=0,
        ).mean()

    assert collision_rate(threshold) > 0.97 and collision_rate(0.0) < 0.01


def test_finds_pairs_chains_and_dense_clusters_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((200, 32)))
    chain = [base_vectors[-1]]
    for _ in range(25):
        chain.append(rotate_randomly(rng, chain[-1], 0.985))
    cluster = rotate_randomly(rng, base_vectors[[-2] * 200], 0.99)
    matches = rotate_randomly(rng, base_vectors[:60], 0.9801)
    near_misses = rotate_randomly(rng, base_vectors[60:120], 0.9799)
    vectors = np.vstack(
        [base_vectors, chain, cluster, cluster[[0] * 30], matches, near_misses]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = create_df(spark, zip(range(len(vectors)), vectors, labels), VECTOR_SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(df, recall=1 - 1e-9),
        brute_force_dedup(vectors, labels),
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    rows = [
        (1, [3.0, 4.0], 0),
        (1, [3.0, 4.0], 0),
        (2, [3.0, 4.0], 0),
        (3, [3e30, 4e30], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [3.0, None],
        [math.nan, 4.0],
        [math.inf, 4.0],
    ] * 2
    rows += [
        (10 + n, vector, 0)
        for n, vector in enumerate([*invalid_vectors, [3.0, 4.0, 0.0]])
    ]
    rows += [(4, [3.0, 4.0], 1), (5, [3.0, 4.0], None), (6, [3.0, 4.0], None)]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected += [(row[0], 0, row[0], True) for row in rows[4:]]
    rows.append((None, [3.0, 4.0], 0))
    df = create_df(
        spark, [(*row, 0, 0) for row in rows], f"{VECTOR_SCHEMA}, id INT, kept INT"
    )
    assert_rows_equal(find_near_duplicate_vectors(df), expected)
    assert find_near_duplicate_vectors(df.limit(0)).isEmpty()


def test_query_matches_brute_force(spark):
    rows = sorted(
        read_table_rows("sf0.01", "embeddings"), key=lambda row: row["vec_id"]
    )
    columns = (np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    result_df = queries.similar_embedding_classes(spark, data_dir("sf0.01"))
    assert_rows_equal(result_df, brute_force_dedup(*columns))
