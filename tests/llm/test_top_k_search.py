"""Tests for M-tree top-k search, compared with brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from newsdesk.llm import queries, top_k_search
from newsdesk.llm.metric_tree import MetricTree
from newsdesk.llm.top_k_search import build_index, quantise, search_index
from tests.llm.support import VECTOR_SCHEMA, assert_matches_sql
from tests.support import assert_rows_equal, data_dir, create_df


def brute_force_top_k(vectors: np.ndarray, query_id: int, k: int) -> list[tuple]:
    scores = vectors @ vectors[query_id]
    top_ids = [
        int(neighbour_id)
        for neighbour_id in np.argsort(-scores, kind="stable")
        if neighbour_id != query_id
    ][:k]
    return [
        (query_id, rank, neighbour_id, int(scores[neighbour_id]))
        for rank, neighbour_id in enumerate(top_ids, 1)
    ]


def generate_clustered_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    centroids = rng.choice([-1000, 1000], (30, 24))
    return centroids[rng.integers(30, size=count)] + rng.integers(-40, 40, (count, 24))


@pytest.mark.parametrize("kind", ["clustered", "ties", "lengths", "huge"])
def test_tree_search_matches_brute_force(kind):
    rng = np.random.default_rng(0)
    vectors = {
        "clustered": generate_clustered_vectors(rng, 5_000),
        "ties": rng.integers(-1, 2, (5_000, 3)),
        "lengths": rng.integers(-9, 9, (5_000, 4)) * rng.integers(0, 500, (5_000, 1)),
        "huge": 2**29 + rng.integers(0, 3, (5_000, 4)),
    }[kind]
    query_ids = np.arange(0, 5_000, 20)
    ranking = MetricTree.build(np.arange(5_000), vectors).search(
        query_ids, vectors[query_ids], 10
    )
    expected = [
        [row[2] for row in brute_force_top_k(vectors, query_id, 10)]
        for query_id in query_ids
    ]
    assert ranking.ids.tolist() == expected
    if kind == "clustered":
        assert ranking.products < 0.15 * len(query_ids) * len(vectors)


def test_search_across_shards_and_blocks_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "BLOCK_COMPONENTS", 24 * 150)
    vectors = generate_clustered_vectors(np.random.default_rng(1), 900)
    vectors[::3] = vectors[0]
    quantised_df = quantise(
        create_df(
            spark, [(i, row / 1024, 0) for i, row in enumerate(vectors)], VECTOR_SCHEMA
        )
    )
    index_df = build_index(quantised_df)
    assert index_df.select("shard").distinct().count() == 6
    expected = [
        row
        for query_id in range(0, 900, 2)
        for row in brute_force_top_k(vectors, query_id, 4)
    ]
    assert_rows_equal(
        search_index(index_df, quantised_df.where("id % 2 = 0"), 4), expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (2, [0.0, 0.0]),
        (3, [0.5, 2.0]),
        (4, [1.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [1.0, -math.inf]),
    ]
    rows += [(10, [1e30, 1.0]), (None, [1.0, 1.0])]
    input_df = create_df(
        spark,
        [(*row, None, 0, 0) for row in rows],
        f"{VECTOR_SCHEMA}, id INT, vector INT",
    )
    vectors_df = quantise(input_df)
    empty_df = quantise(input_df.limit(0))
    index_df = build_index(vectors_df)
    score = 1024 * 512 - 2048
    assert_rows_equal(
        search_index(index_df, vectors_df),
        [(1, 1, 3, score), (1, 2, 2, 0), (2, 1, 1, 0), (2, 2, 3, 0)]
        + [(3, 1, 1, score), (3, 2, 2, 0)],
    )
    assert search_index(index_df, empty_df).isEmpty()
    assert search_index(build_index(empty_df), vectors_df).isEmpty()


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    result_df = queries.nearest_embeddings(spark, input_dir)
    assert_matches_sql(result_df, input_dir, queries.NEAREST_EMBEDDINGS_SQL)
