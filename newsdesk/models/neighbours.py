"""Approximate nearest neighbour search over word vectors, using one algorithm at every scale.

Words are clustered into cells around k-means centroids, and each word probes its nearest cells.
Refinement passes then search the neighbours of each word's neighbours, which recovers most matches
missed across cell boundaries. Oversized cells are split into blocks and searched exhaustively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.joins import broadcast_if_small, join_side_table
from newsdesk.operators.ranking import top_k
from newsdesk.storage.scratch import IterationCheckpoint, staged, store_scratch

KMEANS_ITERATIONS = 5

# Approximate number of words on each side of a block comparison.
BLOCK_WORDS = 2_000


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int = 10,
    cell_words: float | None = None,
    probes: int = 16,
    refinements: int = 2,
) -> DataFrame:
    """Return ``(word, rank, neighbour, similarity)`` for each word's approximate top ``k``.

    Vectors must have unit length. Each cell holds about ``cell_words`` words, by default half the
    square root of the vocabulary size, which keeps the centroid count low: about 60,000 for a
    billion words.
    """
    checkpoint = IterationCheckpoint("neighbours")
    with staged(vectors.select("word", "vector")) as staged_vectors:
        num_words = staged_vectors.count()
        centroids = _train_centroids(
            staged_vectors,
            math.ceil(num_words / (cell_words or (num_words**0.5 + 1) / 2)),
        )

        @F.arrow_udf("array<bigint>")
        def nearest_cells(batch: pa.Array) -> pa.Array:
            return pa.array(
                [
                    np.argsort(-row)[:probes]
                    for row in _iter_centroid_similarities(batch, centroids)
                ]
            )

        indexed = store_scratch(
            staged_vectors.withColumn("cells", nearest_cells("vector")), "placed_words"
        )

    vectors = indexed.drop("cells")
    assignments = indexed.select("word", F.col("cells")[0].alias("cell"))
    queries = indexed.select("word", F.explode("cells").alias("cell"))
    nearest = checkpoint.advance(
        _top_k_neighbours(_search_cells(queries, assignments, vectors, k), k)
    )
    for _ in range(refinements):
        # Each word probes its neighbours' cells, searching the neighbours of those cells' words.
        queries = join_side_table(
            nearest, assignments.toDF("neighbour", "cell"), ["neighbour"]
        )
        cell_neighbours = nearest.join(assignments, "word").select(
            F.col("neighbour").alias("word"), "cell"
        )
        candidates = _search_cells(
            queries.select("word", "cell"), cell_neighbours, vectors, k
        )
        nearest = checkpoint.advance(
            _top_k_neighbours(nearest.drop("rank").unionByName(candidates), k)
        )
    return nearest


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _iter_centroid_similarities(
    vectors: pa.ListArray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each vector's similarity to every centroid, computed in small chunks."""
    for chunk in np.array_split(_to_matrix(vectors), len(vectors) // 256 + 1):
        yield from chunk @ centroids.T


def _train_centroids(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Fit centroids to all word vectors with spherical k-means."""
    seed_rows = (
        vectors.orderBy(F.xxhash64("word")).limit(num_cells).select("vector").collect()
    )
    centroids = np.array([row["vector"] for row in seed_rows])
    for _ in range(KMEANS_ITERATIONS if num_cells else 0):

        @F.arrow_udf("bigint")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(
                [row.argmax() for row in _iter_centroid_similarities(batch, centroids)]
            )

        sums_sql = ", ".join(
            f"sum(vector[{axis}])" for axis in range(centroids.shape[1])
        )
        by_cell = vectors.withColumn("cell", assign_cell("vector")).groupBy("cell")
        for cell, vector in by_cell.agg(F.expr(f"array({sums_sql})")).collect():
            centroids[cell] = np.divide(vector, math.hypot(*vector) or 1)
    return centroids


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.groupBy("word", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    top_pairs = top_k(pairs, [F.desc("similarity"), "neighbour"], k, ["word"])
    return top_pairs.select("word", "rank", "neighbour", "similarity")


def _search_cells(
    queries: DataFrame, members: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Find each query word's nearest members in each cell it probes.

    Both ``queries`` and ``members`` have the columns ``(word, cell)``.
    """

    def search_block(query_block: pa.Table, member_block: pa.Table) -> pa.Table:
        # Keep k + 1 results, since a word may match itself.
        limit = min(k + 1, len(member_block))
        similarity = np.zeros((len(query_block), len(member_block)))
        top_indices = similarity[:, :limit].astype(int)
        if similarity.size:
            left, right = (
                _to_matrix(side["vector"].combine_chunks())
                for side in (query_block, member_block)
            )
            similarity = left @ right.T
            top_indices = np.argpartition(-similarity, limit - 1, axis=1)[:, :limit]
        return pa.table(
            {
                "word": query_block["word"].take(
                    np.arange(len(query_block)).repeat(limit)
                ),
                "neighbour": member_block["word"].take(top_indices.ravel()),
                "similarity": np.take_along_axis(
                    similarity, top_indices, axis=1
                ).ravel(),
            }
        )

    sides = ("seeker", "member")
    tagged = [
        df.withColumn("side", F.lit(side))
        for df, side in zip((queries, members), sides)
    ]
    combined = store_scratch(tagged[0].unionByName(tagged[1]).distinct(), "cell_words")
    block_counts = (
        F.ceil(F.count_if(F.col("side") == side) / BLOCK_WORDS).alias(side)
        for side in sides
    )
    grid_sizes = combined.groupBy("cell").agg(*block_counts).where(F.least(*sides) > 0)
    combined = combined.join(broadcast_if_small(grid_sizes), "cell")

    def group_by_block(side: str, other_side: str):
        """Hash each word to one block on its side and replicate it across the other's blocks."""
        side_df = combined.where(F.col("side") == side).join(vectors, "word")
        return side_df.select(
            *(F.col(name).alias(name) for name in ("cell", "word", "vector")),
            F.pmod(F.xxhash64("word"), F.col(side)).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)).alias(
                f"{other_side}_block"
            ),
        ).groupBy("cell", "seeker_block", "member_block")

    return (
        group_by_block(*sides)
        .cogroup(group_by_block(*reversed(sides)))
        .applyInArrow(search_block, "word STRING, neighbour STRING, similarity DOUBLE")
        .where(F.col("word") != F.col("neighbour"))
    )
