"""Exact top-k maximum inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. Each shard's tree is stored as a table of pages. Every block of queries is searched against
every tree, and the per-shard rankings are merged.

Pruning is only effective when the vectors are clustered. For uniformly distributed
high-dimensional vectors the bounds prune little, and the cost is O(queries * vectors).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.metric_tree import NO_SCORE, MetricTree, TreePage
from newsdesk.llm.vectors import as_matrix, clean_vectors
from newsdesk.operators.joins import broadcast_if_small
from newsdesk.operators.ranking import top_k
from newsdesk.storage.scratch import store_scratch

SCALE = 1024

# Target number of vector components per shard and per query block.
BLOCK_COMPONENTS = 2**20

# Keeping squared norms below this limit guarantees that every score fits in 64 bits.
_MAX_NORM = 2.0**62

_PAGE_SCHEMA = (
    "dimensions INT, shard BIGINT, norm BIGINT, page BIGINT, leaf BOOLEAN, targets ARRAY<BIGINT>, "
    "vectors ARRAY<BIGINT>, radii ARRAY<DOUBLE>, parent_distances ARRAY<DOUBLE>"
)
_RESULT_COLUMNS = ("query_id", "id", "score")


def quantise(
    df: DataFrame,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(id, vector)`` with each component x as ``floor(scale * x)``, so scores are exact.

    Drops rows with a null id, and vectors that are null, empty, contain a null or non-finite
    component, or are large enough to overflow a score. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored.
    """
    scaled = F.transform("vector", lambda x: x * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return store_scratch(
        clean_vectors(df, id_col, vector_col)
        .where(squared_norm < _MAX_NORM)
        .withColumn("vector", F.transform(scaled, lambda x: F.floor(x))),
        "quantised",
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """Build one M-tree per shard from the output of ``quantise``, and return the tree pages."""

    def build_shard_tree(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        tree = MetricTree.build(shard["id"].to_numpy(), as_matrix(shard["vector"]))
        leaf_flags, *array_columns = zip(*tree.pages)
        columns = [pa.repeat(value, len(leaf_flags)) for value in (*key, tree.norm)]
        columns += [pa.array(range(len(leaf_flags))), pa.array(leaf_flags)]
        columns += [
            pa.array([array.ravel() for array in column]) for column in array_columns
        ]
        return pa.table(
            columns, ["dimensions", "shard", "norm", "page", *TreePage._fields]
        )

    sharded_df = _assign_blocks(vectors, _block_counts(vectors, "shards"), "shard")
    return store_scratch(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(
            build_shard_tree, _PAGE_SCHEMA
        ),
        "pages",
    )


def search_index(index_df: DataFrame, queries_df: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each quantised query's top ``k`` inner products.

    Candidates are all vectors with the query's dimension, excluding the one with the query's id.
    If there are fewer than ``k``, all are returned. Ties are broken by ascending id. The result is
    empty if either input is empty.
    """

    def search_tile(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (pages.num_rows and query_block.num_rows):
            return pa.table(dict.fromkeys(_RESULT_COLUMNS, np.zeros(0, np.int64)))
        query_ids = query_block["id"].to_numpy()
        ranking = _read_tree(pages).search(
            query_ids, as_matrix(query_block["vector"]), k
        )
        hits = np.nonzero(ranking.scores != NO_SCORE)
        return pa.table(
            [query_ids[hits[0]], ranking.ids[hits], ranking.scores[hits]],
            _RESULT_COLUMNS,
        )

    shard_counts_df = index_df.groupBy("dimensions").agg(
        (F.max("shard") + 1).alias("shards")
    )
    grid_df = store_scratch(
        shard_counts_df.join(_block_counts(queries_df, "blocks"), "dimensions"), "grid"
    )
    tiled_pages_df = index_df.join(
        broadcast_if_small(grid_df), "dimensions"
    ).withColumn("block", _explode_range("blocks"))
    tiled_queries_df = _assign_blocks(queries_df, grid_df, "block").withColumn(
        "shard", _explode_range("shards")
    )
    tile_keys = ("dimensions", "shard", "block")
    candidates_df = (
        tiled_pages_df.groupBy(*tile_keys)
        .cogroup(
            tiled_queries_df.select(*tile_keys, "id", "vector").groupBy(*tile_keys)
        )
        .applyInArrow(
            search_tile, ", ".join(f"{name} BIGINT" for name in _RESULT_COLUMNS)
        )
    )
    top_k_df = top_k(candidates_df, [F.desc("score"), "id"], k, ["query_id"])
    return top_k_df.select("query_id", "rank", "id", "score")


def _block_counts(vectors: DataFrame, name: str) -> DataFrame:
    num_blocks = F.ceil(F.sum(F.size("vector")) / BLOCK_COMPONENTS)
    return vectors.groupBy(F.size("vector").alias("dimensions")).agg(
        num_blocks.alias(name)
    )


def _assign_blocks(vectors: DataFrame, counts_df: DataFrame, name: str) -> DataFrame:
    return (
        vectors.withColumn("dimensions", F.size("vector"))
        .join(broadcast_if_small(counts_df), "dimensions")
        .withColumn(name, F.pmod(F.xxhash64("id"), F.col(f"{name}s")))
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _read_tree(pages: pa.Table) -> MetricTree:
    pages = pages.sort_by("page")
    dimensions = pages["dimensions"][0].as_py()
    norm = pages["norm"][0].as_py()
    array_columns = (
        [cell.values.to_numpy() for cell in pages[name]]
        for name in TreePage._fields[1:]
    )
    flat_pages = map(TreePage, pages["leaf"].to_pylist(), *array_columns)
    return MetricTree(
        [
            page._replace(vectors=page.vectors.reshape(-1, dimensions))
            for page in flat_pages
        ],
        norm,
    )
