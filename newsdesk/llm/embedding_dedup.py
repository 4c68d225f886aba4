"""Near-duplicate detection for embeddings, using lattice LSH and cosine similarity verification.

1. Exact duplicates are collapsed into one vector with a copy count.
2. In each hash table, a vector has a home cell (flagged ``host``) and probes some neighbouring
   cells. Only keys are shuffled to find candidate cells: home cells with more than one vector.
3. Candidate cells are joined to their vectors. Large cells are split into tiles of bounded size.
4. Each tile emits per-vector link counts and a spanning forest rather than its pairs. A pair may
   collide in several tables and is counted only in the first, determined from the pair's own keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.arrays import RaggedArray, group_indices_by_value, iter_sorted_groups
from newsdesk.llm.columns import fingerprint
from newsdesk.llm.lattice import PROBES, LatticeHash, probes_home_cell
from newsdesk.llm.links import find_local_roots, propagate_component_min
from newsdesk.llm.vectors import as_matrix, clean_vectors
from newsdesk.storage.scratch import staged, store_scratch

THRESHOLD = 0.98

# Target recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
RECALL = 0.999

# Approximate number of vectors per block. A tile compares one pair of blocks.
BLOCK_VECTORS = 512

_HASH_BATCH_SIZE = 256
_TILE_KEYS = ("table", "cell", "low_block", "high_block")


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Cluster near duplicates and return ``n_links``, ``component_id`` and ``kept`` for each ID.

    Vectors with the same label and dimension are linked if their cosine similarity is at least
    ``threshold``; there are no false positives. ``component_id`` is the smallest ID in the
    connected component, and that row is kept. A row has no links if its label is null, or its
    vector is null, empty, zero or has a null or non-finite element. Rows with the same ID are
    deduplicated to the one with the greatest vector, and rows with a null ID are dropped. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1], and the recall in (0, 1)")
    is_valid = F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
    with_digest = clean_vectors(df, id_col, vector_col, label=label_col).withColumn(
        "digest", F.when(is_valid, fingerprint("label", "vector"))
    )
    with staged(with_digest) as vectors:
        nodes = store_scratch(
            vectors.where(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies")),
            "originals",
        )
        id_digests = store_scratch(vectors.select("id", "digest"), "members")
        lattice = LatticeHash.design(nodes.count(), threshold, recall)
        distinct_vectors = nodes.join(
            vectors.drop("digest").withColumnRenamed("id", "node"), "node"
        )
        with staged(_with_lsh_cells(distinct_vectors, lattice)) as hashed:
            matches = store_scratch(
                _verify_candidates(_build_tiles(hashed), threshold), "findings"
            )

    edges = (
        matches.where("node != root").select("node", "root").distinct().toDF("a", "b")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = propagate_component_min(
        nodes.withColumn("first", F.col("node")), edges, "first"
    )
    components = store_scratch(components.join(link_counts, "node", "left"), "classes")
    component_id = F.coalesce("first", "id")
    return id_digests.join(components, "digest", "left").select(
        F.col("id").alias(id_col),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _with_lsh_cells(df: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Add the LSH ``cells`` for all hash tables, namespaced by label and dimension."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in group_indices_by_value(
                pc.list_value_length(batch["vector"]).to_numpy()
            ):
                for start in range(0, len(rows), _HASH_BATCH_SIZE):
                    chunk = batch.take(rows[start : start + _HASH_BATCH_SIZE])
                    vectors, norms = _scaled_vectors_and_norms(chunk["vector"])
                    keys = lattice.cells(vectors / norms[:, None]).reshape(
                        len(chunk), -1
                    )
                    keys += chunk["space"].to_numpy()[:, None]
                    cells = RaggedArray(
                        keys.ravel(), np.arange(len(chunk) + 1) * keys.shape[1]
                    )
                    yield chunk.drop_columns("space").append_column(
                        "cells", cells.to_lists()
                    )

    namespace = F.xxhash64("label", F.size("vector")).alias("space")
    schema = "node BIGINT, copies BIGINT, vector ARRAY<DOUBLE>, cells ARRAY<BIGINT>"
    return df.select("node", "copies", "vector", namespace).mapInArrow(
        hash_vectors, schema
    )


def _build_tiles(hashed: DataFrame) -> DataFrame:
    """Replicate each vector in a candidate cell to every tile (block pair) that includes it."""
    entries = hashed.select(
        "node", F.posexplode("cells").alias("place", "cell")
    ).select(
        "node",
        "cell",
        F.floor(F.col("place") / (PROBES + 1)).alias("table"),
        (F.col("place") % (PROBES + 1) == 0).alias("host"),
    )
    candidate_cells = (
        entries.groupBy("cell")
        .agg(F.count("*").alias("vectors"), F.bool_or("host").alias("hosted"))
        .where(F.col("hosted") & (F.col("vectors") > 1))
        .select("cell", F.ceil(F.col("vectors") / BLOCK_VECTORS).alias("blocks"))
    )
    return (
        entries.join(store_scratch(candidate_cells, "busy_cells"), "cell")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select(*_TILE_KEYS, "node", "block", "host")
        .join(hashed, "node")
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs and return each linked node's link count and local root per tile."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, _TILE_KEYS):
            a, b = _find_edges_in_tile(tile, threshold)
            if not len(a):
                continue
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            links = np.bincount(a, copies[b], len(tile)) + np.bincount(
                b, copies[a], len(tile)
            )
            roots = nodes[find_local_roots(len(tile), a, b)]
            result = pa.record_batch(
                {"node": nodes, "links": links.astype(np.int64), "root": roots}
            )
            yield result.filter(links > 0)

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "node"
    )
    return sorted_tiles.mapInArrow(
        verify_tiles, "node BIGINT, links BIGINT, root BIGINT"
    )


def _find_edges_in_tile(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked pairs that first collide in this tile, lower node first."""
    vectors, norms = _scaled_vectors_and_norms(tile["vector"])
    a, b = np.nonzero(
        np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
    )
    if not len(a):
        return a, b
    table, _, low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    is_home = tile["host"].to_numpy(zero_copy_only=False)
    block = tile["block"].to_numpy()
    in_tile = (is_home[a] | is_home[b]) & (
        block[a] + block[b] == low_block + high_block
    )
    a, b = a[in_tile], b[in_tile]
    keys_by_table = (
        as_matrix(tile["cells"]).reshape(len(tile), -1, PROBES + 1).swapaxes(0, 1)
    )
    *earlier_keys, current_keys = keys_by_table[: table + 1]
    for keys in earlier_keys:
        no_collision = ~(
            probes_home_cell(keys[a], keys[b]) | probes_home_cell(keys[b], keys[a])
        )
        a, b = a[no_collision], b[no_collision]
    # If both vectors probe each other's home cell, count the pair only in b's home cell.
    is_first_collision = is_home[b] | ~probes_home_cell(
        current_keys[a], current_keys[b]
    )
    return a[is_first_collision], b[is_first_collision]


def _scaled_vectors_and_norms(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their L2 norms.

    Scaling by a power of two is exact and prevents overflow when squaring.
    """
    vectors = as_matrix(column)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
