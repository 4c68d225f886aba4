"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.joins import fits_broadcast, join_side_table
from newsdesk.storage.scratch import IterationCheckpoint, repartition_per_core, staged

# Approximate number of edges a task processes at a time.
EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``edges (a, b)``, labelled by a member node.

    The graph is contracted until no edges remain. In each iteration, every node merges into the
    lowest-hash node that any task finds it connected to. Hashes are reseeded per iteration, so the
    node count is expected to fall by at least a quarter, for long chains as well as stars, and the
    number of iterations is logarithmic (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edge_checkpoint = IterationCheckpoint("edges")
    component_checkpoint = IterationCheckpoint("components")
    edges = edge_checkpoint.advance(
        edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
    )
    levels = []
    with ExitStack() as stack:
        while not levels or not edges.isEmpty():
            representatives = repartition_per_core(
                _choose_representatives(edges, seed=len(levels))
            )
            mapping = stack.enter_context(staged(representatives))
            can_broadcast = fits_broadcast(mapping)
            levels.append((mapping, can_broadcast))
            edges = edge_checkpoint.advance(
                repartition_per_core(_contract_edges(edges, mapping, can_broadcast))
            )

        components, can_broadcast = levels.pop()
        if not levels:
            components = component_checkpoint.advance(components)
        for mapping, can_broadcast_mapping in reversed(levels):
            joined = join_side_table(
                mapping,
                components.toDF("leader", "component"),
                ["leader"],
                "left",
                can_broadcast,
            )
            component = F.coalesce("component", "leader").alias("component")
            components = component_checkpoint.advance(joined.select("node", component))
            can_broadcast = can_broadcast_mapping
    return components.toDF("node", "component")


def _contract_edges(edges: DataFrame, mapping: DataFrame, small: bool) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_side_table(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], small=small
        )
    return (
        edges.where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    chunk_size = EDGES_PER_CHUNK

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_indices], kind="stable")
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        return pa.record_batch(
            {"node": nodes[hash_order], "leader": nodes[hash_order][root]}
        )

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_size:
                yield find_chunk_roots(chunk)
                chunk, num_rows = [], 0
        if num_rows:
            yield find_chunk_roots(chunk)

    return (
        edges.select(
            "a",
            "b",
            *(
                F.xxhash64(endpoint, F.lit(seed)).alias(f"at_{endpoint}")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(find_partition_roots, "node BIGINT, leader BIGINT")
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader"))
    )
