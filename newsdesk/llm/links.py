"""Cluster near duplicates by finding connected components over their pairwise links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.components import connected_components
from newsdesk.storage.scratch import materialize_narrow


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map nodes ``0 .. num_nodes - 1`` to the smallest node connected by edges ``src[i], dst[i]``.

    This lets a task emit one edge per node, to its root, instead of every edge that it found.
    """
    root = np.arange(num_nodes)
    edges = np.stack([src, dst])
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return root


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Set each ``node``'s ``column`` to the minimum over its component in ``edges (a, b)``."""
    members = nodes.join(connected_components(edges), "node")
    # Materialize to get a plain join input, so adaptive execution can split a skewed component.
    component_mins = materialize_narrow(
        members.groupBy("component").agg(F.min(column).alias("least")), "least"
    )
    node_mins = (
        members.select("node", "component")
        .join(component_mins, "component")
        .drop("component")
    )
    return (
        nodes.join(node_mins, "node", "left")
        .withColumn(column, F.coalesce("least", column))
        .drop("least")
    )
