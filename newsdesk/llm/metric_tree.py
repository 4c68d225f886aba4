"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for maximum inner product search.

The inner product is not a metric, so vectors are augmented with one coordinate that gives them all
the same length. A query scaled to that length is then nearest to the highest-scoring vectors.
Distances are used only for pruning, with a tolerance for rounding. Scores are exact integers.
"""

from __future__ import annotations

import heapq
import itertools
from typing import NamedTuple

import numpy as np

from newsdesk.llm.arrays import group_indices_by_value

PAGE_CAPACITY = 64

# Queries visit a page in one batch if their lower bounds differ by less than this fraction of the
# vector length; the rest are requeued.
WAVE_WIDTH = 0.25

# Rounding tolerance for distances, as a fraction of the vector length.
_MARGIN = 1e-6

NO_SCORE = -(2**63) + 1


class TreePage(NamedTuple):
    """A tree node, holding either data vectors with their ids or routing vectors with child pages.

    An entry's radius covers all vectors in its subtree. Its parent distance is the distance to
    this page's routing vector.
    """

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class TopKResults:
    """The running top ``k`` scores and ids of each query, padded with ``NO_SCORE``."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.products = 0

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Merge a block of scores, and return the indices of queries whose top k may differ."""
        may_change = scores.max(axis=1) >= self.scores[query_indices, -1]
        query_indices = query_indices[may_change]
        scores = scores[may_change]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        return query_indices


class MetricTree:
    """An M-tree of integer vectors with squared lengths at most ``norm``. Page 0 is the root."""

    def __init__(self, pages: list[TreePage], norm: int):
        self.pages, self.norm = pages, norm

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> MetricTree:
        """Bulk-load top-down, assigning each vector to the nearest sampled routing vector."""
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        tree = cls([], max(int(squared_norms.max()), 1))
        points = np.column_stack([vectors, np.sqrt(tree.norm - squared_norms)])
        rng = np.random.default_rng(0)
        pending = [(np.arange(len(ids)), np.zeros(len(ids)))]
        for members, parent_distances in pending:
            if len(members) <= PAGE_CAPACITY:
                radii = np.zeros(len(members))
                tree.pages.append(
                    TreePage(
                        True, ids[members], vectors[members], radii, parent_distances
                    )
                )
                continue
            num_pivots = min(PAGE_CAPACITY, 2 * len(members) // PAGE_CAPACITY)
            pivots = rng.choice(len(members), num_pivots, replace=False)
            assignments = (points[members] @ points[members[pivots]].T).argmax(axis=1)
            if np.bincount(assignments).max() > 0.9 * len(members):
                # Duplicate vectors cannot be separated by distance, so assign them round-robin.
                assignments = np.arange(len(members)) % num_pivots
            distances = np.linalg.norm(
                points[members] - points[members[pivots[assignments]]], axis=1
            )
            used_pivots, groups = zip(*group_indices_by_value(assignments))
            pivots = pivots[list(used_pivots)]
            children = len(pending) + np.arange(len(used_pivots))
            radii = np.array([distances[group].max() for group in groups])
            tree.pages.append(
                TreePage(
                    False,
                    children,
                    vectors[members[pivots]],
                    radii,
                    parent_distances[pivots],
                )
            )
            pending += [(members[group], distances[group]) for group in groups]
        return tree

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKResults:
        """Return the top ``k`` vectors for each query, excluding the one with the query's own id.

        A priority queue orders pages by the lower bound on their distance. ``search_radii`` holds
        the distance to each query's current k-th best result; anything provably farther is pruned.
        """
        vector_length = self.norm**0.5
        query_lengths = np.linalg.norm(queries, axis=1)
        scales = 2 * vector_length / np.maximum(query_lengths, 1)
        # Sums of integers are exact in floating point up to 2 ** 53, and much faster.
        queries = (
            queries.astype(float)
            if query_lengths.max() * vector_length < 2**52
            else queries
        )
        top_k = TopKResults(len(queries), k)
        search_radii = np.full(len(queries), np.inf)

        def to_distances(query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(2.0 * self.norm - scales[query_indices, None] * scores, 0)
            )

        queue, tiebreaker = [], itertools.count()

        def enqueue(page_index: int, mask: np.ndarray, *columns: np.ndarray) -> None:
            if mask.any():
                bounds, *others = (column[mask] for column in columns)
                heapq.heappush(
                    queue, (bounds.min(), next(tiebreaker), page_index, bounds, *others)
                )

        zeros = np.zeros(len(queries))
        enqueue(0, zeros == 0, zeros, np.arange(len(queries)), zeros)
        while queue:
            min_bound, _, page_index, bounds, query_indices, pivot_distances = (
                heapq.heappop(queue)
            )
            page = self.pages[page_index]
            in_range = bounds <= search_radii[query_indices]
            in_batch = in_range & (bounds <= min_bound + WAVE_WIDTH * vector_length)
            enqueue(
                page_index, in_range & ~in_batch, bounds, query_indices, pivot_distances
            )

            # Prune with the stored parent distances before computing any inner products.
            entry_bounds = (
                np.abs(pivot_distances[in_batch, None] - page.parent_distances)
                - page.radii
            )
            is_candidate = entry_bounds <= search_radii[query_indices[in_batch], None]
            query_indices, entry_mask = query_indices[in_batch][
                is_candidate.any(axis=1)
            ], is_candidate.any(axis=0)
            if not len(query_indices):
                continue
            scores = (
                queries[query_indices]
                @ page.vectors[entry_mask].astype(queries.dtype).T
            ).astype(np.int64)
            top_k.products += scores.size
            targets = page.targets[entry_mask]
            if page.leaf:
                scores[query_ids[query_indices, None] == targets] = NO_SCORE
                query_indices = top_k.offer(query_indices, scores, targets)
                # All vectors tie for a zero query vector, so its search radius stays infinite.
                query_indices = query_indices[
                    (top_k.scores[query_indices, -1] != NO_SCORE)
                    & (query_lengths[query_indices] > 0)
                ]
                search_radii[query_indices] = (
                    to_distances(query_indices, top_k.scores[query_indices, -1:])[:, 0]
                    + _MARGIN * vector_length
                )
                continue
            for child, radius, distances in zip(
                targets, page.radii[entry_mask], to_distances(query_indices, scores).T
            ):
                enqueue(
                    child,
                    distances - radius <= search_radii[query_indices],
                    distances - radius,
                    query_indices,
                    distances,
                )
        return top_k
