"""Locality-sensitive hashing of unit vectors with the E8 lattice (Jegou et al., ICASSP 2008).

Each hash table randomly projects a unit vector onto blocks of eight coordinates and quantizes each
block to its nearest lattice point. E8 is the best known quantizer in eight dimensions, so nearby
vectors are separated less often than on a grid. Multi-probing also checks the cells across the
closest boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from newsdesk.llm.arrays import splitmix64

PROBES = 3

# Projections are scaled so that a pair at the similarity threshold differs by this standard
# deviation.
PAIR_DEVIATION = 0.14

# Blocks are added until a cell is expected to hold at most this many unrelated vectors.
FALSE_POSITIVES_PER_CELL = 0.05
MAX_BLOCKS = 5

_TRIAL_PAIRS = 4_000


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: integer points with an even sum, and those shifted by 1/2."""
    integer = _nearest_even_sum_points(points)
    half_integer = _nearest_even_sum_points(points - 0.5) + 0.5
    squared_errors = [
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(squared_errors[0] <= squared_errors[1], integer, half_integer)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + np.copysign(
        is_max_error * (rounded.sum(axis=-1, keepdims=True) % 2), errors
    )


def _shortest_vectors() -> np.ndarray:
    candidates = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return candidates[
        ((candidates**2).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


# Offsets from a lattice point to its 240 neighbours, one per facet of its Voronoi cell.
NEIGHBOUR_OFFSETS = _shortest_vectors()


@dataclass(frozen=True)
class LatticeHash:
    """``tables`` hash functions of ``blocks`` blocks each, on a lattice scaled by ``spacing``."""

    tables: int
    blocks: int
    spacing: float
    seed: int = 0

    @classmethod
    def design(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> LatticeHash:
        """Choose enough blocks for ``num_vectors`` and tables for ``recall`` at ``threshold``."""
        spacing = math.sqrt(2 - 2 * min(threshold, 0.9999)) / PAIR_DEVIATION
        cells_per_block = max((4 * math.pi / spacing**2) ** 4, 2)
        blocks = math.ceil(
            math.log((num_vectors + 1) / FALSE_POSITIVES_PER_CELL, cells_per_block)
        )
        single_table = cls(1, min(blocks, MAX_BLOCKS), spacing, seed)
        tables = math.log(1 - recall) / math.log(
            1 - single_table._meeting_rate(threshold)
        )
        return replace(single_table, tables=math.ceil(tables))

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the keys of the home cell and ``PROBES`` neighbours, per vector and table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.blocks, 8)
        projection = (
            rng.standard_normal((unit_vectors.shape[1], math.prod(shape)))
            / self.spacing
        )
        return self._keys(
            (unit_vectors @ projection).reshape(-1, *shape) + rng.uniform(0, 2, shape)
        )

    def _keys(self, points: np.ndarray) -> np.ndarray:
        """Compute cell keys. They are linear, so a neighbour's is the home key plus an offset's."""
        multipliers = splitmix64(np.arange(1, points[0].size + 1)).reshape(
            points.shape[1:]
        )
        centres = nearest_e8_points(points)
        home_keys = ((2 * centres).astype(np.int64) * multipliers).sum(
            axis=(2, 3)
        ) + np.arange(self.tables)
        offset_keys = (
            multipliers @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T
        ).reshape(self.tables, -1)
        # The larger the residual's projection onto an offset, the closer the point is to its facet.
        probe_scores = (
            (points - centres).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T
        ).reshape(*home_keys.shape, -1)
        keys = [home_keys]
        for _ in range(PROBES):
            nearest_facet = probe_scores.argmax(axis=2)
            np.put_along_axis(probe_scores, nearest_facet[..., None], -np.inf, axis=2)
            keys.append(home_keys + offset_keys[np.arange(self.tables), nearest_facet])
        return np.stack(keys, axis=2)

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate one table's collision probability at ``cosine`` by simulating projections."""
        rng = np.random.default_rng(self.seed)
        first, noise = (
            rng.standard_normal((2, _TRIAL_PAIRS, 1, self.blocks, 8)) / self.spacing
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        shifts = rng.uniform(0, 2, first.shape)
        a, b = (self._keys(points + shifts)[:, 0] for points in (first, second))
        return ((probes_home_cell(a, b) | probes_home_cell(b, a)).sum() + 1) / (
            _TRIAL_PAIRS + 2
        )


def probes_home_cell(query_keys: np.ndarray, candidate_keys: np.ndarray) -> np.ndarray:
    """Check, per pair in one table, whether the query's keys include the candidate's home cell."""
    return (query_keys == candidate_keys[:, :1]).any(axis=1)
