"""Bin packing on a histogram of lengths, using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (Combinatorica, 1981). Bins with identical
contents are processed together as one run, so time and memory depend on the capacity rather than
on the number of items.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Items longer than this fraction of the capacity are treated as large.
LARGE_ITEM_RATIO = 1 / 16

# Maximum number of distinct sizes that large items are rounded to.
GROUPS = 256

# Column generation stops once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
MAX_PRICING_ROUNDS = 200

_TOLERANCE = 1e-9


class Placement(NamedTuple):
    """Assignment of same-length items, from ``first_rank`` on, to a run of bins, ``per_bin`` each."""

    length: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    first_offset: int


def plan_packing(counts: np.ndarray, groups: int = GROUPS) -> list[Placement]:
    """Pack ``counts[length]`` items of each length into bins of capacity ``len(counts) - 1``."""
    capacity = len(counts) - 1
    min_large_length = min(int(capacity * LARGE_ITEM_RATIO) + 1, capacity)
    pool = _BinPool(counts)
    pool.best_fit(capacity)
    sizes, demands = _apply_linear_grouping(
        counts, range(capacity - 1, min_large_length - 1, -1), groups
    )
    if len(sizes):
        configurations, bin_counts = optimise_configurations(sizes, demands, capacity)
        slots = [
            np.repeat(sizes, configuration).tolist() for configuration in configurations
        ]
        for rounded_sizes, bin_count in sorted(
            zip(slots, bin_counts, strict=True), reverse=True
        ):
            pool.substitute(rounded_sizes, int(bin_count + 1e-6), min_large_length)
    # Pack the items left over from rounding down fractional bin counts, then the small items.
    for length in range(capacity, 0, -1):
        pool.best_fit(length)
    return pool.placements


def _apply_linear_grouping(
    counts: np.ndarray, lengths: range, groups: int
) -> tuple[np.ndarray, ...]:
    """Split items, longest first, into equal-count groups and round each up to its longest item.

    Returns the rounded sizes and the number of items of each size.
    """
    cumulative_counts = np.cumsum(counts[lengths])
    num_items = int(cumulative_counts.max(initial=0))
    group_starts = np.arange(0, num_items, max(math.ceil(num_items / groups), 1))
    length_idx, group_idx = np.unique(
        np.searchsorted(cumulative_counts, group_starts, "right"), return_index=True
    )
    return np.array(lengths)[length_idx], np.diff(
        group_starts[group_idx], append=num_items
    )


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations, as rows of counts per size, and a fractional bin count for each.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Each size has a dual
    price, and a configuration whose total price exceeds the cost of one bin improves the solution.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal ones would make the simplex method stall on ties.
    bin_counts = basis_inv @ (
        demands + np.random.default_rng(0).random(len(sizes)) * 1e-4
    )
    for _ in range(MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        max_value = (candidates @ basis_inv.sum(axis=0)).max()
        lower_bound = max(bin_counts.sum() / max_value, sizes @ demands / capacity)
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in sizes:
            values = candidates @ basis_inv.sum(axis=0)
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[values.argmax()]
            direction = basis_inv @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step_size = bin_counts[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            bin_counts = np.maximum(bin_counts - direction * step_size, 0)
            basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
    return basis, np.maximum(basis_inv @ demands, 0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_values = np.zeros(capacity + 1)
    best_configs = np.zeros((capacity + 1, len(sizes)))
    for space in range(sizes.min(), capacity + 1):
        values = np.where(sizes <= space, prices + best_values[space - sizes], 0)
        best_idx = values.argmax()
        if values[best_idx] > 0:
            best_values[space], best_configs[space] = (
                values[best_idx],
                best_configs[space - sizes[best_idx]],
            )
            best_configs[space, best_idx] += 1
    return best_configs[capacity - sizes] + np.eye(len(sizes))


class _BinPool:
    """Bins numbered from 0, stored as ``(first_bin, num_bins)`` runs indexed by free space."""

    def __init__(self, counts: np.ndarray):
        self.placements: list[Placement] = []
        self._counts = counts.tolist()
        self._left = counts.tolist()
        self._capacity = len(counts) - 1
        self._runs: list[list[tuple[int, int]]] = [[] for _ in counts]
        self._opened = 0

    def substitute(self, slots: list[int], count: int, min_length: int) -> None:
        """Open ``count`` bins and fill each rounded-size slot with an actual large item.

        Each slot also gets the space left unused by earlier slots and takes the longest item that
        fits. Any space after the last slot is filled the same way. No item loses its slot as a
        result, because placing a longer item early frees its own slot for a shorter one.
        """
        pending = [(*self._open(count), self._capacity, slots[1:])] if count else []
        while pending:
            first_bin, num_bins, free_space, remaining_slots = pending.pop()
            candidate_lengths = range(
                free_space - sum(remaining_slots), min_length - 1, -1
            )
            length = next(
                (length for length in candidate_lengths if self._left[length]), 0
            )
            if not length and not remaining_slots:
                self._runs[free_space].append((first_bin, num_bins))
                continue
            num_used = (
                self._place(length, first_bin, num_bins, 1, free_space)
                if length
                else num_bins
            )
            if num_bins > num_used:
                pending.append(
                    (
                        first_bin + num_used,
                        num_bins - num_used,
                        free_space,
                        remaining_slots,
                    )
                )
            pending.append(
                (first_bin, num_used, free_space - length, remaining_slots[1:])
            )

    def best_fit(self, length: int) -> None:
        """Place each remaining item of ``length`` in the fullest bin it fits, or in a new bin."""
        while num_items := self._left[length]:
            candidate_spaces = (
                space for space in range(length, self._capacity) if self._runs[space]
            )
            free_space = next(candidate_spaces, self._capacity)
            per_bin = min(free_space // length, num_items)
            first_bin, num_bins = (
                self._runs[free_space] or [self._open(num_items // per_bin)]
            ).pop()
            num_used = self._place(length, first_bin, num_bins, per_bin, free_space)
            self._runs[free_space - per_bin * length].append((first_bin, num_used))
            if num_bins > num_used:
                self._runs[free_space].append(
                    (first_bin + num_used, num_bins - num_used)
                )

    def _open(self, count: int) -> tuple[int, int]:
        self._opened += count
        return self._opened - count, count

    def _place(
        self, length: int, first_bin: int, num_bins: int, per_bin: int, free_space: int
    ) -> int:
        """Add ``per_bin`` items to as many bins as possible and return the number of bins used."""
        num_used = min(num_bins, self._left[length] // per_bin)
        rank = self._counts[length] - self._left[length]
        offset = self._capacity - free_space
        self.placements.append(
            Placement(length, rank, first_bin, num_used, per_bin, offset)
        )
        self._left[length] -= num_used * per_bin
        return num_used
