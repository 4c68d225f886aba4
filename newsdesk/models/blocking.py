"""Partition texts into blocks, one per task, and iterate over a block in small batches (strips)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks with fewer words than this do not justify the overhead of a separate task.
MIN_BLOCK_ENTRIES = 200_000

# Words per strip, chosen so that their vectors fit in the CPU cache.
STRIP_ENTRIES = 6_000


def block_count(texts: DataFrame, max_entries: int) -> int:
    """Return the number of blocks needed for at most about ``max_entries`` ``words`` per block.

    Within that limit, the count is kept low while balancing the load across cores.
    """
    total_entries = texts.agg(F.sum(F.array_size("words"))).first()[0] or 1
    cores = texts.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(total_entries / MIN_BLOCK_ENTRIES))
    return parallelism * math.ceil(total_entries / (parallelism * max_entries))


def assign_block(num_blocks: int, *keys: str) -> Column:
    """Return a row's zero-based block id by hashing ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).cast("int")


def strips(
    sizes: np.ndarray, entries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length texts as (text indices, matrix with one column per text).

    ``entries`` holds the concatenated entries of all texts. Empty texts are skipped.
    """
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order], prepend=0)))[1:]:
        offsets = np.arange(sizes[group[0]])[:, None]
        batch_size = math.ceil(STRIP_ENTRIES / len(offsets))
        for batch_start in range(0, len(group), batch_size):
            text_indices = group[batch_start : batch_start + batch_size]
            yield text_indices, entries[starts[text_indices] + offsets].astype(np.intp)
