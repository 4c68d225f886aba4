"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build from an Arrow list column. Nulls become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def from_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build from the UTF-8 bytes of an Arrow string column. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray.from_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights`` (one per value) within each row, modulo 2 ** 64."""
        prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
        return np.diff(prefix_sums[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_texts(self) -> pa.LargeStringArray:
        """Wrap rows of UTF-8 bytes as an Arrow string column, without copying or validation."""
        offsets = self.offsets.astype(np.int64, copy=False)
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(self.values)
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique integers and their inverse indices, faster than ``np.unique``."""
    index_bits = len(values).bit_length()
    if (
        values.min(initial=0) >= 0
        and int(values.max(initial=0)).bit_length() + index_bits < 64
    ):
        # Small values leave room to pack their index into the low bits, avoiding an argsort.
        packed = np.sort(values.astype(np.int64) << index_bits | np.arange(len(values)))
        is_first = np.diff(packed >> index_bits, prepend=-1) != 0
        codes = np.empty(len(values), np.int32)
        codes[packed & ((1 << index_bits) - 1)] = (
            np.cumsum(is_first, dtype=np.int32) - 1
        )
        return packed[is_first] >> index_bits, codes
    encoded = pc.dictionary_encode(pa.array(values))
    uniques = encoded.dictionary.to_numpy()
    order = np.argsort(uniques)
    codes = np.empty(len(order), np.int32)
    codes[order] = np.arange(len(order), dtype=np.int32)
    return uniques[order], codes[encoded.indices.to_numpy()]


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` using a hash table."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its ascending indices. Requires non-negative integers."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield int(values[order[start]]), order[start:end]


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        release_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by integer ``key_cols`` into one batch per key."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in key_cols])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            key = key_values[start].tolist()
            if pending and key != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)
    release_memory()
