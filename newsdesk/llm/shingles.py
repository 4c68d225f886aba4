"""Vectorised word shingling and set intersection counts for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from newsdesk.llm.arrays import RaggedArray, splitmix64
from newsdesk.llm.word_hashes import extend_hashes, split_words

# Distinct tokens per matrix multiplication, which bounds the size of the incidence matrices.
TOKENS_PER_MATMUL = 4_096


def shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = split_words(texts).hashes
    text_starts = words.offsets[:-1]
    lengths = words.lengths
    hashes = words.values.copy()
    is_valid = np.ones(len(hashes), bool)
    for shift in range(1, width):
        short_text_starts = text_starts[(lengths > 0) & (lengths <= shift)]
        short_text_hashes = hashes[short_text_starts]
        hashes[:-shift] = extend_hashes(hashes[:-shift], words.values[shift:])
        hashes[short_text_starts] = short_text_hashes
        is_valid[(text_starts + lengths - shift)[lengths > shift]] = False
    shingles = RaggedArray(hashes, words.offsets).where(is_valid)
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    is_first_occurrence = np.diff(shingles.values, prepend=0) != 0
    is_first_occurrence[shingles.offsets[:-1][lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def set_digests(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two 64-bit hashes of each set."""
    return sets.sums(sets.values), sets.sums(splitmix64(sets.values))


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    counts = np.zeros((len(left), len(right)), np.int64)
    tokens, left_columns = np.unique(left.values, return_inverse=True)
    if not len(tokens):
        return counts
    right_columns = np.minimum(np.searchsorted(tokens, right.values), len(tokens) - 1)
    sides = (
        RaggedArray(left_columns, left.offsets),
        RaggedArray(right_columns, right.offsets).where(
            tokens[right_columns] == right.values
        ),
    )
    for start in range(0, len(tokens), TOKENS_PER_MATMUL):
        width = min(TOKENS_PER_MATMUL, len(tokens) - start)
        left_matrix, right_matrix = (
            _incidence_matrix(side, start, width) for side in sides
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _incidence_matrix(columns: RaggedArray, start: int, width: int) -> np.ndarray:
    in_range = (columns.values >= start) & (columns.values < start + width)
    matrix = np.zeros((len(columns), width), np.float32)
    matrix[columns.owners[in_range], columns.values[in_range] - start] = 1
    return matrix
