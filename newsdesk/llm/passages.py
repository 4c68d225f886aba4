"""Split texts into passages and extract vocabulary-free features from each passage."""

from __future__ import annotations

import string

import numpy as np

from newsdesk.llm.arrays import RaggedArray, concat_ranges
from newsdesk.llm.word_hashes import extend_hashes, split_words

PASSAGE_BYTES = 512

# Byte classes for the histogram. All other bytes are control characters and form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b"\t\r",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)

_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
_NUM_NGRAM_ORDERS = 3

NUM_FEATURES = (
    _NUM_BYTE_CLASSES + _WORD_LENGTH_BINS + _WORD_BUCKETS + 2 * _NUM_NGRAM_ORDERS + 1
)


def extract_passage_features(texts: RaggedArray) -> RaggedArray:
    """Return one row of ``NUM_FEATURES`` values in [0, 1] per passage, grouped by text.

    Each text is split into equal passages of at most ``PASSAGE_BYTES``; an empty text is one
    passage. Features are square roots of proportions: bytes by class, words by length and by hash
    bucket, passage length relative to the maximum, and word 1- to 3-grams by whether they occurred
    earlier in the same text.
    """
    passage_counts = np.maximum(-(-texts.lengths // PASSAGE_BYTES), 1)
    text_idx = np.repeat(np.arange(len(texts)), passage_counts)
    passage_idx = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    starts = (
        texts.offsets[text_idx]
        + texts.lengths[text_idx] * passage_idx // passage_counts[text_idx]
    )
    byte_offsets = np.append(starts, len(texts.values))

    words = split_words(texts)
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    features = [
        _normalised_histograms(
            RaggedArray(byte_classes, byte_offsets), _NUM_BYTE_CLASSES
        ),
        _normalised_histograms(
            RaggedArray(np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1, word_offsets),
            _WORD_LENGTH_BINS,
        ),
        _normalised_histograms(
            RaggedArray(words.hashes.values & (_WORD_BUCKETS - 1), word_offsets),
            _WORD_BUCKETS,
        ),
        np.diff(byte_offsets)[:, None] / PASSAGE_BYTES,
    ]
    first_word_idx = words.hashes.offsets[:-1][words.hashes.lengths > 0]
    ngram_hashes = unigram_hashes = extend_hashes(
        words.hashes.owners, words.hashes.values
    )
    for _ in range(_NUM_NGRAM_ORDERS):
        features.append(
            _normalised_histograms(
                RaggedArray(_is_duplicate(ngram_hashes), word_offsets), 2
            )
        )
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[first_word_idx] = 0
        ngram_hashes = extend_hashes(prefix_hashes, unigram_hashes)
    return RaggedArray.from_lengths(np.sqrt(np.hstack(features)), passage_counts)


def _normalised_histograms(passages: RaggedArray, num_bins: int) -> np.ndarray:
    """Return each passage's relative frequencies of the values ``0 .. num_bins - 1``."""
    flat_indices = np.repeat(np.arange(len(passages)) * num_bins, passages.lengths)
    flat_indices += passages.values
    counts = np.bincount(flat_indices, minlength=len(passages) * num_bins).reshape(
        -1, num_bins
    )
    return counts / np.maximum(passages.lengths, 1)[:, None]


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that occurred earlier. The low bits hold the index and are not compared."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(hashes >> index_bits << index_bits | np.arange(len(hashes)))
    duplicate_keys = sorted_keys[1:][np.diff(sorted_keys >> index_bits) == 0]
    duplicate_mask = np.zeros(len(hashes), bool)
    duplicate_mask[duplicate_keys & ((1 << index_bits) - 1)] = True
    return duplicate_mask
