"""Vectorized tokenization of batches of texts into 64-bit word hashes.

Words are split on ASCII whitespace, and only A-Z is lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from newsdesk.llm.arrays import RaggedArray, splitmix64

# Words up to this many bytes are hashed in vectorized 8-byte chunks; longer ones individually.
SHORT_WORD_BYTES = 64

_LOWERCASE_TABLE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class HashedWords:
    """Word ``hashes`` per text, with each word's byte offset and length in the combined buffer."""

    hashes: RaggedArray
    starts: np.ndarray
    lengths: np.ndarray


def split_words(texts: RaggedArray) -> HashedWords:
    """Split UTF-8 encoded texts into words and hash each word."""
    content = texts.values
    is_word_byte = np.zeros(len(content) + 2, bool)
    is_word_byte[1:-1] = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
    lengths = np.flatnonzero(is_word_byte[:-1] & ~continues_word) - starts
    hashes = _hash_spans(content.tobytes().translate(_LOWERCASE_TABLE), starts, lengths)
    return HashedWords(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, lengths
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return splitmix64(prefix_hashes * _HASH_MULTIPLIER + word_hashes)


def _hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    int64_windows = np.ndarray(len(content), "<i8", content + bytes(8), strides=(1,))
    hashes = extend_hashes(
        lengths, int64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            int64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = extend_hashes(hashes[pending], chunk)
        pending = pending[remaining > 8]
    for word_idx in pending:
        span = content[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        hashes.view(np.uint64)[word_idx] = xxhash.xxh3_64_intdigest(span)
    return hashes
