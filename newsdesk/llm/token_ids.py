"""Batch tokenization with a segment cache.

A tokenizer spends most of its time on repeated words. Texts are therefore split at boundaries
that no token can cross, each task encodes each distinct segment once, and the ids are
concatenated. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsdesk.llm.arrays import RaggedArray, release_memory

# A task encodes CHUNK_BYTES of text at a time, and clears its cache once the segments exceed MEMO_BYTES.
CHUNK_BYTES = 2**20
MEMO_BYTES = 2**23

SEGMENTS_PER_CALL = 2**13


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def set_tokenizer_threads(threads: int) -> None:
    """Set the tokenizers library's thread pool size, which defaults to every core on the host."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    if threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(threads)


def to_ragged_ids(id_lists: Sequence[Sequence[int]]) -> RaggedArray:
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return RaggedArray.from_lengths(
        np.fromiter(chain.from_iterable(id_lists), np.int32), lengths
    )


class SegmentCache:
    """Cache of encoder output, with one row per segment holding ``ids`` and any extra columns."""

    def __init__(self):
        self._known = pa.array([], pa.large_string())
        self.results: pa.RecordBatch | None = None

    def look_up(
        self,
        texts: RaggedArray,
        split_mask: np.ndarray,
        encode_fn: Callable[[pa.Array], pa.RecordBatch],
    ) -> RaggedArray:
        """Return the row indices in ``results`` of each text's segments, encoding any cache misses.

        A new segment starts wherever ``split_mask`` is true.
        """
        if self.results is None or self._known.nbytes > MEMO_BYTES:
            self._known = self._known[:0]
            self.results = encode_fn(self._known)
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        segments = pc.dictionary_encode(
            RaggedArray(texts.values, segment_offsets).to_texts()
        )

        # Build the hash table on this batch's segments, the smaller side, and probe it with the cache.
        batch_indices = (
            pc.index_in(self._known, segments.dictionary).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(segments.dictionary), -1, np.int32)
        cache_rows[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = segments.dictionary.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        starts = range(0, len(misses), SEGMENTS_PER_CALL)
        encoded = (
            encode_fn(misses.slice(start, SEGMENTS_PER_CALL)) for start in starts
        )
        self.results = pa.concat_batches([self.results, *encoded])
        self._known = pa.concat_arrays([self._known, misses])
        return RaggedArray(
            cache_rows[segments.indices.to_numpy()],
            np.searchsorted(segment_offsets, texts.offsets),
        )

    def ids(self, cache_rows: RaggedArray) -> RaggedArray:
        """Return each text's token ids, given the result of the most recent ``look_up``."""
        ids = self.results["ids"].take(cache_rows.values)
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.to_numpy()[cache_rows.offsets]
        )


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer loaded from JSON. It adds no special tokens.

    Splitting is only known to be safe for plain byte-level tokenizers; others encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._token_bytes = _byte_level_token_sizes(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._memo = SegmentCache()
        release_memory()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        cache_rows = self._memo.look_up(
            texts, self._cuts(texts.values), self._encode_segments
        )
        return self._memo.ids(cache_rows)

    def _cuts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Mark safe split points: where whitespace starts or letters end, outside added tokens."""
        if self._token_bytes is None:
            return np.zeros(len(text_bytes), bool)
        _, ends_non_space = non_whitespace_boundary_masks(text_bytes)
        is_space = (text_bytes == 0x20) | (text_bytes == 0x0A)
        is_letter = ((text_bytes | 0x20) - ord("a")) < 26
        split_mask = np.roll(ends_non_space, 1) & is_space | np.roll(
            is_letter, 1
        ) & ~is_letter & (text_bytes < 0x80)
        for token in self._added_tokens:
            pattern = re.compile(re.escape(token.content.encode()))
            start = 0
            while match := pattern.search(text_bytes.data, start):
                start = match.start() + 1
                split_mask[start : match.end()] = False
        return split_mask

    def _encode_segments(self, segments: pa.LargeStringArray) -> pa.RecordBatch:
        """Encode segments, concatenating for speed those the tokenizer would split apart anyway."""
        segment_bytes = RaggedArray.from_texts(segments)
        is_input_boundary = ~np.append(self._cuts(segment_bytes.values), False)[
            segment_bytes.offsets
        ]
        is_input_boundary[0] = True
        inputs = (
            RaggedArray(segment_bytes.values, segment_bytes.offsets[is_input_boundary])
            .to_texts()
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ids = to_ragged_ids([encoding.ids for encoding in encodings])
        if not is_input_boundary.all():
            token_ends = np.cumsum(self._token_bytes[ids.values])
            ids = RaggedArray(
                ids.values, np.searchsorted(token_ends, segment_bytes.offsets, "right")
            )
        return pa.record_batch({"ids": ids.to_lists()})


def non_whitespace_boundary_masks(
    text_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the first and last bytes of characters known not to be whitespace.

    These characters are printable ASCII and U+00C0 to U+04FF: Latin, Greek and Cyrillic.
    """
    is_printable = (text_bytes > 0x20) & (text_bytes < 0x7F)
    is_lead_byte = (text_bytes >= 0xC3) & (text_bytes <= 0xD3)
    return is_printable | is_lead_byte, is_printable | np.roll(is_lead_byte, 1)


def _byte_level_token_sizes(config: dict) -> np.ndarray | None:
    """Return each token's length in bytes, or None unless only the byte-level regex splits the text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("type") != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
