"""Encode and decode a corpus with a SentencePiece model, using the tokenizers library.

The model file is shipped in the task closure, and no text is shuffled. The converted tokenizer
must match the original, so every encoding is validated inline: each distinct segment is also
encoded by the sentencepiece library, and each text's ids are decoded for a round-trip check.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from newsdesk.llm.arrays import RaggedArray, iter_text_chunks
from newsdesk.llm.character_map import CharacterMap
from newsdesk.llm.columns import column_type_string
from newsdesk.llm.sentencepiece_model import SPACE_MARKER, PieceModel
from newsdesk.llm.settings import limit_arrow_batch_size
from newsdesk.llm.token_ids import (
    CHUNK_BYTES,
    SegmentCache,
    to_ragged_ids,
    non_whitespace_boundary_masks,
    set_tokenizer_threads,
)

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs_df: DataFrame,
    model_path: str,
    threads: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, returning its id, token ``ids``, ``parity`` and ``round_trip``.

    ``parity`` is true if the sentencepiece library produces the same ids for every segment of the
    text. ``round_trip`` is true if the ids decode back to the text, which fails when the model
    normalises it or it contains the space marker U+2581. Each task uses ``threads`` threads.

    Null text is treated as empty and produces no ids. Long texts are never truncated. Duplicate
    rows and rows with a null id are encoded as usual. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    model_bytes = _read_model(model_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_tokenizer_threads(threads)
        codec = SentencePieceCodec(model_bytes)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids, parity = codec.encode(chunk["text"])
            yield (
                chunk.drop_columns("text")
                .append_column("ids", ids.to_lists())
                .append_column("parity", parity)
                .append_column("round_trip", pc.equal(codec.decode(ids), chunk["text"]))
            )

    schema = f"id {column_type_string(texts_df, 'id')}, ids ARRAY<INT>, parity BOOLEAN, round_trip BOOLEAN"
    return texts_df.mapInArrow(encode_partition, schema).withColumnRenamed("id", id_col)


def decode_ids(
    encoded_df: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids, returning its id and ``text``.

    A null array is treated as empty. Null, control and out-of-vocabulary ids are skipped, even
    between the bytes of one character. Each invalid UTF-8 byte is replaced with U+FFFD. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    ids = F.array_compact(ids_col).cast("array<bigint>")
    ids_df = encoded_df.select(F.col(id_col).alias("id"), ids.alias("ids"))
    model_bytes = _read_model(model_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = SentencePieceCodec(model_bytes)
        for batch in batches:
            texts = codec.decode(RaggedArray.from_lists(batch["ids"]))
            yield pa.record_batch({"id": batch["id"], "text": texts})

    schema = f"id {column_type_string(ids_df, 'id')}, text STRING"
    return ids_df.mapInArrow(decode_partition, schema).withColumnRenamed("id", id_col)


def _read_model(path: str) -> bytes:
    """Read the model file, parsing it once so that an invalid file fails fast on the driver."""
    model_bytes = Path(path).read_bytes()
    PieceModel.parse(model_bytes)
    return model_bytes


class SentencePieceCodec:
    """Encoder and decoder for Arrow columns. Its components are initialised lazily."""

    def __init__(self, model_bytes: bytes):
        self._content = model_bytes
        self._memo = SegmentCache()

    @cached_property
    def model(self) -> PieceModel:
        return PieceModel.parse(self._content)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self.model.tokenizer()

    @cached_property
    def _character_map(self) -> CharacterMap:
        return CharacterMap(self.model.character_map)

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _surfaces(self) -> pa.LargeBinaryArray:
        """Decoding table: each id's surface form, followed by each id's start-of-text form."""
        model = self.model
        surfaces = self.model.surfaces()
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.startswith(SPACE_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces, strict=True)
        ]
        return pa.array(surfaces + leading_surfaces, pa.large_binary())

    def encode(self, texts: pa.StringArray) -> tuple[RaggedArray, pa.BooleanArray]:
        """Return each text's token ids, and whether they match the sentencepiece library's."""
        # Prepend a space so that every segment starts with one, which the space marker replaces.
        prefixed = RaggedArray.from_texts(pc.binary_replace_slice(texts, 0, 0, " "))
        split_mask = self._spaces_between_words(prefixed.values)
        cache_rows = self._memo.look_up(prefixed, split_mask, self._encode_segments)
        is_mismatch = self._memo.results["disputed"].to_numpy(zero_copy_only=False)
        return self._memo.ids(cache_rows), pa.array(
            cache_rows.where(is_mismatch[cache_rows.values]).lengths == 0
        )

    def decode(self, ids: RaggedArray) -> pa.StringArray:
        vocab_size = len(self.model.pieces)
        ids = ids.where((ids.values >= 0) & (ids.values < vocab_size))
        ids = ids.where(pc.binary_length(self._surfaces).to_numpy()[ids.values] > 0)
        if self.model.squeeze_spaces and SPACE_MARKER in self.model.pieces:
            non_space_counts = np.cumsum(
                ids.values != self.model.pieces.index(SPACE_MARKER)
            )
            ids = ids.where(
                non_space_counts
                > np.append(0, non_space_counts)[ids.offsets[ids.owners]]
            )
        ids.values[ids.offsets[:-1][ids.lengths > 0]] += vocab_size
        token_bytes = RaggedArray.from_texts(self._surfaces.take(ids.values))
        texts = (
            RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])
            .to_texts()
            .cast(pa.binary())
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([_INVALID_BYTE_PATTERN.sub("�", text) for text in escaped])

    def _encode_segments(self, segments: pa.LargeStringArray) -> pa.RecordBatch:
        words = (
            pc.utf8_slice_codeunits(segments, 1).to_numpy(zero_copy_only=False).tolist()
        )
        normalised = (
            list(map(self._character_map.apply, words))
            if self.model.character_map
            else words
        )
        encodings = self.tokenizer.encode_batch_fast(
            normalised, add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        is_mismatch = map(operator.ne, ids, self._original.encode(words, num_threads=1))
        return pa.record_batch(
            {
                "ids": to_ragged_ids(ids).to_lists(),
                "disputed": np.fromiter(is_mismatch, bool),
            }
        )

    def _spaces_between_words(self, text_bytes: np.ndarray) -> np.ndarray:
        if not self.model.keeps_words_apart():
            return np.zeros(len(text_bytes), bool)
        starts_non_space, ends_non_space = non_whitespace_boundary_masks(text_bytes)
        return (
            (text_bytes == 0x20)
            & np.roll(ends_non_space, 1)
            & np.roll(starts_non_space, -1)
        )
