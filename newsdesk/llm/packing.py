"""Pack documents into fixed-length training sequences, splitting only those that do not fit.

Spark tokenizes the documents, splits them into pieces and counts the pieces of each length. The
packing plan is computed from that histogram alone (see ``packing_plan``). Spark then ranks the
pieces within each length, and the plan maps each rank to a sequence and an offset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.llm.arrays import RaggedArray, concat_ranges, iter_text_chunks
from newsdesk.llm.columns import column_type_string
from newsdesk.llm.packing_plan import Placement, plan_packing
from newsdesk.llm.settings import limit_arrow_batch_size
from newsdesk.llm.token_ids import CHUNK_BYTES, TextEncoder, set_tokenizer_threads
from newsdesk.storage.scratch import store_scratch

SEQUENCE_TOKENS = 1024

# Piece lengths can be heavily skewed, so ranking is salted: each length is split into at least
# MIN_SLICES slices of up to roughly PIECES_PER_SLICE pieces.
MIN_SLICES = 64
PIECES_PER_SLICE = 1_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: the id, ``piece``, ``start``, ``length``, ``ids`` and placement.

    Each document is tokenized and terminated with ``end_id``. Any document longer than ``capacity``
    is split into pieces of that length, of which the first may be shorter. ``ids`` holds a piece's
    tokens as little-endian 32-bit integers, with their checksum in ``ids_crc32``. The piece is
    placed in ``sequence_id`` starting at ``offset``. Sequence ids may have gaps.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows
    with a null id. Ties between pieces of equal length are broken by id and content, so the result
    does not depend on row order. Other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = store_scratch(
        _split_into_pieces(texts, tokenizer_path, end_id, capacity), "pieces"
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        length_counts[length] = count
    # Plan rows describe runs of sequences with the same layout, so capacity bounds the plan's size.
    plan_columns = (
        np.array(plan_packing(length_counts), np.int64)
        .reshape(-1, len(Placement._fields))
        .T
    )
    plan = docs.sparkSession.createDataFrame(
        pa.table(list(plan_columns), names=Placement._fields)
    )

    num_slices = max(MIN_SLICES, math.ceil(length_counts.max() / PIECES_PER_SLICE))
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, ["id", "piece", "ids_crc32"], num_slices)
        .join(F.broadcast(plan), "length")
        .where(
            (relative_rank >= 0) & (relative_rank < F.col("bins") * F.col("per_bin"))
        )
        .select(
            F.col("id").alias(id_col),
            *("piece", "start", "length", "ids", "ids_crc32"),
            F.expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
            (
                F.col("first_offset")
                + relative_rank % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, lengths)`` training rows, with piece lengths."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    texts: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        set_tokenizer_threads(1)
        encoder = None
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json)
            tokens = encoder.encode(RaggedArray.from_texts(chunk["text"]))
            yield _build_piece_batch(chunk["id"], tokens, end_id, capacity)

    schema = f"id {column_type_string(texts, 'id')}, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return texts.mapInArrow(tokenize_and_split, schema).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _build_piece_batch(
    doc_ids: pa.Array, tokens: RaggedArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    doc_lengths = tokens.lengths.astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    token_ids = np.insert(
        tokens.values.astype("<i4", copy=False), tokens.offsets[1:], end_id
    )
    piece_bytes = RaggedArray.from_lengths(
        token_ids.view(np.uint8), (end - start) * token_ids.itemsize
    )
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": piece_bytes.to_texts().cast(pa.binary()),
        }
    )


def _rank_within_length(
    pieces: DataFrame, order: Sequence[str], num_slices: int
) -> DataFrame:
    """Rank each length's pieces from 0, offsetting in-slice ranks by the earlier slices' sizes."""
    salted = pieces.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(num_slices)))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    )
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .select("length", "slice", (cumulative_count - F.col("count")).alias("earlier"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy(*order)
    )
    rank = F.col("earlier") + rank_in_slice - 1
    return salted.join(slice_offsets, ["length", "slice"]).withColumn("rank", rank)
