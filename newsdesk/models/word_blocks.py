"""Block-partitioned sparse document-term matrix for models whose weights are keyed by word.

Texts are partitioned into blocks and words into shards once; neither is shuffled again. In each
iteration, every shard sends every block one message with the vectors of their shared words, and
receives one reply with a sum per word. No task holds more than one block's or shard's vocabulary,
and even the most frequent word is sent only once per block. Between iterations the model stays
packed as one row per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from newsdesk.models.blocking import block_count, assign_block, strips
from newsdesk.session import ITERATIVE_JOB_SETTINGS, default_settings
from newsdesk.storage.scratch import cached, materialize

# Approximate maximum number of word occurrences per block. A block's vocabulary grows far more
# slowly than its size, so larger blocks reduce the data shuffled per iteration.
BLOCK_ENTRIES = 6_000_000

# Approximate maximum number of vectors a shard sends per iteration.
SHARD_VECTORS = 300_000

_BLOCK_SCHEMA = "block INT, texts BINARY, sizes BINARY, entries BINARY, words ARRAY<STRING>, uses ARRAY<BIGINT>"
_SHARD_SCHEMA = "shard INT, words ARRAY<STRING>, uses BINARY, blocks BINARY, in_block BINARY, in_shard BINARY"
_BLOCK_MESSAGE_SCHEMA = "shard INT, block INT, in_block BINARY, in_shard BINARY, uses BINARY, vectors BINARY"
_SHARD_MESSAGE_SCHEMA = "shard INT, block INT, in_shard BINARY, vectors BINARY"
_MODEL_SCHEMA = (
    "shard INT, words BIGINT, sums ARRAY<DOUBLE>, squares ARRAY<DOUBLE>, vectors BINARY"
)
_VECTOR_SCHEMA = "word STRING, vector ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Block:
    """A partition of texts, with each word's ``vectors`` row and IDF weight (``rarity``).

    An *entry* is one word of one text. ``entries`` holds the word IDs of all texts, concatenated.
    """

    texts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray
    rarity: np.ndarray
    vectors: np.ndarray

    def strips(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text indices and their word IDs, with one column per text."""
        return strips(self.sizes, self.entries)


@dataclass(frozen=True)
class _PartitionedCache:
    """Cached ``rows``, one per ``key`` in ``range(count)``, each in its own partition."""

    rows: DataFrame
    key: str
    count: int

    def meet(
        self, other_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup with ``other_df`` by key and apply ``func``. Only ``other_df`` is shuffled."""
        cogrouped = self.rows.groupBy(self.key).cogroup(
            _partition_and_group(other_df, self.key, self.count)
        )
        return cogrouped.applyInArrow(func, schema)


class WordBlocks:
    """A corpus of ``texts`` documents in blocks, with shards that map each word to its blocks.

    A model maps each word to a vector, whose first ``width`` dimensions are sent to the blocks. A
    *packed* model has one row per shard, with its vocabulary size (``words``) and the
    per-dimension ``sums`` and sums of ``squares`` of its vectors.
    """

    def __init__(
        self,
        blocks: _PartitionedCache,
        shards: _PartitionedCache,
        texts: int,
        width: int,
    ):
        self._blocks, self._shards = blocks, shards
        self._open = partial(_open, texts=texts, width=width)
        self._width = width

    def pack(self, model: DataFrame) -> DataFrame:
        """Pack a ``(word, vector)`` table into one row per shard. Missing words get zeros."""
        width = self._width
        sharded = model.select(
            assign_block(self._shards.count, "word").alias("shard"), "word", "vector"
        )
        return self._shards.meet(
            sharded,
            lambda shard, rows: _pack_model_shard(shard, rows, width),
            _MODEL_SCHEMA,
        )

    def unpack(self, packed_model: DataFrame) -> DataFrame:
        """Convert a packed model to a ``(word, vector)`` table."""

        def unpack_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "word": shard["words"][0].values,
                    "vector": to_list_array(_unpack_vectors(model)),
                }
            )

        return self._shards.meet(packed_model, unpack_shard, _VECTOR_SCHEMA)

    def apply(
        self, packed_model: DataFrame, block_fn: Callable[[Block], dict], schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to every block and return the resulting columns as a DataFrame."""
        load_block = self._open

        def process_block(stored: pa.Table, parcels: pa.Table) -> pa.Table:
            return pa.table(block_fn(load_block(stored, parcels)))

        return self._blocks.meet(self._parcels(packed_model), process_block, schema)

    def sum_by_word(
        self, model: DataFrame, block_fn: Callable[[Block], np.ndarray], width: int
    ) -> DataFrame:
        """Sum the per-word rows from ``block_fn`` across blocks, returning ``(word, vector)``."""
        return self.unpack(self.sum_packed(self.pack(model), block_fn, width))

    def sum_packed(
        self,
        packed_model: DataFrame,
        block_fn: Callable[[Block], np.ndarray],
        width: int,
    ) -> DataFrame:
        """Like ``sum_by_word``, but take and return a packed model for use in iterations."""
        load_block = self._open

        def compute_partial_sums(stored: pa.Table, parcels: pa.Table) -> pa.Table:
            sums = block_fn(load_block(stored, parcels))
            payloads = [
                _encode_sparse(sums[_from_bytes(cell)]) for cell in parcels["in_block"]
            ]
            return parcels.select(["shard", "block", "in_shard"]).append_column(
                "vectors", [payloads]
            )

        def merge_partial_sums(shard: pa.Table, partial_sums: pa.Table) -> pa.Table:
            sums = np.zeros((len(shard["words"][0]), width))
            for row in np.argsort(partial_sums["block"].to_numpy()):
                word_ids = _from_bytes(partial_sums["in_shard"][row])
                sums[word_ids] += _decode_sparse(
                    partial_sums["vectors"][row], len(word_ids), width
                )
            return _build_model_row(shard, sums)

        partial_sums = self._blocks.meet(
            self._parcels(packed_model), compute_partial_sums, _SHARD_MESSAGE_SCHEMA
        )
        return self._shards.meet(partial_sums, merge_partial_sums, _MODEL_SCHEMA)

    def _parcels(self, packed_model: DataFrame) -> DataFrame:
        width = self._width
        return self._shards.meet(
            packed_model,
            lambda shard, model: _build_block_messages(shard, model, width),
            _BLOCK_MESSAGE_SCHEMA,
        )


@contextmanager
def word_blocks(texts: DataFrame, width: int) -> Iterator[WordBlocks]:
    """Partition ``texts`` into cached blocks and shards.

    ``texts`` must be materialised, with a ``text`` ID and a non-empty array of distinct ``words``.
    """
    spark = texts.sparkSession
    num_blocks = block_count(texts, BLOCK_ENTRIES)
    assigned = texts.select(
        assign_block(num_blocks, "text").alias("block"), "text", "words"
    )
    packed_blocks = materialize(
        _partition_and_group(assigned, "block", num_blocks).applyInArrow(
            _pack_block, _BLOCK_SCHEMA
        )
    )
    num_vectors = packed_blocks.agg(F.sum(F.size("words"))).first()[0] or 1
    num_shards = max(
        math.ceil(num_vectors / SHARD_VECTORS),
        min(num_blocks, spark.sparkContext.defaultParallelism),
    )
    word_locations = (
        packed_blocks.select("block", F.posexplode(F.arrays_zip("words", "uses")))
        .selectExpr("block", "pos AS in_block", "col.words AS word", "col.uses")
        .withColumn("shard", assign_block(num_shards, "word"))
    )
    routing_table = _partition_and_group(
        word_locations, "shard", num_shards
    ).applyInArrow(_route, _SHARD_SCHEMA)
    with (
        cached(
            packed_blocks.drop("words", "uses").repartitionById(num_blocks, "block")
        ) as blocks_df,
        cached(routing_table.repartitionById(num_shards, "shard")) as shards_df,
        default_settings(spark, ITERATIVE_JOB_SETTINGS),
    ):
        caches = _PartitionedCache(blocks_df, "block", num_blocks), _PartitionedCache(
            shards_df, "shard", num_shards
        )
        yield WordBlocks(*caches, texts.count(), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _partition_and_group(df: DataFrame, key: str, num_partitions: int) -> GroupedData:
    return df.repartitionById(num_partitions, key).groupBy(key)


def _pack_block(texts: pa.Table) -> pa.Table:
    """Pack a block into one row. Arrays are stored as bytes so tasks read them unconverted."""
    texts = texts.append_column("size", pc.list_value_length(texts["words"]))
    texts = texts.sort_by([("size", "ascending"), ("text", "ascending")])
    encoded = texts["words"].combine_chunks().flatten().dictionary_encode()
    offsets = [0, len(encoded.dictionary)]
    return pa.table(
        {
            "block": texts["block"][:1],
            "texts": [_to_bytes(texts["text"], np.int64)],
            "sizes": [_to_bytes(texts["size"])],
            "entries": [_to_bytes(encoded.indices)],
            "words": pa.ListArray.from_arrays(offsets, encoded.dictionary),
            "uses": pa.ListArray.from_arrays(offsets, np.bincount(encoded.indices)),
        }
    )


def _route(places: pa.Table) -> pa.Table:
    """Build a shard's routing row: words, document frequencies, and shard- and block-local IDs."""
    places = places.sort_by([("block", "ascending"), ("in_block", "ascending")])
    encoded = places["word"].combine_chunks().dictionary_encode()
    return pa.table(
        {
            "shard": places["shard"][:1],
            "words": pa.ListArray.from_arrays(
                [0, len(encoded.dictionary)], encoded.dictionary
            ),
            "uses": [_to_bytes(np.bincount(encoded.indices, places["uses"]), np.int64)],
            "blocks": [_to_bytes(places["block"])],
            "in_block": [_to_bytes(places["in_block"])],
            "in_shard": [_to_bytes(encoded.indices)],
        }
    )


def _pack_model_shard(shard: pa.Table, model: pa.Table, width: int) -> pa.Table:
    """Build a shard's packed model row from its ``(word, vector)`` rows."""
    flat_values = model["vector"].combine_chunks().flatten().to_numpy()
    vectors = np.append(flat_values, np.zeros(width)).reshape(-1, width)
    row_indices = pc.index_in(shard["words"][0].values, model["word"].combine_chunks())
    return _build_model_row(
        shard, vectors[row_indices.fill_null(len(model)).to_numpy()]
    )


def _build_model_row(shard: pa.Table, vectors: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "shard": shard["shard"],
            "words": [len(vectors)],
            "sums": [vectors.sum(axis=0)],
            "squares": [np.einsum("wa,wa->a", vectors, vectors)],
            "vectors": [_encode_sparse(vectors)],
        }
    )


def _unpack_vectors(model: pa.Table) -> np.ndarray:
    return _decode_sparse(
        model["vectors"][0], model["words"][0].as_py(), len(model["sums"][0])
    )


def _build_block_messages(shard: pa.Table, model: pa.Table, width: int) -> pa.Table:
    """Build one message per destination block from a shard's packed model row."""
    vectors = _unpack_vectors(model)[:, :width]
    doc_freqs = _from_bytes(shard["uses"][0], np.int64)
    block_ids, offsets = np.unique(_from_bytes(shard["blocks"][0]), return_index=True)
    block_word_ids = np.split(_from_bytes(shard["in_block"][0]), offsets[1:])
    shard_word_ids = np.split(_from_bytes(shard["in_shard"][0]), offsets[1:])
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(block_ids)),
            "block": block_ids,
            "in_block": list(map(_to_bytes, block_word_ids)),
            "in_shard": list(map(_to_bytes, shard_word_ids)),
            "uses": [
                _to_bytes(doc_freqs[word_ids], np.int64) for word_ids in shard_word_ids
            ],
            "vectors": [
                _encode_sparse(vectors[word_ids]) for word_ids in shard_word_ids
            ],
        }
    )


def _open(stored: pa.Table, parcels: pa.Table, texts: int, width: int) -> Block:
    word_ids_by_message = list(map(_from_bytes, parcels["in_block"]))
    vocab_size = sum(map(len, word_ids_by_message))
    doc_freqs = np.empty(vocab_size)
    vectors = np.empty((vocab_size, width))
    for row, word_ids in enumerate(word_ids_by_message):
        doc_freqs[word_ids] = _from_bytes(parcels["uses"][row], np.int64)
        vectors[word_ids] = _decode_sparse(
            parcels["vectors"][row], len(word_ids), width
        )
    sizes = _from_bytes(stored["sizes"][0])
    entries = _from_bytes(stored["entries"][0])
    idf = np.log((texts + 1) / doc_freqs)
    return Block(
        _from_bytes(stored["texts"][0], np.int64), sizes, entries, idf, vectors
    )


def _to_bytes(values: ArrayLike, kind: type = np.int32) -> bytes:
    return np.asarray(values, kind).tobytes()


def _from_bytes(cell: pa.BinaryScalar, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), kind)


def _encode_sparse(vectors: np.ndarray) -> bytes:
    """Serialise ``vectors`` as the non-zero values followed by a bitmask of their positions."""
    nonzero_mask = vectors != 0
    return (
        vectors.take(np.flatnonzero(nonzero_mask)).tobytes()
        + np.packbits(nonzero_mask).tobytes()
    )


def _decode_sparse(cell: pa.BinaryScalar, num_rows: int, width: int) -> np.ndarray:
    """Deserialise vectors written by ``_encode_sparse``."""
    value_bytes, bitmask = np.split(
        _from_bytes(cell, np.uint8), [-math.ceil(num_rows * width / 8)]
    )
    vectors = np.zeros(num_rows * width)
    vectors[np.flatnonzero(np.unpackbits(bitmask).view(bool))] = value_bytes.view(float)
    return vectors.reshape(num_rows, width)
