"""Serialise and aggregate per-restaurant totals across the shards of a language model.

Keys are partitioned into buckets. A key is much larger than its totals, so each shard sends each
bucket a *key directory* once, and in every round sends only the totals, in directory order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from newsdesk.llm.arrays import hash_isin, group_indices_by_value
from newsdesk.llm.parcels import (
    HashCodebook,
    zigzag_encode,
    pack,
    zigzag_decode,
    unpack,
)
from newsdesk.llm.restaurants import CUSTOMERS, TABLES, RestaurantFranchise
from newsdesk.llm.word_hashes import extend_hashes


def assign_buckets(
    franchise: RestaurantFranchise, hot_keys: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the bucket of each key.

    A two-word context is co-located with its nearer word, unless that word is in ``hot_keys``.
    """
    keys = franchise.keys
    pairs = franchise.pairs
    near = franchise.near
    buckets = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    is_hot = hash_isin(keys[: pairs.start], hot_keys)
    buckets[pairs] = np.where(is_hot[near], buckets[pairs], buckets[near])
    return buckets


def encode_key_directories(
    franchise: RestaurantFranchise, buckets: np.ndarray, codebook: HashCodebook
) -> Iterator[bytes]:
    """Yield the serialised key directory of each bucket.

    A two-word context is encoded as its farther word plus the 1-based directory position of its
    nearer word. Nearer words that belong to other buckets are appended to the directory.
    """
    words = franchise.keys.copy()
    near = np.full(len(buckets), -1)
    words[franchise.pairs], near[franchise.pairs] = franchise.far, franchise.near
    codes = codebook.look_up(words)
    positions = np.zeros(len(words) + 1, np.int64)
    for bucket, key_indices in group_indices_by_value(buckets):
        near_indices = near[key_indices]
        entries = np.append(
            key_indices,
            np.unique(
                near_indices[(near_indices >= 0) & (buckets[near_indices] != bucket)]
            ),
        )
        positions[entries] = np.arange(1, len(entries) + 1)
        deltas = zigzag_encode(np.diff(positions[near_indices], prepend=0))
        yield pack(deltas, *codebook.spell(words, codes, entries))


def pack_totals(totals: np.ndarray) -> bytes:
    """Compress the totals of one or more seatings, delta-encoding each against the previous one."""
    deltas = zigzag_encode(np.diff(totals, axis=0)).reshape(-1, totals.shape[2])
    return pack(totals[0, CUSTOMERS] - totals[0, TABLES], totals[0, TABLES], *deltas)


def unpack_totals(parcel: bytes) -> np.ndarray:
    """Decode the output of ``pack_totals`` into an array indexed by seating, row and key."""
    extra_customers, tables, *deltas = unpack(parcel)
    rows = [extra_customers + tables, tables]
    for delta in deltas:
        rows.append(rows[-2] + zigzag_decode(delta))
    return np.array(rows).reshape(-1, 2, len(tables))


def sum_shard_totals(
    directories: Sequence[bytes], payloads: Sequence[bytes], codebook: HashCodebook
) -> list[bytes]:
    """Sum totals by key across all shards, and return the packed sums for each shard's keys."""
    shard_keys = [
        _decode_key_directory(directory, codebook) for directory in directories
    ]
    encoded_keys = pa.array(np.concatenate(shard_keys)).dictionary_encode()
    end_offsets = np.cumsum(list(map(len, shard_keys)))
    indices_by_shard = np.split(
        encoded_keys.indices.to_numpy().astype(np.intp), end_offsets[:-1]
    )
    sums = None
    for key_indices, totals in zip(
        indices_by_shard, map(unpack_totals, payloads), strict=True
    ):
        if sums is None:
            sums = np.zeros((len(totals), 2, len(encoded_keys.dictionary)), np.int64)
        for row in np.ndindex(totals.shape[:2]):
            np.add.at(sums[row], key_indices, totals[row])
    return [
        pack_totals(sums.take(key_indices, axis=2)) for key_indices in indices_by_shard
    ]


def _decode_key_directory(directory: bytes, codebook: HashCodebook) -> np.ndarray:
    deltas, *encoded_words = unpack(directory)
    near_positions = zigzag_decode(deltas).cumsum()
    words = codebook.read(*encoded_words)
    key_words = words[: len(near_positions)]
    return np.where(
        near_positions > 0,
        extend_hashes(words[near_positions - 1], key_words),
        key_words,
    )
