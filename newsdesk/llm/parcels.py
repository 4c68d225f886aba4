"""Compact serialisation of integer arrays, for shuffles where one row per value is too costly."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from newsdesk.llm.arrays import factorize

_HEADER_FORMAT = "<BQQ"


def pack(*arrays: np.ndarray) -> bytes:
    """Narrow each integer array to its smallest width, split it into byte planes and compress it."""
    parts = []
    compressor = zstandard.ZstdCompressor(1)
    for array in arrays:
        unsigned = np.ravel(array).astype(np.int64, copy=False).view(np.uint64)
        width = np.min_scalar_type(unsigned.max(initial=0)).itemsize
        planes = unsigned.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        compressed = compressor.compress(planes.copy().tobytes())
        parts += [
            struct.pack(_HEADER_FORMAT, width, len(unsigned), len(compressed)),
            compressed,
        ]
    return b"".join(parts)


def unpack(payload: bytes) -> Iterator[np.ndarray]:
    """Deserialise the output of ``pack`` into flat int64 arrays."""
    return (array.astype(np.int64, copy=False) for array in unpack_narrow(payload))


def unpack_narrow(payload: bytes) -> Iterator[np.ndarray]:
    """Like ``unpack``, but arrays packed in under 8 bytes per value keep their unsigned dtype."""
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(payload):
        width, count, size = struct.unpack_from(_HEADER_FORMAT, payload, offset)
        offset += struct.calcsize(_HEADER_FORMAT) + size
        planes = np.frombuffer(
            decompressor.decompress(payload[offset - size : offset]), np.uint8
        )
        values = np.empty((count, width), np.uint8)
        for byte_idx, plane in enumerate(planes.reshape(width, count)):
            values[:, byte_idx] = plane
        yield values.view("<i8" if width == 8 else f"<u{width}").ravel()


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Move the sign to the lowest bit so that small negative numbers also pack compactly."""
    return (values << 1) ^ (values >> 63)


def zigzag_decode(encoded: np.ndarray) -> np.ndarray:
    """Invert ``zigzag_encode``."""
    return (encoded >> 1) ^ -(encoded & 1)


class HashCodebook:
    """Dictionary encoding with two-byte codes for ``common`` hashes and three for ``additional``.

    The number of codes of each kind is limited. Hashes are encoded as three arrays: a short code
    for every hash, a long code where the short code is 0, and the raw hash where both are 0.
    """

    CODES = 2**16 - 1
    LONG_CODES = 2**20 - 1

    def __init__(self, common: np.ndarray, additional: np.ndarray):
        common = common[: self.CODES]
        self._short = len(common)
        self._hashes = np.concatenate(
            [common, np.setdiff1d(additional, common)[: self.LONG_CODES]]
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's 1-based codebook id for use in ``spell``, or 0 if it has no code."""
        return (
            pc.index_in(pa.array(hashes), pa.array(self._hashes))
            .fill_null(-1)
            .to_numpy()
            + 1
        )

    def spell(
        self, hashes: np.ndarray, code_ids: np.ndarray, indices: np.ndarray
    ) -> list:
        """Encode the hashes at ``indices`` as short codes, long codes and raw hashes."""
        code_ids = code_ids[indices]
        rare_indices = np.flatnonzero((code_ids == 0) | (code_ids > self._short))
        long_codes = np.maximum(code_ids[rare_indices] - self._short, 0)
        code_ids[rare_indices] = 0
        return [code_ids, long_codes, hashes[indices[rare_indices[long_codes == 0]]]]

    def read(
        self, short_codes: np.ndarray, long_codes: np.ndarray, raw_hashes: np.ndarray
    ) -> np.ndarray:
        """Decode the output of ``spell`` back into hashes."""
        return _decode_hashes(
            self._hashes,
            short_codes,
            _decode_hashes(self._hashes[self._short :], long_codes, raw_hashes),
        )

    def enumerate(
        self, short_codes: np.ndarray, long_codes: np.ndarray, raw_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Factorize ``spell`` output into distinct hashes, in a fixed order, and inverse indices."""
        common, inverse = _compact_codes(self._hashes[: self._short], short_codes)
        coded, rare_inverse = _compact_codes(self._hashes[self._short :], long_codes)
        uncoded, uncoded_inverse = factorize(raw_hashes)
        rare_inverse[np.flatnonzero(long_codes == 0)] = uncoded_inverse + len(coded)
        rare = np.concatenate([coded, uncoded])
        # Both parts are already sorted, so a stable sort only has to merge them.
        order = np.argsort(rare, kind="stable")
        ranks = np.empty(len(rare), np.int32)
        ranks[order] = np.arange(len(common), len(common) + len(rare), dtype=np.int32)
        inverse[np.flatnonzero(short_codes == 0)] = ranks.take(rare_inverse)
        return np.concatenate([common, rare[order]]), inverse


def _compact_codes(
    hashes: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes referenced by ``codes`` and each code's index into that subset."""
    is_used = np.zeros(len(hashes) + 1, bool)
    code_to_index = np.zeros(len(hashes) + 1, np.int32)
    is_used[codes] = True
    used_indices = np.flatnonzero(is_used[1:])
    code_to_index[used_indices + 1] = np.arange(len(used_indices), dtype=np.int32)
    return hashes[used_indices], code_to_index.take(codes)


def _decode_hashes(
    hashes: np.ndarray, codes: np.ndarray, uncoded: np.ndarray
) -> np.ndarray:
    if len(uncoded) == len(codes):
        return uncoded
    decoded = hashes[codes - 1]
    decoded[codes == 0] = uncoded
    return decoded
