"""Vectorized XXH64 and CRC-32 hashing that avoids creating a Python object for each short byte string.

Strings are sorted by length and stored as the rows of a matrix, so each hash step is one NumPy operation
on a column. Strings of at least the row width fall back to the library, as their size amortizes the call overhead.
"""

import zlib
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from blotter.llm.blocks import binary_to_buffers, lengths_to_offsets

# XXH64 uses a single accumulator for inputs shorter than this many bytes.
_WIDTH = 32
# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_ALL_ONES = 0xFFFFFFFF
_CRC32_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _ALL_ONES) ^ _ALL_ONES for byte in range(256)], np.uint32
)


def xxh64(values: pa.Array) -> np.ndarray:
    """Compute the XXH64 hash (seed 0) of each value in a binary array. The array must not contain nulls."""
    return _hash_values(values, _xxh64_rows, xxh64_intdigest, np.uint64)


def crc32(values: pa.Array) -> np.ndarray:
    """Compute the CRC-32 of each value in a binary array. The array must not contain nulls."""
    return _hash_values(values, _crc32_rows, zlib.crc32, np.uint32)


def _hash_values(
    values: pa.Array,
    batch_hash: Callable,
    scalar_hash: Callable[[bytes], int],
    dtype: type,
) -> np.ndarray:
    """Hash short values with ``batch_hash`` and long values with ``scalar_hash``.

    ``batch_hash`` receives the byte matrix and ``group_offsets``. Values of length ``n`` are in rows
    ``group_offsets[n]:group_offsets[n + 1]``.
    """
    hashes = np.empty(len(values), dtype)
    if not len(values):
        return hashes
    data, offsets = binary_to_buffers(values)
    lengths = np.minimum(np.diff(offsets), _WIDTH).astype(np.uint8)
    group_offsets = lengths_to_offsets(np.bincount(lengths)[:_WIDTH]).tolist()
    short_idx, long_idx = np.split(
        np.argsort(lengths, kind="stable"), group_offsets[-1:]
    )

    windows = np.ndarray(
        len(data) + 1, f"V{_WIDTH}", np.pad(data, (0, _WIDTH)), strides=(1,)
    )
    hashes[short_idx] = batch_hash(
        windows[offsets[short_idx]].view(np.uint8).reshape(-1, _WIDTH), group_offsets
    )
    hashes[long_idx] = np.fromiter(
        map(scalar_hash, values.take(long_idx).to_numpy(zero_copy_only=False)),
        dtype,
        len(long_idx),
    )
    return hashes


def _xxh64_rows(rows: np.ndarray, group_offsets: list[int]) -> np.ndarray:
    lanes64 = rows.view("<u8")
    lanes32 = rows.view("<u4")
    hashes = np.empty(len(rows), np.uint64)
    for length, (start, end) in enumerate(pairwise(group_offsets)):
        state = _P5 + np.uint64(length)
        for lane in lanes64[start:end, : length // 8].T:
            state = (
                _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27) * _P1 + _P4
            )
        if length & 4:
            state = (
                _rotate_left(state ^ lanes32[start:end, length // 4 - 1] * _P1, 23)
                * _P2
                + _P3
            )
        for byte in rows[start:end, length & ~3 : length].T:
            state = _rotate_left(state ^ byte * _P5, 11) * _P1
        hashes[start:end] = state
    hashes = (hashes ^ (hashes >> 33)) * _P2
    hashes = (hashes ^ (hashes >> 29)) * _P3
    return hashes ^ (hashes >> 32)


def _crc32_rows(rows: np.ndarray, group_offsets: list[int]) -> np.ndarray:
    states = np.full(len(rows), _ALL_ONES, np.uint32)
    for column, start in enumerate(group_offsets[1:]):
        active_states = states[start:]
        table_indices = active_states.astype(np.uint8) ^ rows[start:, column]
        active_states >>= 8
        active_states ^= _CRC32_TABLE.take(table_indices)
    return ~states


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
