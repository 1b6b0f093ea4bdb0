"""Serialize many small records into one compressed binary value (a parcel) to reduce shuffle overhead.

Each Spark row carries tens of bytes of overhead. Operators that emit a record per word therefore
group a block's records by destination and shuffle one row per destination.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import zstandard

_HEADER_FORMAT = "<QB"
_BYTE_WIDTHS = (1, 2, 4, 8)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays, downcasting each to the smallest width that fits and storing it as byte planes."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for array in arrays:
        values = (
            array.ravel().view(f"u{array.itemsize}")
            if array.itemsize == 8
            else array.ravel()
        )
        max_value = int(values.max(initial=0))
        width = next(width for width in _BYTE_WIDTHS if max_value < 256**width)
        chunks.append(
            compressor.compress(struct.pack(_HEADER_FORMAT, len(values), width))
        )
        for plane in (
            values.astype(f"<u{width}", copy=False).view(np.uint8).reshape(-1, width).T
        ):
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decode ``pack_arrays`` output into flat unsigned arrays. Negative values are supported only for 64-bit inputs."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(parcel)
    arrays, offset = [], 0
    while offset < len(data):
        count, width = struct.unpack_from(_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        planes = np.frombuffer(data, np.uint8, count * width, offset).reshape(
            width, count
        )
        arrays.append(np.ascontiguousarray(planes.T).view(f"<u{width}").ravel())
        offset += count * width
    return arrays


def unpack_arrays(parcels: Iterable[bytes], *dtypes: type) -> list[np.ndarray]:
    """Unpack all parcels and concatenate their arrays by position, casting each result to the corresponding dtype."""
    unpacked = [unpack(parcel) for parcel in parcels]
    return [
        np.concatenate(
            [np.empty(0, dtype), *(arrays[index] for arrays in unpacked)],
            dtype=dtype,
            casting="unsafe",
        )
        for index, dtype in enumerate(dtypes)
    ]


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each destination in ascending order with the sorted indices of its records."""
    destinations = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(destinations, kind="stable")
    unique_destinations, starts = np.unique(destinations[order], return_index=True)
    for destination, (start, end) in zip(
        unique_destinations.tolist(), pairwise([*starts.tolist(), len(order)])
    ):
        yield destination, order[start:end]
