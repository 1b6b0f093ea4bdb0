"""Batch documents into flat, size-bounded byte arrays for vectorized processing within tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MB = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])


class DocumentBlock(NamedTuple):
    """Complete documents in one contiguous buffer. Document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def word_bounds(
        self, is_word_byte: np.ndarray = _IS_WORD_BYTE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start and end position in ``data``, and per-document offsets into those arrays."""
        in_word = is_word_byte[self.data]
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return (
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


def map_blocks(
    texts_df: DataFrame,
    func: Callable[[DocumentBlock], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int = 2 * MB,
) -> DataFrame:
    """Apply ``func`` to blocks of roughly ``block_bytes``. Documents are never split, even if they are larger.

    Each partition is sorted by ``doc_id``, so a retried task produces the same blocks.
    """
    sorted_df = texts_df.select("doc_id", "text").sortWithinPartitions("doc_id")
    return map_partition_blocks(
        sorted_df,
        lambda blocks: chain.from_iterable(map(func, blocks)),
        schema,
        block_bytes,
    )


def map_partition_blocks(
    texts_df: DataFrame,
    func: Callable[[Iterator[DocumentBlock]], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator over its blocks, preserving row order."""

    def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[DocumentBlock]:
        for batch in batches:
            doc_ids, (data, offsets) = batch["doc_id"].to_numpy(), binary_to_buffers(
                batch["text"]
            )
            for start, end in split_by_weight(np.diff(offsets), block_bytes):
                doc_offsets = offsets[start : end + 1]
                yield DocumentBlock(
                    doc_ids[start:end],
                    data[doc_offsets[0] : doc_offsets[-1]],
                    doc_offsets - doc_offsets[0],
                )

    binary_df = texts_df.select("doc_id", col("text").cast("binary"))
    return binary_df.mapInArrow(lambda batches: func(iter_blocks(batches)), schema)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges whose total weight, excluding the last item, is at most ``limit``."""
    offsets = lengths_to_offsets(weights)
    num_splits = max(1, -(-int(offsets[-1]) // limit))
    boundaries = np.searchsorted(
        offsets, np.arange(num_splits) * offsets[-1] // num_splits
    )
    return pairwise(np.unique(np.append(boundaries, len(weights))).tolist())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def binary_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow binary array, without copying the data."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets_slice = slice(values.offset, values.offset + len(values) + 1)
    return (
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int64)[offsets_slice],
    )


def buffers_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. Inverse of ``binary_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]`` using prefix sums."""
    prefix_sums = _powers(_BASE, len(values) + 1)
    prefix_sums[0] = 0
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    span_sums = prefix_sums[ends] - prefix_sums[starts]
    return mix64(span_sums * _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)[starts])


def _powers(base: int, count: int) -> np.ndarray:
    step = 1024
    low_powers = np.cumprod(np.full(step, base, np.uint64))
    high_powers = np.cumprod(np.full(-(-count // step), low_powers[-1]))
    return np.multiply.outer(high_powers, low_powers).ravel()[:count]
