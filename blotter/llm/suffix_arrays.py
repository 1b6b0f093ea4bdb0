"""Sparse suffix arrays and the scan that finds repeated substrings in them.

Every window of ``length`` bytes has an anchor (its minimizer): the position of its ``seed``-byte
substring with the lowest hash. Equal windows have the same anchor at the same offset, so only the
suffixes that start at anchors need to be indexed, about one in 35. An entry stores the bytes before
and after its anchor that are covered by the windows anchored there. All comparisons use those bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blotter.llm.blocks import MB, DocumentBlock, expand_runs, mix64, span_hashes
from blotter.llm.parcels import pack_arrays, unpack_arrays

_WINDOWS_AT_ONCE = 2 * MB
_ENTRIES_AT_ONCE = 1 << 16
_SIZE_DTYPE = np.dtype("<u2")


class Entries(NamedTuple):
    """Suffix array entries with their document ids and anchor positions.

    Each record holds the suffix, then the bytes preceding it (both zero-padded), then the two sizes.
    """

    records: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def take(self, indices: np.ndarray) -> "Entries":
        return Entries(*(column[indices] for column in self))

    def sizes(self) -> np.ndarray:
        """Return the number of bytes each entry stores before its anchor and from its anchor onward."""
        return (
            self.records[:, -2 * _SIZE_DTYPE.itemsize :]
            .copy()
            .view(_SIZE_DTYPE)
            .astype(np.int64)
            .T
        )

    def spans(self) -> np.ndarray:
        """Return the ``(doc_id, start, end)`` byte span covered by each entry."""
        before, after = self.sizes()
        return np.column_stack(
            [self.doc_ids, self.positions - before, self.positions + after]
        )

    def packed(self) -> bytes:
        return pack_arrays(*self)


@dataclass(frozen=True)
class WindowSpec:
    """The window length (the minimum length of a repeat) and the seed length used for anchoring."""

    length: int
    seed: int

    @property
    def reach(self) -> int:
        """The maximum number of bytes between the start of a window and its anchor."""
        return self.length - self.seed

    def unpacked(self, payloads: Sequence[bytes]) -> Entries:
        records, doc_ids, positions = unpack_arrays(
            payloads, np.uint8, np.int64, np.int64
        )
        return Entries(
            records.reshape(-1, self.length + self.reach + 2 * _SIZE_DTYPE.itemsize),
            doc_ids,
            positions,
        )


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: first and last window start, anchor position and seed hash."""

    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    seeds: np.ndarray


def iter_anchor_runs(
    block: DocumentBlock, layout: WindowSpec, hot_seeds: Sequence[int] = ()
) -> Iterator[AnchorRuns]:
    """Yield batches of a block's anchor runs in text order, with one run per window for the sorted ``hot_seeds``."""
    for chunk_start in range(0, len(block.data) - layout.length + 1, _WINDOWS_AT_ONCE):
        data = block.data[
            chunk_start : chunk_start + _WINDOWS_AT_ONCE + layout.length - 1
        ]
        anchors = _find_anchors(data, layout)
        within_doc = np.ones(len(anchors), bool)
        boundaries = (
            block.offsets[
                (block.offsets > chunk_start)
                & (block.offsets < chunk_start + len(data))
            ]
            - chunk_start
        )
        for boundary in np.unique(boundaries).tolist():
            within_doc[max(0, boundary - layout.length + 1) : boundary] = False
        continues_run = np.zeros(len(anchors) + 1, bool)
        continues_run[1:-1] = (
            (anchors[:-1] == anchors[1:]) & within_doc[:-1] & within_doc[1:]
        )
        first = np.flatnonzero(within_doc & ~continues_run[:-1])
        last = np.flatnonzero(within_doc & ~continues_run[1:])
        anchors = anchors[first].astype(np.int64)
        seed_hashes = span_hashes(data, anchors, anchors + layout.seed).view(np.int64)

        is_hot = isin_sorted(seed_hashes, hot_seeds)
        run_indices, run_offsets = expand_runs(np.where(is_hot, last - first + 1, 1))
        first, last = (
            first[run_indices] + run_offsets,
            np.where(is_hot, first, last)[run_indices] + run_offsets,
        )
        columns = (
            first + chunk_start,
            last + chunk_start,
            anchors[run_indices] + chunk_start,
            seed_hashes[run_indices],
        )
        for batch_start in range(0, len(run_indices), _ENTRIES_AT_ONCE):
            yield AnchorRuns(
                *(
                    column[batch_start : batch_start + _ENTRIES_AT_ONCE]
                    for column in columns
                )
            )


def iter_anchor_entries(
    block: DocumentBlock, layout: WindowSpec, hot_seeds: Sequence[int]
) -> Iterator[tuple[Entries, np.ndarray]]:
    """Yield batches of entries and their seed hashes, with one entry per run from ``iter_anchor_runs``."""
    padded = np.pad(block.data, (layout.reach, layout.length))
    for first, last, anchors, seed_hashes in iter_anchor_runs(block, layout, hot_seeds):
        doc_indices = np.searchsorted(block.offsets, anchors, "right") - 1
        records = _build_records(
            padded, anchors, anchors - first, last + layout.length - anchors, layout
        )
        yield Entries(
            records, block.doc_ids[doc_indices], anchors - block.offsets[doc_indices]
        ), seed_hashes


def isin_sorted(values: np.ndarray, sorted_values: Sequence[int]) -> np.ndarray:
    """Return a mask of the ``values`` found in ``sorted_values``, which must be in ascending order."""
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def compute_seed_hashes(entries: Entries, layout: WindowSpec) -> np.ndarray:
    """Recompute the seed hashes that ``iter_anchor_entries`` yielded with these entries."""
    starts = np.arange(len(entries.records)) * layout.seed
    return span_hashes(
        entries.records[:, : layout.seed].ravel(), starts, starts + layout.seed
    ).view(np.int64)


def _find_anchors(data: np.ndarray, layout: WindowSpec) -> np.ndarray:
    """Return each window's anchor position. The seed hashes and their sliding minimum are both computed by doubling."""
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(layout.seed):
        mixed = hashes[:-step] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
    min_keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.uint64) << 32
    min_keys |= np.arange(len(min_keys), dtype=np.uint32)
    for step in _doubling_steps(layout.reach + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    return min_keys.astype(np.uint32)


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _build_records(
    padded: np.ndarray,
    anchors: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    layout: WindowSpec,
) -> np.ndarray:
    contexts = sliding_window_view(padded, layout.reach + layout.length)[anchors]
    sizes = np.column_stack([before, after]).astype(_SIZE_DTYPE)
    suffixes = contexts[:, layout.reach :] * (
        np.arange(layout.length, dtype=_SIZE_DTYPE) < sizes[:, 1:]
    )
    prefixes = contexts[:, : layout.reach] * (
        np.arange(layout.reach, 0, -1, dtype=_SIZE_DTYPE) <= sizes[:, :1]
    )
    return np.hstack([suffixes, prefixes, sizes.view(np.uint8)])


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    weights = mix64(np.arange(1, matrix.shape[1] + 1, dtype=np.uint64))
    return mix64(np.einsum("ij,j->i", matrix, weights))


def argsort_suffixes(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable lexicographic sort order and a mask of the sorted rows that equal their predecessor.

    The sort merges presorted runs, so concatenated sorted arrays only need a merge pass.
    """
    keys = np.ascontiguousarray(records).view(f"S{records.shape[1]}").ravel()
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = sorted_keys[1:] == sorted_keys[:-1]
    return order, is_duplicate


def find_shared_windows(
    entries: Entries, ranks: np.ndarray, layout: WindowSpec
) -> np.ndarray:
    """Return ``(doc_id, start, end)`` spans of the windows that a new entry shares with a lower-ranked entry.

    The entries must be in suffix order, and new entries have non-negative ranks. Two windows are equal
    if their entries fall in the same longest-common-prefix (LCP) interval of sufficient length, both in
    suffix order and when sorted by the reversed bytes before the anchors.
    """
    seed_groups = np.cumsum(argsort_suffixes(entries.records[:, : layout.seed])[1] == 0)
    is_candidate = (np.bincount(seed_groups)[seed_groups] > 1) & np.isin(
        seed_groups, seed_groups[ranks >= 0]
    )
    entries = entries.take(is_candidate)
    ranks = ranks[is_candidate]
    seeds = entries.records[:, : layout.seed]
    prefixes = entries.records[:, layout.length :][:, : layout.reach]
    backward_keys = np.hstack([seeds, prefixes[:, ::-1]])
    order, _ = argsort_suffixes(backward_keys)
    inverse_order = np.argsort(order)
    lcp_after = _common_prefix_lengths(entries.records[:, : layout.length])
    lcp_before = _common_prefix_lengths(backward_keys[order])
    lcp_before -= layout.seed

    size_before, size_after = entries.sizes()
    max_before = np.minimum(
        size_before, np.maximum(lcp_before[:-1], lcp_before[1:])[inverse_order]
    )
    max_after = np.minimum(size_after, np.maximum(lcp_after[:-1], lcp_after[1:]))
    min_distance = np.full(len(ranks), layout.length)
    max_distance = np.full(len(ranks), -1)
    for distance in range(layout.reach + 1):
        candidates = np.flatnonzero(
            (max_before >= distance) & (max_after >= layout.length - distance)
        )
        window_ids = np.cumsum(lcp_after < layout.length - distance)[candidates] * (
            len(ranks) + 2
        )
        window_ids += np.cumsum(lcp_before < distance)[inverse_order[candidates]]
        by_rank = np.lexsort((ranks[candidates], window_ids))
        duplicates = candidates[by_rank[1:][np.diff(window_ids[by_rank]) == 0]]
        min_distance[duplicates], max_distance[duplicates] = (
            np.minimum(min_distance[duplicates], distance),
            distance,
        )

    # All windows of an entry contain its seed, so the repeated ones form a single contiguous span.
    starts = entries.positions - max_distance
    ends = entries.positions + layout.length - min_distance
    return np.column_stack([entries.doc_ids, starts, ends])[
        (max_distance >= 0) & (ranks >= 0)
    ]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of adjacent rows, padded with a 0 at both ends."""
    lengths = np.zeros(len(rows) + 1, np.int64)
    mismatches = rows[1:] != rows[:-1]
    lengths[1:-1] = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
    )
    return lengths
