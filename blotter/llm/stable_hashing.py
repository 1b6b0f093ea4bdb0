"""P-stable locality-sensitive hashing (LSH) for Euclidean distance, with multi-probe bucket ordering.

Each hash is ``floor(a . v / width + b)`` with Gaussian ``a`` (Datar et al., 2004), and a table's bucket
key combines several hashes. The projection of a neighbor at distance ``r`` is normally distributed around the
query's with standard deviation ``r / width``, which gives the probability that it falls in any given bucket.
Buckets are probed in descending order of probability (Lv et al., "Multi-Probe LSH", 2007).

All tables share a prefix of hashes, which identifies a cell, followed by table-specific hashes. All of a
vector's buckets therefore lie in one cell, so the vector only needs to be stored in that cell.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_SLOT_DEVIATIONS, _BITS_PER_HASH = 3.0, 0.9
_PROBE_OFFSETS = np.arange(-3, 4)
_BISECTIONS, _LEAST_CHANCE = 16, 1e-12


@dataclass(frozen=True)
class Hashes:
    """Rows of hash functions, pre-divided by the slot width. A row's key is linear in its slots, modulo 2 ** 64."""

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    bases: np.ndarray

    @classmethod
    def drawn(
        cls,
        rng: np.random.Generator,
        n_rows: int,
        n_hashes: int,
        dim: int,
        width: float,
    ) -> "Hashes":
        weights = rng.integers(1 << 63, size=(n_rows, n_hashes + 1))
        directions = rng.standard_normal((n_rows, n_hashes, dim)) / width
        return cls(
            directions, rng.random((n_rows, n_hashes)), weights[:, 1:], weights[:, 0]
        )

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Return the projection for each vector, row and hash, in units of the slot width."""
        projections = (
            np.einsum("...d,thd->...th", vectors.astype(np.float64), self.directions)
            + self.shifts
        )
        return np.nan_to_num(projections).clip(-(2.0**52), 2.0**52)

    def keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self.weights).sum(
            axis=-1
        ) + self.bases

    def likeliest(
        self, projections: np.ndarray, stddev: float, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and keys of one query's ``top_k`` perturbations per row, most probable first.

        Probabilities multiply across hashes, so the top perturbations of ``n`` hashes can only extend those of
        the first ``n - 1``. No pruned perturbation is more probable than the last one returned for its row.
        """
        slot_edges = (
            np.append(_PROBE_OFFSETS, _PROBE_OFFSETS[-1] + 1)
            - (projections % 1)[..., None]
        ) / (stddev * math.sqrt(2))
        offset_probs = (
            np.diff(np.frompyfunc(math.erf, 1, 1)(slot_edges).astype(np.float64)) / 2
        )
        rows = np.arange(len(projections))[:, None]
        probs = np.tile([1.0, 0.0], (len(rows), 1))
        keys = np.repeat(self.keys(projections)[:, None], 2, axis=1)
        for hash_probs, weights in zip(offset_probs.transpose(1, 0, 2), self.weights.T):
            probs = (probs[:, :, None] * hash_probs[:, None]).reshape(len(rows), -1)
            keys = (
                keys[:, :, None] + np.multiply.outer(weights, _PROBE_OFFSETS)[:, None]
            ).reshape(len(rows), -1)
            if probs.shape[1] > top_k:
                top_idx = np.argpartition(-probs, top_k, axis=1)[:, :top_k]
                probs = probs[rows, top_idx]
                keys = keys[rows, top_idx]
        order = np.argsort(-probs, axis=1, kind="stable")
        return probs[rows, order], keys[rows, order]


class Probes(NamedTuple):
    """Probe plan for one query: in ``cells[i]``, probe the first ``counts[i]`` entries of ``buckets``."""

    cells: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class HashTables:
    """LSH tables: ``shared`` holds the single row of cell hashes, and ``own`` one row of bucket hashes per table."""

    shared: Hashes
    own: Hashes
    width: float

    @classmethod
    def fit(
        cls,
        dim: int,
        n_vectors: int,
        variance: float,
        tables: int,
        bucket_size: int,
        cell_size: int,
        seed: int,
    ) -> "HashTables":
        """Build tables with slots three standard deviations wide and roughly the given bucket and cell sizes."""

        def estimate_hash_count(target_size: int) -> int:
            return round(math.log2(max(1, n_vectors / target_size)) / _BITS_PER_HASH)

        rng = np.random.default_rng([seed, dim])
        n_shared = estimate_hash_count(cell_size)
        width = (
            _SLOT_DEVIATIONS * math.sqrt(variance) if 0 < variance < math.inf else 1.0
        )
        table_hashes = Hashes.drawn(
            rng, tables, max(1, estimate_hash_count(bucket_size) - n_shared), dim, width
        )
        return cls(Hashes.drawn(rng, 1, n_shared, dim, width), table_hashes, width)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return self.shared.keys(self.shared.places(vectors))[:, 0]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key within the cell for each vector and table. Keys differ between tables."""
        return self.own.keys(self.own.places(vectors)).astype(np.int32)

    def probes(
        self, query: np.ndarray, distance: float, recall: float, max_probes: int
    ) -> Probes | None:
        """Select the most probable buckets needed to find a neighbor at ``distance`` with probability ``recall``.

        Returns None if ``max_probes`` buckets are not enough.
        """
        stddev = max(distance / self.width, 1e-12)
        top_k = 64
        while True:
            (cell_probs,), (cells,) = self.shared.likeliest(
                self.shared.places(query), stddev, 4 * top_k
            )
            table_probs, keys = self.own.likeliest(
                self.own.places(query), stddev, top_k
            )
            bucket_probs, buckets, cumulative_recall = _merged(table_probs, keys)

            # A probe's probability is P(cell) * P(bucket). The top-k lists cover every probe above the threshold.
            threshold = max(
                cell_probs[-1] * bucket_probs[0],
                cell_probs[0] * table_probs[:, -1].max(),
                _LEAST_CHANCE,
            )
            counts = _count_probes_above(threshold, cell_probs, bucket_probs)
            if cumulative_recall[counts] @ cell_probs >= recall:
                break
            if counts.sum() > max_probes or threshold == _LEAST_CHANCE:
                return None
            top_k *= 4

        # Binary search for the highest probability threshold that still meets the target recall.
        upper_bound = 1.0
        for _ in range(_BISECTIONS):
            mid_counts = _count_probes_above(
                mid := math.sqrt(threshold * upper_bound), cell_probs, bucket_probs
            )
            if cumulative_recall[mid_counts] @ cell_probs >= recall:
                threshold, counts = mid, mid_counts
            else:
                upper_bound = mid
        return (
            Probes(cells[counts > 0], counts[counts > 0], buckets)
            if counts.sum() <= max_probes
            else None
        )


def _count_probes_above(
    threshold: float, cell_probs: np.ndarray, bucket_probs: np.ndarray
) -> np.ndarray:
    """Count the buckets in each cell whose joint probability exceeds ``threshold``."""
    return np.searchsorted(
        -bucket_probs, -threshold / np.maximum(cell_probs, _LEAST_CHANCE)
    )


def _merged(
    probs: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge all tables' buckets by descending probability, returning probabilities, keys and each prefix's recall."""
    order = np.argsort(-probs.ravel(), kind="stable")
    table_probs = np.zeros((len(order) + 1, len(probs)))
    table_probs[np.arange(len(order)) + 1, order // probs.shape[1]] = probs.ravel()[
        order
    ]
    cumulative_recall = 1 - (1 - table_probs.cumsum(axis=0)).prod(axis=1)
    return probs.ravel()[order], keys.ravel()[order].astype(np.int32), cumulative_recall
