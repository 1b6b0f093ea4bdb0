"""A NumPy-backed open-addressing hash table that assigns a slot to each distinct n-gram in a batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.byte_hashes import crc32, xxh64

_EMPTY_SLOT = -1


@dataclass(frozen=True)
class GramTable:
    """Interned n-grams. ``buckets`` and ``counts`` are per slot (0 if empty); ``slots`` is per occurrence."""

    buckets: np.ndarray
    counts: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.Array, n_buckets: int) -> "GramTable":
        """Build a table from byte strings. The bucket is the CRC-32 modulo ``n_buckets``, computed once per slot."""
        slots, owners = intern_ngrams(ngrams, xxh64(ngrams))
        occupied = np.flatnonzero(owners != _EMPTY_SLOT)
        buckets = np.zeros(len(owners), np.int32)
        buckets[occupied] = crc32(ngrams.take(owners[occupied])) % n_buckets
        return cls(buckets, np.bincount(slots, minlength=len(owners)), slots)

    def add_counts(self, totals: np.ndarray) -> None:
        """Add each slot's count to its bucket in ``totals``, in place."""
        np.add.at(totals, self.buckets, self.counts)

    def gather(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up the bucket value for each n-gram occurrence."""
        return bucket_values[self.buckets[self.slots]]


def intern_ngrams(
    ngrams: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot of each occurrence and the index of the occurrence that owns each slot (-1 if empty).

    Uses vectorized linear probing with a load factor of at most 0.5. When several occurrences reach
    an empty slot, one of them claims it. An occurrence is resolved once both its hash and its bytes
    match the slot owner's, so distinct n-grams with colliding hashes still get separate slots.
    """
    capacity = 2 << len(ngrams).bit_length()
    keys = np.zeros(capacity, np.uint64)
    owners = np.full(capacity, _EMPTY_SLOT, np.int32)
    slots = (hashes & np.uint64(capacity - 1)).astype(np.int64)
    pending = np.arange(len(ngrams))
    while len(pending):
        probed = slots[pending]
        is_empty = owners[probed] == _EMPTY_SLOT
        claimed = probed[is_empty]
        owners[claimed] = pending[is_empty]
        keys[claimed] = hashes[owners[claimed]]

        probed_owners = owners[probed]
        resolved = probed_owners == pending
        same_hash = np.flatnonzero(~resolved & (keys[probed] == hashes[pending]))
        resolved[same_hash] = pc.equal(
            ngrams.take(pending[same_hash]), ngrams.take(probed_owners[same_hash])
        ).to_numpy(zero_copy_only=False)
        pending = pending[~resolved]
        slots[pending] = (probed[~resolved] + 1) & (capacity - 1)
    return slots, owners
