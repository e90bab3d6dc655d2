"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over arrays of 64-bit hashes.

Each item is stored as a 16-bit fingerprint in one of two buckets. There are no false negatives, and the false positive
rate is about one in ten thousand. Unlike a Bloom filter, it supports deletion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakeline.llm.batches import splitmix64

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_EVICTIONS = 500


@dataclass
class CuckooFilter:
    table: np.ndarray
    """Buckets of ``SLOTS_PER_BUCKET`` fingerprints. The bucket count is a power of two. Zero marks an empty slot."""
    stash: np.ndarray
    """Overflow storage that ensures insertion never fails. It is rarely needed below ``MAX_LOAD_FACTOR``."""

    @classmethod
    def with_room_for(cls, capacity: int) -> CuckooFilter:
        num_buckets = (
            1 << int(capacity / (SLOTS_PER_BUCKET * MAX_LOAD_FACTOR)).bit_length()
        )
        return cls(
            np.zeros((num_buckets, SLOTS_PER_BUCKET), np.uint16), np.empty(0, np.int64)
        )

    @property
    def room(self) -> int:
        """The filter's capacity at the maximum load factor."""
        return int(self.table.size * MAX_LOAD_FACTOR)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._place(hashes)
        slots = np.hstack(
            [self.table[buckets], self.table[self._other(fingerprints, buckets)]]
        )
        found = (slots == fingerprints[:, None]).any(axis=1)
        return (
            found | np.isin(self._stashed(fingerprints, buckets), self.stash)
            if len(self.stash)
            else found
        )

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes, one per bucket per round. Evicted and pending fingerprints retry in their alternate bucket."""
        fingerprints, buckets = self._place(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                return
            bucket, first = np.unique(buckets, return_index=True)
            is_free = self.table[bucket] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(bucket)),
            )
            fingerprints[first], self.table[bucket, slot] = (
                self.table[bucket, slot],
                fingerprints[first],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(fingerprints, buckets)[fingerprints != 0],
            )
        self.stash = np.r_[self.stash, self._stashed(fingerprints, buckets)]

    def remove(self, hashes: np.ndarray) -> None:
        """Delete hashes. They must have been inserted, or another item with the same fingerprint may be deleted."""
        fingerprints, buckets = self._clear(*self._place(hashes))
        fingerprints, buckets = self._clear(
            fingerprints, self._other(fingerprints, buckets)
        )
        for entry in self._stashed(fingerprints, buckets):
            self.stash = np.delete(self.stash, np.flatnonzero(self.stash == entry)[:1])

    def _clear(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Clear one slot per fingerprint found in its bucket, and return the unmatched fingerprints and buckets."""
        while (matches := self.table[buckets] == fingerprints[:, None]).any():
            matched = np.flatnonzero(matches.any(axis=1))
            first = matched[np.unique(buckets[matched], return_index=True)[1]]
            self.table[buckets[first], matches[first].argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, first)
            buckets = np.delete(buckets, first)
        return fingerprints, buckets

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(hashes >> 48, 1).astype(np.uint16), self._bucket(hashes)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(splitmix64(fingerprints.astype(np.uint64)))

    def _stashed(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (
            np.minimum(buckets, self._other(fingerprints, buckets)) << 16 | fingerprints
        )
