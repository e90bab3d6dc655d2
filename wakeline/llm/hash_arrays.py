"""Read-only lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

Each shard holds its hashes in sorted order, bucketed by their leading bits. An offset index records where each bucket
starts, so only the following bits (the tail) are stored, and a lookup reads a few adjacent entries instead of searching
the whole array. Value rows are dictionary-encoded, since count tables contain many duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from wakeline.llm.batches import (
    groups,
    hash_columns,
    downcast_integers,
    lengths_to_offsets,
)
from wakeline.llm.mapped import memory_map_arrays, store_arrays

# Chosen so that a bucket's tails fill about one cache line and the offset index costs a few bits per entry.
MAX_MEAN_BUCKET_SIZE = 24


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return hashes % np.uint64(shards)


def store_shard(
    folder_uri: str,
    hashes: np.ndarray,
    values: Sequence[np.ndarray],
    tail_bits: int = 32,
) -> str:
    """Write distinct, ascending hashes with their ``values`` columns, and return the file name.

    With 32 ``tail_bits``, a few lookups per billion return another hash's values, at any table size. With 64, lookups
    are exact.
    """
    prefix_bits = max(1, (len(hashes) // MAX_MEAN_BUCKET_SIZE).bit_length())
    buckets, tails = _split(hashes, prefix_bits, tail_bits)
    _, first_idx, codes = np.unique(
        hash_columns(values), return_index=True, return_inverse=True
    )
    arrays = {
        "starts": downcast_integers(
            lengths_to_offsets(np.bincount(buckets, minlength=1 << prefix_bits))
        ),
        "tails": tails,
        # Row 0 is reserved for missing hashes.
        "codes": downcast_integers(codes + 1),
        "rows": downcast_integers(
            np.pad(
                np.column_stack([column[first_idx] for column in values]),
                [(1, 0), (0, 0)],
            )
        ).ravel(),
    }
    return store_arrays(folder_uri, arrays)


@dataclass(frozen=True)
class HashTable:
    """A memory-mapped lookup table. Empty shards may be omitted from ``arrays``."""

    arrays: Mapping[int, Mapping[str, np.ndarray]]
    shards: int
    width: int

    @classmethod
    def open(cls, file_uris: Mapping[int, str], shards: int, width: int) -> HashTable:
        return cls(
            {shard: memory_map_arrays(uri) for shard, uri in file_uris.items()},
            shards,
            width,
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the value columns for the hashes, returning zeros for missing ones."""
        values = np.zeros((len(hashes), self.width), np.int64)
        for shard, indices in groups(assign_shards(hashes, self.shards)):
            if (arrays := self.arrays.get(shard)) and len(arrays["tails"]):
                rows = arrays["rows"].reshape(-1, self.width)
                values[indices] = rows.take(
                    _lookup_codes(arrays, hashes[indices]), axis=0
                )
        return values.T


def _split(
    hashes: np.ndarray, prefix_bits: int, tail_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    tails = hashes << prefix_bits >> (64 - tail_bits)
    return (hashes >> (64 - prefix_bits)).astype(np.int64), tails.astype(
        f"uint{tail_bits}"
    )


def _lookup_codes(arrays: Mapping[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Return each hash's dictionary code (0 if missing), using a vectorized lower-bound binary search of its bucket."""
    starts, tails = arrays["starts"], arrays["tails"]
    buckets, query_tails = _split(
        hashes, (len(starts) - 1).bit_length() - 1, 8 * tails.itemsize
    )
    idx = starts.take(buckets).astype(np.int64)
    last_idx = starts.take(buckets + 1).astype(np.int64) - 1
    for power in reversed(range(int((last_idx - idx).max(initial=0)).bit_length())):
        is_below = (
            tails.take(np.minimum(idx + ((1 << power) - 1), last_idx)) < query_tails
        )
        idx += is_below * (1 << power)
    found = (idx <= last_idx) & (tails.take(idx, mode="clip") == query_tails)
    return arrays["codes"].take(idx, mode="clip") * found
