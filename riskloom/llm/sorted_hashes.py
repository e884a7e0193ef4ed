"""A read-only hash map with vectorised lookups."""

from __future__ import annotations

import numpy as np

# 2^64 divided by the golden ratio. It is odd, so multiplication modulo 2^64 is collision-free.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SortedHashMap:
    """Maps uint64 keys to values using a sorted array of key hashes and a parallel array of values.

    A directory indexed by the leading hash bits starts each linear probe within a step or two of its target.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = keys * HASH_MULTIPLIER
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.append(values[order], values.dtype.type(default))
        prefix_bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        bucket_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, bucket_bounds).astype(np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.ravel() * HASH_MULTIPLIER
        positions = self._directory[(hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return self._values[
            np.where(self._hashes[positions] == hashes, positions, -1)
        ].reshape(keys.shape)
