"""A minimal perfect hash that maps n known strings to n slots without collisions.

Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (2009). Keys are hashed into small
buckets, and each bucket stores the first *pilot* (displacement seed) that maps its keys to free slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

from cellarmart.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, hash_strings, mix64

_PILOTS_PER_TRY = 64


class PerfectHash:
    """A minimal perfect hash over a non-empty set of distinct byte strings."""

    def __init__(self, keys: Sequence[bytes]):
        hashes = hash_strings(keys)
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError(
                "a perfect hash needs one or more keys with distinct 64-bit digests"
            )
        self._size = len(keys)
        self._pilots = np.zeros(len(keys) // 2 + 1, np.int64)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(self._pilots))
        grouped_hashes = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.sum(bucket_sizes > 1)
        ]:
            self._pilots[bucket] = self._place(
                grouped_hashes[offsets[bucket] : offsets[bucket + 1]], is_free
            )
        # Single-key buckets need no search: a negative pilot encodes the slot directly.
        self._pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key. An unknown key collides with an arbitrary known key."""
        hashes = hash_strings(keys)
        pilots = self._pilots[self._buckets(hashes)]
        return np.where(pilots < 0, ~pilots, self._displaced(hashes, pilots))

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._pilots)).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return (
            mix64(hashes + pilots.astype(np.uint64) * GOLDEN_GAMMA) % self._size
        ).astype(np.int64)

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        for first_pilot in count(0, _PILOTS_PER_TRY):
            slots = self._displaced(
                hashes, np.arange(first_pilot, first_pilot + _PILOTS_PER_TRY)[:, None]
            )
            for pilot_offset in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[pilot_offset].tolist())) == len(hashes):
                    is_free[slots[pilot_offset]] = False
                    return first_pilot + pilot_offset
