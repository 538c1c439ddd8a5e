"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakelevel.llm.batches import as_bytes
from lakelevel.llm.words import hash_values, mix64

_SEEDS_PER_TRY = 32


class PerfectHash:
    """Maps n distinct byte strings to n slots with single-probe lookups, and detects unknown keys.

    Keys are hashed into n buckets, which are processed largest first. Each bucket gets the first seed that
    maps its keys to free slots without collisions. Single-key buckets store a remaining free slot directly.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = hash_values(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        self._seeds = np.zeros(self._size, np.int64)
        self._place(hashes)
        self._key_at = np.argsort(self.slots(hashes))
        self._stored = pa.array(keys, pa.binary()).take(self._key_at)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the single candidate slot for each hash."""
        seeds = self._seeds[hashes % self._size]
        return np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))

    def find(self, candidates: pa.Array) -> np.ndarray:
        """Return the index of each binary value in the original key sequence, or -1 if absent."""
        slots = self.slots(hash_values(as_bytes(candidates)))
        is_present = pc.equal(self._stored.take(slots), candidates).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_present, self._key_at[slots], -1)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % self._size).astype(np.int64)

    def _place(self, hashes: np.ndarray) -> None:
        buckets = (hashes % self._size).astype(np.int64)
        sizes = np.bincount(buckets, minlength=self._size)
        by_bucket = hashes[np.argsort(buckets)]
        end_offsets = np.cumsum(sizes)
        occupied = np.zeros(self._size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = by_bucket[
                end_offsets[bucket] - sizes[bucket] : end_offsets[bucket]
            ]
            for first_seed in count(0, _SEEDS_PER_TRY):
                seeds = np.arange(first_seed, first_seed + _SEEDS_PER_TRY)
                slots = np.sort(self._displaced(bucket_hashes, seeds[:, None]))
                collision_free = ~occupied[slots].any(axis=1) & (
                    slots[:, 1:] != slots[:, :-1]
                ).all(axis=1)
                if collision_free.any():
                    self._seeds[bucket], occupied[slots[collision_free.argmax()]] = (
                        seeds[collision_free.argmax()],
                        True,
                    )
                    break
        self._seeds[sizes == 1] = ~np.flatnonzero(~occupied)
