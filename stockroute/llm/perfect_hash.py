"""A minimal perfect hash table: n keys map to exactly n records, with constant-time lookup.

Keys are hashed into a bit array. Keys without a collision set their bit, and the rest move to the next, smaller level.
A key's record index is its rank, the number of set bits before its own. Keys are not stored, so each record has a
fingerprint to reject unknown keys. See Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets" (2017).
"""

from __future__ import annotations

import io
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import xxhash

BITS_PER_KEY = 2


class PerfectHashTable(NamedTuple):
    """``levels`` holds the size of each level in ``bits``, and ``ranks`` the set-bit count before each 64-bit word."""

    levels: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    records: np.ndarray

    @classmethod
    def build(cls, keys: Iterable[bytes], records: np.ndarray) -> PerfectHashTable:
        """Build a table with one record per key. The ``keys`` must be distinct."""
        hashes = _hash_keys(keys)
        if len(np.unique(hashes, axis=0)) != len(records):
            raise ValueError("Every record needs a key of its own")
        bitmaps, pending = [], hashes
        while len(pending):
            level_size = 64 * -(-BITS_PER_KEY * len(pending) // 64)
            positions = _places(pending, len(bitmaps), level_size)
            bitmaps.append(np.bincount(positions, minlength=level_size) == 1)
            pending = pending[~bitmaps[-1][positions]]
        bits = np.packbits(
            np.concatenate([*bitmaps, np.zeros(0, bool)]), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(bits)
        levels = np.array([len(bitmap) for bitmap in bitmaps], "<i8")
        ranks = np.cumsum(popcounts, dtype="<u4") - popcounts
        table = cls(
            levels, bits, ranks, np.empty(len(records), "<u8"), np.empty_like(records)
        )
        indices = table._record_numbers(hashes)
        table.fingerprints[indices], table.records[indices] = hashes[:, 1], records
        return table

    def find(self, keys: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the ``keys`` that are present, and the records for those keys."""
        hashes = _hash_keys(keys)
        indices = self._record_numbers(hashes)
        found = indices >= 0
        found[found] = self.fingerprints[indices[found]] == hashes[found, 1]
        return found, self.records[indices[found]]

    def to_bytes(self) -> bytes:
        """Serialise the five arrays as a NumPy ``.npz`` archive."""
        archive = io.BytesIO()
        np.savez(archive, **self._asdict())
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> PerfectHashTable:
        return cls(**np.load(io.BytesIO(archive)))

    def _record_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the rank of the first set bit that each hash maps to across the levels, or -1 if there is none."""
        indices = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        level_offset = 0
        for level, level_size in enumerate(self.levels.tolist()):
            word, bit = np.divmod(
                level_offset + _places(hashes[pending], level, level_size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            hit = (self.bits[word] & mask) != 0
            indices[pending[hit]] = (
                self.ranks[word]
                + np.bitwise_count(self.bits[word] & (mask - np.uint64(1)))
            )[hit]
            pending = pending[~hit]
            level_offset = level_offset + level_size
            if not len(pending):
                break
        return indices


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    """Return each key's 128-bit hash as two 64-bit halves."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(
        -1, 2
    )


def _places(hashes: np.ndarray, level: int, level_size: int) -> np.ndarray:
    mixed = hashes[:, 0] + np.uint64(level) * hashes[:, 1]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(24)) % np.uint64(level_size)).astype(np.int64)
