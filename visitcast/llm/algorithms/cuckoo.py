"""Cuckoo filter (Fan et al., 2014): compact approximate set membership with deletion and no false negatives."""

import random
from typing import Self

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
_EMPTY = 0
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores uniform 63-bit keys as 16-bit fingerprints in one of two buckets. False positive rate is about 0.01%."""

    def __init__(self, data: bytes = bytes(2 * SLOTS_PER_BUCKET)) -> None:
        """Load a filter from ``to_bytes`` output, or create an empty one of minimum size."""
        self._buckets = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, keys: list[int]) -> Self:
        """Build a filter from ``keys`` with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            if all(map(cuckoo_filter.insert, keys)):
                return cuckoo_filter
            n_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialise the filter to bytes."""
        return self._buckets.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        fingerprints, primary, alternate = self._locate(keys)
        return (
            (self._buckets[primary] == fingerprints[:, None])
            | (self._buckets[alternate] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, key: int) -> bool:
        """Insert a key. Return False if the filter is full; it has then lost a fingerprint and must be rebuilt."""
        fingerprint, primary, bucket = self._locate(key)
        if self._replace(primary, _EMPTY, fingerprint) or self._replace(
            bucket, _EMPTY, fingerprint
        ):
            return True
        rng = random.Random(key)
        for _ in range(MAX_EVICTIONS):
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._buckets[bucket, slot] = (
                int(self._buckets[bucket, slot]),
                fingerprint,
            )
            bucket = self._other_bucket(bucket, fingerprint)
            if self._replace(bucket, _EMPTY, fingerprint):
                return True
        return False

    def delete(self, key: int) -> None:
        """Remove a previously inserted key. Another key with the same fingerprint and buckets keeps its own entry."""
        fingerprint, primary, alternate = self._locate(key)
        if not (
            self._replace(primary, fingerprint, _EMPTY)
            or self._replace(alternate, fingerprint, _EMPTY)
        ):
            raise KeyError(key)

    def _locate(self, keys):
        """Return the fingerprint and both candidate buckets for a key or an array of keys."""
        fingerprints = (keys >> 40) % 0xFFFF + 1
        primary = keys % len(self._buckets)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _other_bucket(self, buckets, fingerprints):
        return buckets ^ (fingerprints * _HASH_MULTIPLIER >> 8) % len(self._buckets)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._buckets[bucket].tolist()
        if old in fingerprints:
            self._buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints
