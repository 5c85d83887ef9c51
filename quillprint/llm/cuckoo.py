"""A cuckoo filter: a probabilistic set that, unlike a Bloom filter, supports deletion.

Each key's 16-bit fingerprint is stored in one of two buckets. Either bucket index can be derived
from the other and the fingerprint. There are no false negatives, and the false positive rate is
about 1 in 10,000.
"""

import random

import numpy as np

_BUCKET_SIZE = 4
_MAX_EVICTIONS = 500
_INITIAL_LOAD = 0.7


class CuckooFilter:
    """A cuckoo filter for one shard. Keys must be uniformly distributed signed 64-bit hashes."""

    def __init__(self, content: bytes):
        self._buckets = np.frombuffer(content, "<u2").reshape(-1, _BUCKET_SIZE).copy()
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from the keys, leaving spare capacity for later inserts."""
        n_buckets = 1 << int(len(keys) / _INITIAL_LOAD / _BUCKET_SIZE).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SIZE * n_buckets))).add(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the bytes that the constructor accepts."""
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys not yet in the filter. Return False if it overflowed and must be rebuilt."""
        rng = random.Random(0)
        fingerprints, buckets = self._fill(*self._locate(keys))
        fingerprints, buckets = self._fill(
            fingerprints, self._other(buckets, fingerprints)
        )
        return all(
            self._place(*entry, rng)
            for entry in zip(fingerprints.tolist(), buckets.tolist())
        )

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys. They must be present, or a key with the same fingerprint could be lost."""
        fingerprints, buckets = self._locate(keys)
        for fingerprint, bucket in zip(fingerprints.tolist(), buckets.tolist()):
            if not self._swap(bucket, fingerprint, fingerprint, 0):
                raise KeyError("The key to remove is not in the filter.")

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> 40) % 0xFFFF + 1, keys & self._mask

    def _other(self, bucket, fingerprint):
        return bucket ^ ((fingerprint * 0x5BD1E995 >> 8) & self._mask)

    def _fill(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert fingerprints into empty slots in their buckets. Return those that did not fit."""
        for slots in self._buckets.T:
            insertable = np.flatnonzero(slots[buckets] == 0)
            inserted = insertable[np.unique(buckets[insertable], return_index=True)[1]]
            slots[buckets[inserted]] = fingerprints[inserted]
            fingerprints = np.delete(fingerprints, inserted)
            buckets = np.delete(buckets, inserted)
        return fingerprints, buckets

    def _swap(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        """Replace one ``old`` with ``new`` in either bucket of ``fingerprint``; 0 means empty."""
        for candidate in (bucket, self._other(bucket, fingerprint)):
            slots = self._buckets[candidate].tolist()
            if old in slots:
                self._buckets[candidate, slots.index(old)] = new
                return True
        return False

    def _place(self, fingerprint: int, bucket: int, rng: random.Random) -> bool:
        for _ in range(_MAX_EVICTIONS):
            if self._swap(bucket, fingerprint, 0, fingerprint):
                return True
            slot = bucket, rng.randrange(_BUCKET_SIZE)
            self._buckets[slot], fingerprint = fingerprint, int(self._buckets[slot])
            bucket = self._other(bucket, fingerprint)
        return False
