"""A cuckoo filter (Fan et al., 2014): approximate set membership with support for deletion."""

import random
from array import array
from typing import TypeVar

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500

Integers = TypeVar("Integers", int, np.ndarray)


class CuckooFilter:
    """Stores 64-bit hashes as 16-bit fingerprints. The false positive rate is about 1 in 10,000."""

    def __init__(self, table: bytes) -> None:
        self._slots = array("H", table)
        self._mask = len(self._slots) // SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, hashes: list[int]) -> "CuckooFilter":
        """Build a filter containing `hashes`, with capacity for about as many more."""
        num_buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not all(
            map(
                (
                    cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
                ).insert,
                hashes,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the table in the format the constructor accepts."""
        return self._slots.tobytes()

    def _other_bucket(self, bucket: Integers, fingerprint: Integers) -> Integers:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) & self._mask

    def _locate(self, value: Integers) -> tuple[Integers, tuple[Integers, Integers]]:
        fingerprint = (value >> 32) % 0xFFFF + 1
        bucket = value & self._mask
        return fingerprint, (bucket, self._other_bucket(bucket, fingerprint))

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        entries = self._slots[
            bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
        ]
        if old in entries:
            self._slots[bucket * SLOTS_PER_BUCKET + entries.index(old)] = new
        return old in entries

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        table = np.frombuffer(self._slots, np.uint16).reshape(-1, SLOTS_PER_BUCKET)
        fingerprints, buckets = self._locate(hashes)
        return (table[np.stack(buckets)] == fingerprints[:, None]).any(axis=(0, 2))

    def insert(self, value: int) -> bool:
        """Insert a hash. False means the filter is full, has dropped an entry and must be rebuilt."""
        fingerprint, buckets = self._locate(value)
        if any(self._replace(bucket, 0, fingerprint) for bucket in buckets):
            return True
        bucket, rng = buckets[0], random.Random(value)
        for _ in range(MAX_EVICTIONS):
            slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other_bucket(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return True
        return False

    def delete(self, value: int) -> None:
        """Delete a hash. Deleting one that was never inserted may remove a colliding fingerprint."""
        fingerprint, buckets = self._locate(value)
        if not any(self._replace(bucket, fingerprint, 0) for bucket in buckets):
            raise KeyError(value)
