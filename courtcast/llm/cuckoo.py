"""A cuckoo filter: an approximate set that, unlike a Bloom filter, supports deletion.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import numpy as np

_BUCKET_SLOTS = 4
_MAX_KICKS = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """Stores 16-bit fingerprints of 64-bit hashes, each in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000. All operations
    take arrays of hashes.
    """

    def __init__(self, slots: bytes):
        self._buckets = np.frombuffer(slots, "<u2").reshape(-1, _BUCKET_SLOTS).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from `hashes`, with capacity for at least 1.5 times as many."""
        num_buckets = 1 << (3 * len(hashes) // (2 * _BUCKET_SLOTS)).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SLOTS * num_buckets))).insert(
            hashes
        ):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the slots in the format accepted by the constructor."""
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in the filter."""
        fingerprints, buckets = self._place(hashes)
        candidates = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False on overflow, after which the filter must be rebuilt."""
        fingerprints, buckets = self._place(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket, evicting a random entry if the bucket is full.
            target_buckets, selected = np.unique(buckets, return_index=True)
            is_empty = self._buckets[target_buckets] == _EMPTY_SLOT
            eviction_slots = rng.integers(_BUCKET_SLOTS, size=len(target_buckets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            evicted = self._buckets[target_buckets, slots]
            self._buckets[target_buckets, slots] = fingerprints[selected]
            fingerprints[selected] = evicted
            is_pending = fingerprints != _EMPTY_SLOT
            fingerprints = fingerprints[is_pending]
            buckets = self._other(buckets[is_pending], fingerprints)
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Each must be a member, or a colliding entry could be removed instead."""
        fingerprints, buckets = self._place(hashes)
        for fingerprint, *pair in zip(
            fingerprints, buckets, self._other(buckets, fingerprints), strict=True
        ):
            bucket, slot = np.argwhere(self._buckets[pair] == fingerprint)[0]
            self._buckets[pair[bucket], slot] = _EMPTY_SLOT

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's fingerprint (never `_EMPTY_SLOT`) and primary bucket."""
        return ((hashes >> 32) % 0xFFFF + 1).astype(np.uint16), hashes & (
            len(self._buckets) - 1
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's alternate bucket. The mapping is its own inverse."""
        fingerprint_hashes = (fingerprints.astype(np.int64) * 0x5BD1E995) >> 8
        return (buckets ^ fingerprint_hashes) & (len(self._buckets) - 1)
