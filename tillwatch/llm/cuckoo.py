"""A cuckoo filter over digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The failed insert drops a fingerprint, so the filter must be rebuilt."""


class CuckooFilter:
    """An approximate set of digests with no false negatives and a false positive rate of at most 1 in 8,000.

    Each digest is stored as a 16-bit fingerprint in one of two candidate buckets. Either bucket can be derived from
    the other and the fingerprint, so entries can be relocated and deleted.
    """

    def __init__(self, slots: bytes):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // _SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, digests: Collection[bytes], min_slots: int) -> "CuckooFilter":
        """Build a filter with at least ``min_slots`` slots, doubling the capacity until all digests fit."""
        slots = max(
            _SLOTS_PER_BUCKET, 1 << (max(min_slots, len(digests)) - 1).bit_length()
        )
        cuckoo = cls(bytes(2 * slots))
        try:
            for digest in digests:
                cuckoo.add(digest)
        except FilterFullError:
            return cls.holding(digests, 2 * slots)
        return cuckoo

    @property
    def capacity(self) -> int:
        return len(self._slots)

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._address(digest)
        return self._find(fingerprint, buckets) is not None

    def add(self, digest: bytes) -> None:
        """Insert a digest that is not yet a member, even if its lookup is a false positive."""
        fingerprint, buckets = self._address(digest)
        for eviction in range(_MAX_EVICTIONS):
            if (free_slot := self._find(0, buckets)) is not None:
                self._slots[free_slot] = fingerprint
                return
            victim_slot = (
                buckets[-1] * _SLOTS_PER_BUCKET
                + (fingerprint + eviction) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            buckets = (self._other_bucket(buckets[-1], fingerprint),)
        raise FilterFullError

    def remove(self, digest: bytes) -> None:
        """Delete a member. Deleting a non-member may remove the fingerprint of a colliding member."""
        if (slot := self._find(*self._address(digest))) is None:
            raise KeyError(digest.hex())
        self._slots[slot] = 0

    def _address(self, digest: bytes) -> tuple[int, tuple[int, ...]]:
        fingerprint = int.from_bytes(digest[-2:]) or 1
        bucket = int.from_bytes(digest[-10:-2]) & self._mask
        return fingerprint, (bucket, self._other_bucket(bucket, fingerprint))

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) & self._mask

    def _find(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            start = bucket * _SLOTS_PER_BUCKET
            if fingerprint in self._slots[start : start + _SLOTS_PER_BUCKET]:
                return self._slots.index(fingerprint, start)
        return None
