"""A vectorized cuckoo filter over 64-bit keys."""

import numpy as np

from prevalens.llm.bytewise import mix64

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 128
_INITIAL_BUCKETS = 64


class CuckooFilter:
    """Stores 16-bit fingerprints, each in one of two four-slot buckets. Zero marks an empty slot.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    Keys must be uniformly distributed, e.g. taken from a hash digest.
    """

    def __init__(self, serialized: bytes | None = None):
        slots = (
            np.frombuffer(serialized, "<u2").copy()
            if serialized
            else np.zeros(_INITIAL_BUCKETS * _SLOTS_PER_BUCKET, "<u2")
        )
        self.table = slots.reshape(-1, _SLOTS_PER_BUCKET)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, slots = self._slots(keys)
        return (self.table.flat[slots] == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, in which case fingerprints are lost and the filter must be rebuilt."""
        if np.count_nonzero(self.table) + len(keys) > self.table.size:
            return False
        fingerprints, buckets = self._place(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(buckets):
                break
            # Insert one fingerprint per bucket each round, using an empty slot or evicting a random entry.
            targets, selected = np.unique(buckets, return_index=True)
            is_empty = self.table[targets] == 0
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(selected)),
            )
            fingerprints[selected], self.table[targets, slots] = (
                self.table[targets, slots],
                fingerprints[selected],
            )
            buckets[selected] = self._other_row(targets, fingerprints[selected])
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        return not len(buckets)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys, which must all have been inserted. Keys that share a fingerprint each remove one copy."""
        fingerprints, slots = self._slots(keys)
        while len(fingerprints):
            matches = self.table.flat[slots] == fingerprints[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            freed_slots, selected = np.unique(
                slots[np.arange(len(slots)), matches.argmax(axis=1)], return_index=True
            )
            self.table.flat[freed_slots] = 0
            fingerprints = np.delete(fingerprints, selected)
            slots = np.delete(slots, selected, axis=0)

    def rebuild(self, keys: np.ndarray) -> None:
        """Rebuild the filter from all live keys, doubling the table size until they fit."""
        self.table = np.zeros((2 * len(self.table), _SLOTS_PER_BUCKET), "<u2")
        if not self.insert(keys):
            self.rebuild(keys)

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return fingerprints, (keys % np.uint64(len(self.table))).astype(np.int64)

    def _other_row(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % np.uint64(len(self.table))
        ).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint and its eight candidate slots."""
        fingerprints, buckets = self._place(keys)
        bucket_pairs = np.stack(
            [buckets, self._other_row(buckets, fingerprints)], axis=1
        )
        return fingerprints, (
            bucket_pairs[:, :, None] * _SLOTS_PER_BUCKET + np.arange(_SLOTS_PER_BUCKET)
        ).reshape(len(keys), 2 * _SLOTS_PER_BUCKET)
