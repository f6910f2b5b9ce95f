"""A cuckoo filter over 128-bit keys, worked on in whole arrays."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_ROUNDS = 1000


class CuckooFilter:
    """Approximate set of keys with insertion and deletion.

    ``has`` is always true for an inserted key, and true for about one other
    key in ten thousand. Each key may be inserted once and is removed by
    ``remove``. A filter holds 16-bit fingerprints in buckets of four and is
    made for half-full buckets, where placing every key succeeds.
    """

    def __init__(self, capacity: int = 0, table: bytes | None = None) -> None:
        if table is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) * 2 / SLOTS))))
            self.table = np.zeros((buckets, SLOTS), dtype=np.uint16)
        else:
            self.table = np.frombuffer(table, dtype=np.uint16).reshape(-1, SLOTS).copy()
        self.mask = len(self.table) - 1

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _placed(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and first bucket of every 16-byte key."""
        halves = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
        return (halves[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16), (halves[:, 1] & np.uint64(self.mask)).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint, found from either bucket."""
        return bucket ^ (((mark.astype(np.int64) * 0x5BD1E995) >> 7) & self.mask)

    def has(self, keys: list[bytes]) -> np.ndarray:
        mark, bucket = self._placed(keys)
        return ((self.table[bucket] == mark[:, None]) | (self.table[self._other(bucket, mark)] == mark[:, None])).any(axis=1)

    def insert(self, keys: list[bytes]) -> None:
        mark, bucket = self._placed(keys)
        random = np.random.default_rng(len(keys))
        for _ in range(MAX_ROUNDS):
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            taken = self.table[bucket] != 0
            fits = rank < SLOTS - taken.sum(axis=1)
            free = np.argsort(taken, axis=1, kind="stable")[fits, rank[fits]]
            self.table[bucket[fits], free] = mark[fits]
            mark, bucket = mark[~fits], bucket[~fits]
            if not len(mark):
                return
            # One key of each full bucket takes a slot there; whoever had the
            # slot, and every other key left over, goes to its second bucket.
            full, first = np.unique(bucket, return_index=True)
            slot = random.integers(SLOTS, size=len(full))
            mark[first], self.table[full, slot] = self.table[full, slot], mark[first]
            bucket = self._other(bucket, mark)
        raise OverflowError("the filter is too full")

    def remove(self, keys: list[bytes]) -> None:
        """Take out keys that were inserted before."""
        mark, bucket = self._placed(keys)
        for own, first, second in zip(mark, bucket, self._other(bucket, mark)):
            at = first if own in self.table[first] else second
            self.table[at, int(np.argmax(self.table[at] == own))] = 0
