"""A cuckoo filter: a small table that says whether a key may be in a set, and from which keys can be deleted."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
_MAX_MOVES = 500


class CuckooFilter:
    """Keys are 16 random-looking bytes. No key that was put in is ever missed; others match rarely."""

    def __init__(self, table: np.ndarray):
        self.table = table  # fingerprints (16 bits, 0: free) in buckets of SLOTS; the number of buckets is a power of two

    @classmethod
    def sized_for(cls, n_keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, n_keys) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each key the fingerprint and its two buckets."""
        parts = np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4)
        mark = (parts[:, 1] & 0xFFFF).astype(np.uint16)
        mark[mark == 0] = 1
        first = parts[:, 2].astype(np.int64) & (len(self.table) - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ ((mark * np.int64(0x5BD1E995)) & (len(self.table) - 1))

    def insert(self, keys: list[bytes]) -> bool:
        """Put keys in; False if the table is too full, and must be made anew with more room."""
        moves = random.Random(len(keys))
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))) if keys else ():
            for bucket in places:
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                bucket = moves.choice(places)
                for _ in range(_MAX_MOVES):
                    slot = moves.randrange(SLOTS)
                    mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                    bucket = int(self._other(bucket, mark))
                    free = np.flatnonzero(self.table[bucket] == 0)
                    if len(free):
                        self.table[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def delete(self, keys: list[bytes]) -> None:
        """Take out keys that were put in."""
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))) if keys else ():
            for bucket in places:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def may_hold(self, keys: list[bytes]) -> np.ndarray:
        if not keys:
            return np.zeros(0, bool)
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)
