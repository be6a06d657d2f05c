"""A cuckoo filter over 128-bit key digests, with whole arrays inserted at once."""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.85


class CuckooFilter:
    """Set membership with 32-bit fingerprints in buckets of four, and deletion.

    Keys are rows of two unsigned 64-bit integers. When the newest table is full, a
    larger one follows; a key is in the filter if any table holds its fingerprint.
    """

    def __init__(self) -> None:
        self.tables: list[np.ndarray] = []

    @staticmethod
    def places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys[:, 0] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        return prints, (keys[:, 1] & np.uint64(buckets - 1)).astype(np.int64)

    @staticmethod
    def other(prints: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
        return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 >> 7 & (buckets - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            prints, first = self.places(keys, len(table))
            for bucket in (first, self.other(prints, first, len(table))):
                found |= (table[bucket] == prints[:, None]).any(1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        """Add distinct keys."""
        if not len(keys):
            return
        free = int(self.tables[-1].size * FULL) - np.count_nonzero(self.tables[-1]) if self.tables else 0
        if free < len(keys):
            wanted = max(2 * len(keys), 2 * self.tables[-1].size if self.tables else 64)
            self.tables.append(np.zeros((1 << (wanted // SLOTS).bit_length(), SLOTS), np.uint32))
        table = self.tables[-1]
        prints, bucket = self.places(keys, len(table))
        draw = np.random.default_rng(len(keys))
        for turn in range(500):
            for slot in range(SLOTS):
                open_ = np.flatnonzero(table[bucket, slot] == 0)
                _, one = np.unique(bucket[open_], return_index=True)
                placed = open_[one]
                table[bucket[placed], slot] = prints[placed]
                rest = np.ones(len(prints), bool)
                rest[placed] = False
                prints, bucket = prints[rest], bucket[rest]
            if not len(prints):
                return
            if not turn:
                bucket = self.other(prints, bucket, len(table))
                continue
            # Both buckets are full: take a fingerprint's place and move that one.
            full = np.flatnonzero((table[bucket] != 0).all(1))
            _, one = np.unique(bucket[full], return_index=True)
            kicker = full[one]
            slot = draw.integers(0, SLOTS, len(kicker))
            victims = table[bucket[kicker], slot].copy()
            table[bucket[kicker], slot] = prints[kicker]
            prints[kicker] = victims
            bucket[kicker] = self.other(victims, bucket[kicker], len(table))
        raise RuntimeError("cuckoo table did not settle")

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted, one fingerprint each."""
        for key in keys:
            for table in self.tables:
                prints, first = self.places(key[None], len(table))
                spots = [(int(b[0]), s) for b in (first, self.other(prints, first, len(table))) for s in range(SLOTS)]
                spot = next((x for x in spots if table[x] == prints[0]), None)
                if spot:
                    table[spot] = 0
                    break

    def dumped(self) -> bytes:
        head = np.array([len(self.tables), *map(len, self.tables)], "<u4")
        return b"".join([head.tobytes(), *(t.astype("<u4").tobytes() for t in self.tables)])

    @classmethod
    def loaded(cls, data: bytes) -> CuckooFilter:
        filter_ = cls()
        if data:
            values = np.frombuffer(data, "<u4")
            at = 1 + int(values[0])
            for size in values[1:at]:
                filter_.tables.append(values[at : at + int(size) * SLOTS].reshape(-1, SLOTS).copy())
                at += int(size) * SLOTS
        return filter_
