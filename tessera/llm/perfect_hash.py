"""A minimal perfect hash: n different keys to the numbers 0 to n - 1, in a few bits a key."""

from __future__ import annotations

import numpy as np

from tessera.llm.wordhash import mix


class PerfectHash:
    """Built in levels: a key takes the slot that its hash picks if no other key wants it,
    the others go on to the next level.  A key's number is the count of taken slots
    before its own.  A key that was not there at the start may get any number, so
    callers compare the key kept under it."""

    def __init__(self, keys: np.ndarray):
        self.levels, first, left = [], 0, keys
        while len(left):
            slots = -(-2 * len(left) // 64) * 64
            at = self._slots(left, len(self.levels), slots)
            alone = np.bincount(at, minlength=slots) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = first + np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((slots, words, np.concatenate([[first], before[:-1]])))
            first, left = int(before[-1]), left[~alone[at]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(slots)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 where no level has it."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (slots, words, before) in enumerate(self.levels):
            at = self._slots(keys[left], level, slots)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[taken]] = (before[at >> 6] + below)[taken]
            left = left[~taken]
        return found


class CountTable:
    """Counts of known keys, kept in a vector by the keys' perfect hash."""

    def __init__(self, keys: np.ndarray):
        self.hash = PerfectHash(keys)
        self.keys, self.counts = np.empty_like(keys), np.zeros(len(keys), dtype=np.int64)
        self.keys[self.hash.find(keys)] = keys

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the vector, -1 for a key that is not known."""
        at = self.hash.find(keys)
        if not len(self.keys):
            return at
        return np.where((at >= 0) & (self.keys[at] == keys), at, -1)
