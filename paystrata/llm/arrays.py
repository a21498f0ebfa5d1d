"""NumPy utilities for the kernels that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[change_mask(values)]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two integer arrays. Values must be below 2**31."""
    pairs = sorted_distinct(left.astype(np.int64) << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values, using a golden-ratio multiplier."""
    mixed = (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> 29


class HashTable:
    """Maps up to ``capacity`` 64-bit hashes to integers using vectorised linear probing.

    Each slot takes twelve bytes, and the load factor never exceeds 0.5.
    """

    ABSENT = -1

    def __init__(self, capacity: int):
        num_slots = 2 << max(capacity - 1, 1).bit_length()
        self.room = capacity
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.full(num_slots, self.ABSENT, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        table = cls(len(keys))
        table.add(keys, values)
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot that holds each key, or the empty slot that ends its probe sequence."""
        slot_mask = len(self._keys) - 1
        slots = keys.view(np.int64) & slot_mask
        pending = np.flatnonzero(self._values[slots] != self.ABSENT)
        while len(pending := pending[self._keys[slots[pending]] != keys[pending]]):
            slots[pending] = (slots[pending] + 1) & slot_mask
            pending = pending[self._values[slots[pending]] != self.ABSENT]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be new and values must be non-negative."""
        if len(keys) > self.room:
            raise ValueError("the hash table is full")
        self.room -= len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
