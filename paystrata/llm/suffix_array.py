"""Bounded-depth suffix arrays and their longest previous factor (LPF) arrays (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np

from paystrata.llm.arrays import change_mask

_BYTE_STEPS = np.array([1 << 8 * byte_index for byte_index in range(8)], np.uint64)


def read_uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded past the end of the data."""
    return np.ndarray(
        len(data),
        f"{byte_order}u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=1,
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. Return the sort order and the longest common prefix (LCP) array.

    Every suffix must have at least ``depth`` bytes. Each pass sorts only the suffixes that are still tied, using an
    integer key that packs their group ID with as many of the next bytes as fit.
    """
    windows = read_uint64_windows(data, ">")
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    tied = np.arange(len(starts))
    groups = np.zeros(len(starts), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        step = min((63 - int(groups[-1]).bit_length()) // 8, depth - offset)
        keys = (
            groups << 8 * step | windows[starts[order[tied]] + offset] >> 64 - 8 * step
        )
        key_order = np.argsort(keys)
        order[tied], keys = order[tied[key_order]], keys[key_order]
        is_group_start = change_mask(keys)
        splits = np.flatnonzero(is_group_start & ~change_mask(groups))
        lcp[tied[splits]] = (
            offset
            + step
            - np.searchsorted(_BYTE_STEPS, keys[splits] ^ keys[splits - 1], "right")
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        groups = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        offset = offset + step
    return order, lcp


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller position.

    Uses pointer jumping: each suffix starts at its predecessor and follows pointers until it finds a smaller position.
    """
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest match at a smaller position, or 0 if below ``min_length``.

    The longest match is with either the previous or the next smaller position in suffix order. Equal positions never
    match each other, so a document's index can be used in place of all positions within it.
    """
    prev_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(prev_lcp, next_lcp[::-1])
