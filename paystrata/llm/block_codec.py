"""Patched frame-of-reference (PFOR) encoding of 32-bit values (Zukowski et al., 2006).

Each block of 256 values is stored as deltas from its minimum, at a bit width that fits 90% of them. The rest are
exceptions, whose high bits are stored separately and patched in during decoding::

    header     minimum (uint32), width, number of exceptions, bytes per exception (one byte each)
    planes     ``width`` times 32 bytes; plane ``j`` holds bit ``j`` of every delta
    positions  one byte per exception
    high bits  of each exception, little-endian

Blocks are processed in bulk as the rows of a matrix, with each section padded to its maximum size. A mask derived
from the headers alone selects the bytes that are stored.
"""

from __future__ import annotations

import numpy as np

from paystrata.llm.arrays import concat_ranges

BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _allocate_blocks(
    headers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a zeroed matrix for these blocks, the mask of its stored bytes, and views of its four sections."""
    width, exceptions, high_bytes = (
        headers[name].astype(np.int16) for name in ("width", "exceptions", "high_bytes")
    )
    position_mask = np.arange(exceptions.max(), dtype=np.int16) < exceptions[:, None]
    masks = [
        np.ones((len(headers), _HEADER.itemsize), bool),
        np.repeat(np.arange(width.max()) < width[:, None], _PLANE_BYTES, axis=1),
        position_mask,
        (
            position_mask[:, :, None] & (np.arange(4) < high_bytes[:, None, None])
        ).reshape(len(headers), -1),
    ]
    mask = np.concatenate(masks, axis=1)
    matrix = np.zeros(mask.shape, np.uint8)
    return (
        matrix,
        mask,
        np.split(
            matrix, np.cumsum([section.shape[1] for section in masks[:-1]]), axis=1
        ),
    )


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more blocks and return the bytes and block sizes. A partial block is padded with its last value."""
    blocks = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER)
    sorted_values = np.sort(blocks, axis=1)
    headers["minimum"] = sorted_values[:, 0]
    headers["width"] = _bit_length(
        sorted_values[:, round((BLOCK_SIZE - 1) * percentile / 100)]
        - sorted_values[:, 0]
    )
    headers["high_bytes"] = (
        _bit_length(sorted_values[:, -1] - sorted_values[:, 0]) - headers["width"] + 7
    ) // 8
    deltas = blocks - sorted_values[:, :1]
    overflow = deltas >> headers["width"][:, None]
    block_idx, position = np.divmod(np.flatnonzero(overflow > 0), BLOCK_SIZE)
    headers["exceptions"] = exception_counts = np.bincount(
        block_idx, minlength=len(blocks)
    )

    matrix, mask, (header_bytes, planes, positions, high_bits) = _allocate_blocks(
        headers
    )
    header_bytes[:] = headers.view(np.uint8).reshape(len(blocks), -1)
    for bit in range(headers["width"].max()):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES] = np.packbits(
            delta_bytes & (1 << bit % 8), axis=1
        )
    exception_idx = concat_ranges(0, exception_counts)
    positions[block_idx, exception_idx] = position
    high_bits.view("<u4")[block_idx, exception_idx] = overflow[block_idx, position]
    return matrix[mask], np.count_nonzero(mask, axis=1)


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that fill ``data`` and start at the given byte ``offsets``."""
    headers = data[offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER)[:, 0]
    matrix, mask, (_, planes, positions, high_bits) = _allocate_blocks(headers)
    matrix[mask] = data
    delta_bytes = np.zeros((4, len(offsets), BLOCK_SIZE), np.uint8)
    for bit in range(headers["width"].max()):
        plane = np.unpackbits(
            planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES], axis=1
        )
        delta_bytes[bit // 8] |= plane * np.uint8(1 << bit % 8)
    deltas = np.stack(delta_bytes, axis=2).view("<u4")[:, :, 0]
    exception_counts = headers["exceptions"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(offsets)), exception_counts)
    exception_idx = concat_ranges(0, exception_counts)
    deltas[block_idx, positions[block_idx, exception_idx]] |= (
        high_bits.view("<u4")[block_idx, exception_idx] << headers["width"][block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()
