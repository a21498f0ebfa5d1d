"""Varint encoding of many small tables of 64-bit integers, vectorised across tables to avoid per-table overhead.

Each byte holds seven bits of a value, least significant first, and its high bit is the continuation flag. Tables are
stored in column-major order, which produces runs of equal bytes that benefit from shuffle compression.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paystrata.llm.arrays import counts_to_offsets, concat_ranges
from paystrata.llm.text import TextBatch, copy_byte_ranges

_CONTINUATION_BIT = np.uint8(0x80)
_BYTE_LENGTH_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def _compute_value_offsets(n_columns: int, row_counts: np.ndarray) -> np.ndarray:
    """Return the index of each (column, row) value in the serialised sequence of values."""
    first_column_offsets = concat_ranges(
        counts_to_offsets(row_counts)[:-1] * n_columns, row_counts
    )
    return first_column_offsets + np.arange(n_columns)[:, None] * np.repeat(
        row_counts, row_counts
    )


def pack_tables(columns: np.ndarray, row_counts: np.ndarray) -> pa.Array:
    """Split int64 ``columns`` into consecutive tables of ``row_counts`` rows and encode each as a byte string."""
    values = np.empty(columns.size, np.uint64)
    values[_compute_value_offsets(len(columns), row_counts)] = columns.view(np.uint64)
    offsets = counts_to_offsets(
        np.searchsorted(_BYTE_LENGTH_THRESHOLDS, values, "right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more * _CONTINUATION_BIT
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    table_offsets = offsets[counts_to_offsets(row_counts) * len(columns)]
    return copy_byte_ranges(data, table_offsets[:-1], table_offsets[1:])


def unpack_tables(packed: pa.Array, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed tables and return their concatenated columns and the row count of each table."""
    data, table_offsets = TextBatch.of(packed)
    offsets = np.append(0, np.flatnonzero(data < _CONTINUATION_BIT) + 1)
    values = (data[offsets[:-1]] & ~_CONTINUATION_BIT).astype(np.uint64)
    byte_lengths = np.diff(offsets)
    pending = np.arange(len(values))
    for byte_index in range(1, byte_lengths.max(initial=0)):
        pending = pending[byte_lengths[pending] > byte_index]
        values[pending] |= (
            data[offsets[pending] + byte_index] & ~_CONTINUATION_BIT
        ).astype(np.uint64) << 7 * byte_index
    row_counts = np.diff(np.searchsorted(offsets, table_offsets)) // n_columns
    return (
        values.view(np.int64)[_compute_value_offsets(n_columns, row_counts)],
        row_counts,
    )
