"""Prefilter a large table by a small set of keys to avoid shuffling non-matching rows.

The keys are hashed into a blocked Bloom filter: each sets four bits of one 64-bit word. Only nonzero words are
broadcast, and there are never more than ``2**_WORD_BITS`` of them. With tens of millions of keys the filter saturates
and its false positive rate rises, which affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.schema import quoted

_WORD_BITS = 22


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches. Equal keys stay together."""
    types = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'cast({quoted(key)} as {types[key]})' for key in keys)})"
    )
    word_index = f"shiftrightunsigned({key_hash}, {64 - _WORD_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} as _word")).agg(
        F.expr(f"bit_or({bitmask}) as _bits")
    )
    may_match = F.expr(f"{word_index} = _word and ({bitmask}) & ~_bits = 0")
    return rows.join(F.broadcast(bloom_df), may_match, "left_semi"), rows.join(
        F.broadcast(bloom_df), may_match, "left_anti"
    )


def possibly_among(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``keys_df``, plus any Bloom filter false positives."""
    return split_by_bloom_filter(rows, keys_df, keys)[0]


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join with a Bloom prefilter. ``keys_df`` is read twice, so it should be materialized."""
    return possibly_among(rows, keys_df, keys).join(keys_df, list(keys), "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join with a Bloom prefilter. Both DataFrames are read twice, so they should be materialized."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys_df, keys)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, list(keys), "left_anti")
    )
