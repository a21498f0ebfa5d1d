"""Detect hot keys that are too large for one task and distribute them across many tasks.

Lookup joins use salting. Order-dependent operations use time slices, which distribute a hot key equally well and keep
adjacent rows together. Both only affect partitioning: results are the same however a key is split.

Spark's adaptive skew handling is not enough. It does not split windows, nor a join whose other side comes
directly from an aggregation or window on the same key. Here the salt or slice is always part of the join key, so
both sides are reshuffled and Spark can still handle any undetected skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.times import epoch_micros
from paystrata.operators.schema import quoted

# Session config keys and defaults for the row or version count at which a key is considered hot.
HOT_KEY_ROWS = ("spark.paystrata.busyKey.rows", 50_000)
HOT_KEY_VERSIONS = ("spark.paystrata.busyKey.versions", 2_000)

# A hot key's bucket count is capped at its proportional share of _ALL_PARTS, but is never below _LEAST_PARTS.
_LEAST_PARTS, _ALL_PARTS = 64, 32_768
_REPORTED_KEYS = 256
_TRACKED_KEYS = 3_000
_SKETCH_ERROR = 0.001
# A single task merges all partial sketches, so their number must not grow with the input.
_SKETCHING_TASKS = 4_096


def estimate_frequent_values(rows: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and, per column, its most frequent values as ``(item, count)`` structs.

    Uses fixed-size sketches. Every value that occurs in at least 0.5% of the rows is listed, and each count is
    accurate to within 0.1% of the total row count.
    """
    sketches = (
        F.expr(
            f"approx_top_k({quoted(name)}, {_REPORTED_KEYS}, {_TRACKED_KEYS})"
        ).alias(name)
        for name in rows.columns
    )
    return rows.coalesce(_SKETCHING_TASKS).agg(
        F.count("*").alias("total_rows"), *sketches
    )


def _key_as_string(key: str) -> Column:
    return F.col(key).cast("string")


def _is_key_in(key: str, values: Iterable[str | None]) -> Column:
    return _key_as_string(key).isin([value for value in values if value is not None])


def _lookup_literal_map(
    key: str, mapping: Mapping[str | None, object], data_type: str
) -> Column:
    """Look up the key in ``mapping``, or return null. Spark scans maps linearly, so entries are bucketed by hash."""
    buckets = [{} for _ in range(len(mapping) // 4 + 1)]
    for value in mapping.keys() - {None}:
        buckets[crc32(value.encode()) % len(buckets)][value] = mapping[value]
    literal = F.from_json(
        F.lit(json.dumps(buckets, sort_keys=True)), f"array<map<string, {data_type}>>"
    )
    return literal[F.crc32(_key_as_string(key)) % len(buckets)][_key_as_string(key)]


@dataclass(frozen=True)
class Salt:
    """The number of salt buckets for each hot key."""

    parts: Mapping[str | None, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def _parts_of(self, key: str) -> Column:
        null_key_buckets = F.when(F.col(key).isNull(), self.parts.get(None, 1))
        return F.coalesce(
            _lookup_literal_map(key, self.parts, "int"), null_key_buckets, F.lit(1)
        )

    def of(self, key: str, hash_col: str) -> Column:
        """Return the salt bucket for a row on the large side of a join. Deterministic across task retries."""
        return F.pmod(F.hash(hash_col), self._parts_of(key))

    def every(self, key: str) -> Column:
        """Replicate a row on the lookup side once for each salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0), self._parts_of(key) - 1))


@dataclass(frozen=True)
class TimeSlices:
    """The time range bounds, in epoch microseconds, and the number of equal-width slices for each hot key."""

    spans: Mapping[str | None, tuple[int, int, int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __or__(self, other: TimeSlices) -> TimeSlices:
        return TimeSlices({**self.spans, **other.spans})

    def of(self, key: str, time_col: str) -> Column:
        """Return a row's slice index, which is non-decreasing over time and 0 for keys that are not hot.

        Rows with null keys need no co-location, so they are distributed by timestamp.
        """
        micros = epoch_micros(F.col(time_col))
        span = _lookup_literal_map(key, self.spans, "array<double>")
        slice_index = F.width_bucket(micros, span[0], span[1], span[2].cast("bigint"))
        return (
            F.when(F.col(key).isNull(), micros)
            .when(_is_key_in(key, self.spans), slice_index)
            .otherwise(0)
        )


UNSLICED = TimeSlices()


class HotKeys:
    """Detect hot values, including null, in the given key columns.

    A value is hot when its row count reaches both the threshold configured by ``setting`` and ``1 / _ALL_PARTS``
    of all rows; the latter bounds the number of hot keys. A sketch finds them in one scan. If the sketch is too
    imprecise or may be truncated, the column is counted exactly.

    ``rows`` only needs a distribution similar to the data being partitioned, so pass the cheapest such DataFrame.
    """

    def __init__(
        self, rows: DataFrame, *keys: str, setting: tuple[str, int] = HOT_KEY_ROWS
    ):
        config_key, default = setting
        total_rows, *sketches = estimate_frequent_values(
            rows.select(*map(_key_as_string, keys))
        ).collect()[0]
        threshold = max(
            int(rows.sparkSession.conf.get(config_key, str(default))),
            total_rows // _ALL_PARTS,
        )

        def get_value_counts(key: str, sketch: list) -> list:
            is_truncated = (
                len(sketch) == _REPORTED_KEYS and sketch[-1]["count"] >= threshold
            )
            if is_truncated or total_rows * _SKETCH_ERROR > threshold / 2:
                return (
                    rows.groupBy(_key_as_string(key).alias("item"))
                    .count()
                    .filter(F.col("count") >= threshold)
                    .collect()
                )
            return sketch

        def compute_bucket_count(count: int) -> int:
            return max(
                _LEAST_PARTS,
                min(
                    _LEAST_PARTS * count // threshold, _ALL_PARTS * count // total_rows
                ),
            )

        self._rows = rows
        self._parts = {
            key: {
                value: compute_bucket_count(count)
                for value, count in get_value_counts(key, sketch)
                if count >= threshold
            }
            for key, sketch in zip(keys, sketches)
        }

    def salt(self, key: str) -> Salt:
        return Salt(self._parts[key])

    def slices(self, key: str, time_col: str) -> TimeSlices:
        """Build time slices, scanning again for the time ranges of any hot keys. Outliers go to the two end slices."""
        bucket_counts, bounds = self._parts[key], {}
        if bucket_counts.keys() - {None}:
            span = F.percentile_approx(
                epoch_micros(F.col(time_col)), [0.002, 0.998], 2_000
            )
            hot_df = self._rows.filter(_is_key_in(key, bucket_counts)).coalesce(
                _SKETCHING_TASKS
            )
            bounds = dict(hot_df.groupBy(_key_as_string(key)).agg(span).collect())
        spans = {value: bounds.get(value) or (0, 0) for value in bucket_counts}
        return TimeSlices(
            {
                value: (low, high + 1_000, bucket_counts[value])
                for value, (low, high) in spans.items()
            }
        )


def compute_salt(rows: DataFrame, key: str) -> Salt:
    return HotKeys(rows, key).salt(key)


def compute_time_slices(rows: DataFrame, key: str, time_col: str) -> TimeSlices:
    return HotKeys(rows, key).slices(key, time_col)


def compute_version_slices(
    versions_df: DataFrame, key: str, time_col: str
) -> TimeSlices:
    """Compute time slices for keys with a very large number of versions."""
    return HotKeys(
        versions_df.filter(F.col(key).isNotNull()), key, setting=HOT_KEY_VERSIONS
    ).slices(key, time_col)


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` unless it is skewed, so that downstream steps on that key share one shuffle.

    If there is a hot key, the input is returned unchanged and each step shuffles on its own finer-grained columns.
    """
    return rows if compute_salt(rows, key) else rows.repartition(key)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    how: str = "left",
    salt: Salt | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting the hot values of the first join key.

    Spark broadcasts ``lookup_df`` if its measured size is small enough; otherwise the salt balances the shuffle.
    ``hash_col`` is a column that varies within a key, and ``where`` is an extra join condition. The salt is computed
    from ``rows`` by default; if that is expensive, pass a salt computed from similarly distributed data.
    """
    salt = compute_salt(rows, keys[0]) if salt is None else salt
    key_aliases = {key: f"_their_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()] + (
        [] if where is None else [where]
    )
    lookup_df = lookup_df.withColumn("_salt", salt.every(key_aliases[keys[0]]))
    conditions.append(salt.of(keys[0], hash_col) == F.col("_salt"))
    return rows.join(lookup_df, conditions, how).drop("_salt", *key_aliases.values())
