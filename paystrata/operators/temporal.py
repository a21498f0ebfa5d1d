"""Point-in-time joins that match events to the version valid at the event time.

A *history* has ``valid_from`` and ``valid_to``, the latter null while a version is open. Joins use *validity
windows*: the same versions as half-open intervals from ``starts`` to ``ends``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.times import END_OF_TIME, time_literal
from paystrata.operators.sequences import along_time
from paystrata.operators.skew import UNSLICED, Salt, TimeSlices, salted_lookup_join


def as_of(history_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    as_of_ts = time_literal(timestamp)
    still_open = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return history_df.filter((F.col("valid_from") <= as_of_ts) & still_open)


def build_validity_windows(
    history_df: DataFrame,
    key: str,
    *attributes: Column | str,
    born_at: str | None = None,
) -> DataFrame:
    """Convert a history to validity windows, keeping the ``attributes`` columns.

    A record is often first seen long after it was created. If ``born_at`` names a creation time column, each key's
    first version is backdated to that time, so that early events still match.
    """
    starts = F.col("valid_from")
    if born_at:
        is_first = starts == F.min(starts).over(Window.partitionBy(key))
        starts = F.when(is_first, F.least(born_at, "valid_from")).otherwise(starts)
    ends = F.coalesce("valid_to", time_literal(END_OF_TIME))
    return history_df.select(
        key, starts.alias("starts"), ends.alias("ends"), *attributes
    )


def point_in_time_join(
    events_df: DataFrame,
    windows_df: DataFrame,
    key: str,
    time_col: str,
    slices: TimeSlices = UNSLICED,
    how: str = "left",
) -> DataFrame:
    """Join each event to the attributes of every window that has the same key and contains the event time.

    For a hot key, each window is replicated across the slices it covers and the slice is part of the join key. This
    distributes the key's events across many tasks and compares each only with the windows in its slice rather than
    the whole history. Events with a null timestamp match nothing and are distributed by their first column. Spark
    broadcasts the windows if their measured size is small enough.
    """
    lookup_df = windows_df.withColumnRenamed(key, "_key").filter("_key is not null")
    event_time = F.col(time_col)
    conditions = [
        F.col(key) == F.col("_key"),
        event_time >= F.col("starts"),
        event_time < F.col("ends"),
    ]
    lookup_df = lookup_df.withColumn(
        "_slice",
        F.explode(F.sequence(slices.of("_key", "starts"), slices.of("_key", "ends"))),
    )
    conditions.append(
        F.when(event_time.isNull(), F.hash(events_df.columns[0])).otherwise(
            slices.of(key, time_col)
        )
        == F.col("_slice")
    )
    return events_df.join(lookup_df, conditions, how).drop(
        "_key", "_slice", "starts", "ends"
    )


def fill_window_gaps(windows_df: DataFrame, key: str, reason_col: str) -> DataFrame:
    """Fill the gaps around each key's windows, which must not overlap, with windows whose attributes are null.

    The new column ``reason_col`` is ``too_early`` before a key's first window, ``not_listed`` in later gaps and
    null in the original windows.
    """
    attributes = F.struct(
        *(name for name in windows_df.columns if name not in (key, "starts", "ends"))
    )
    window_spec = Window.partitionBy(key).orderBy("starts")
    starts = F.col("starts")
    ends = F.greatest("starts", "ends")
    boundary_cols = {
        "_previous_end": F.lag(ends).over(window_spec),
        "_is_last": F.lead(starts).over(window_spec).isNull(),
    }
    previous_end = F.col("_previous_end")
    null_value = F.lit(None)
    min_ts, max_ts = (
        F.lit(f"{sign}200000-01-01").cast("timestamp_ntz") for sign in "-+"
    )

    def build_interval(lower: Column, upper: Column, reason: str | None) -> Column:
        columns = {
            "starts": lower,
            "ends": upper,
            "_carried": null_value if reason else attributes,
            reason_col: F.lit(reason),
        }
        return F.struct(*(value.alias(name) for name, value in columns.items()))

    intervals = F.array(
        F.when(previous_end.isNull(), build_interval(min_ts, starts, "too_early")),
        F.when(
            previous_end < starts, build_interval(previous_end, starts, "not_listed")
        ),
        build_interval(starts, ends, None),
        F.when(F.col("_is_last"), build_interval(ends, max_ts, "not_listed")),
    )
    exploded_df = windows_df.withColumns(boundary_cols).select(key, F.inline(intervals))
    return exploded_df.filter(starts.isNotNull()).select(
        key, "starts", "ends", "_carried.*", reason_col
    )


def join_parent_windows(
    child_df: DataFrame, parent_df: DataFrame, key: str, child_key: str, salt: Salt
) -> DataFrame:
    """Join child windows to parent windows on ``key``, splitting each child window wherever its parent changes.

    Joining events to the result is equivalent to joining them to the children and then the parents, but the second
    join runs per version rather than per event: the events need one less shuffle and are never shuffled by parent.
    ``salt`` handles skew from parents with many children. ``parent_absence`` says why a known parent has no version.
    """
    filled_df = fill_window_gaps(parent_df, key, "parent_absence").withColumnsRenamed(
        {"starts": "_from", "ends": "_to"}
    )
    starts = F.greatest("starts", "_from")
    ends = F.least("ends", "_to")
    joined_df = salted_lookup_join(
        child_df, filled_df, [key], child_key, salt=salt, where=starts < ends
    )
    return joined_df.withColumns({"starts": starts, "ends": ends}).drop("_from", "_to")


def count_overlaps(
    history_df: DataFrame, key: str, slices: TimeSlices = UNSLICED
) -> DataFrame:
    """Return the number of overlapping version pairs as ``pair_count`` for each key that has any.

    A sweep line counts the pairs without materializing them: a version overlaps those still open when it starts,
    and that number is a running total of starts minus ends.
    """
    windows_df = build_validity_windows(history_df, key).filter(
        F.col(key).isNotNull() & (F.col("starts") < F.col("ends"))
    )
    bounds_df = windows_df.selectExpr(
        key, "stack(2, starts, 1, 1, ends, 0, -1) as (moment, opened, change)"
    )
    deltas_df = bounds_df.groupBy(key, "moment").agg(
        F.sum("opened").alias("opened"), F.sum("change").alias("change")
    )
    depth_df = along_time(
        deltas_df, key, "moment", slices, totals={"depth": F.col("change")}
    )
    pair_count = F.expr("opened * (depth - opened) + opened * (opened - 1) div 2")
    return (
        depth_df.filter(pair_count > 0)
        .groupBy(key)
        .agg(F.sum(pair_count).alias("pair_count"))
    )


def find_overlapping_pairs(
    history_df: DataFrame, key: str, id_col: str, slices: TimeSlices = UNSLICED
) -> DataFrame:
    """Return pairs of versions ``a`` and ``b`` of a key where ``b`` starts during ``a`` or at the same time.

    ``id_col`` must distinguish versions with equal start times; such a pair is listed once, with the lower ID as
    ``a``. Start times are matched to windows by a point-in-time join, so cost scales with the number of pairs found.
    """
    windows_df = build_validity_windows(history_df, key, id_col)
    later_df = windows_df.toDF(key, "b_from", "b_to", f"b_{id_col}")
    earlier_df = windows_df.toDF(key, "a_from", "a_to", f"a_{id_col}").withColumns(
        {
            "starts": F.col("a_from"),
            "ends": F.expr("greatest(a_to, a_from + interval '0.000001' second)"),
        }
    )
    same_start = F.col("a_from") == F.col("b_from")
    return (
        point_in_time_join(later_df, earlier_df, key, "b_from", slices, "inner")
        .filter(~same_start | (F.col(f"a_{id_col}") < F.col(f"b_{id_col}")))
        .select(
            key,
            f"a_{id_col}",
            "a_from",
            "a_to",
            "b_from",
            "b_to",
            same_start.alias("same_start"),
        )
    )
