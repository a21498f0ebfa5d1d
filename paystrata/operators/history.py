"""Type 2 slowly changing dimension (SCD2) histories, built as a full refresh from all loaded data.

The history builders return the retained rows with ``valid_from`` and ``valid_to``; the latter is null for the
current version. ``operators.snapshot`` maintains such a history incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.times import epoch_micros
from paystrata.operators.latest import latest_per_key
from paystrata.operators.sequences import along_time
from paystrata.operators.skew import UNSLICED, TimeSlices, repartition_unless_skewed


def version_id(key: Column, valid_from: Column) -> Column:
    """Return a hash-based surrogate key that needs no sequence and is stable across rebuilds."""
    return F.md5(F.concat_ws("|", key, epoch_micros(valid_from)))


def build_history_from_change_feed(
    feed: DataFrame, key: str, changed_at: str, loaded_at: str
) -> DataFrame:
    """Build an SCD2 history from a change feed, equivalent to running a snapshot after every load.

    Only a key's latest row in each load is kept, and only if it is newer than all its rows in earlier loads. Rows
    are first deduplicated by key and load, so each window partition has at most one row per load.
    """
    keyed = repartition_unless_skewed(feed.filter(F.col(key).isNotNull()), key)
    per_load = latest_per_key(keyed, [key, loaded_at], [changed_at])
    window = Window.partitionBy(key).orderBy(loaded_at)
    previous_max = F.max(changed_at).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.coalesce(
        F.col(changed_at) > previous_max, F.col(changed_at).isNotNull()
    )
    versions = (
        per_load.withColumn("_advances", is_newer).filter("_advances").drop("_advances")
    )
    return versions.withColumns(
        {"valid_from": F.col(changed_at), "valid_to": F.lead(changed_at).over(window)}
    )


def build_history_from_snapshots(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str], loaded_at: str
) -> DataFrame:
    """Build an SCD2 history from full snapshots of a source that has no change timestamp.

    A version is valid from the first load with its ``tracked_cols`` values until the first load in which they change
    or the key is missing. Each window partition has at most one row per load, as does the load calendar.
    """
    keyed = snapshots.filter(F.col(key).isNotNull())
    calendar = keyed.select(loaded_at).distinct()
    calendar = calendar.withColumn(
        "_next_load", F.lead(loaded_at).over(Window.orderBy(loaded_at))
    )
    per_load = latest_per_key(
        repartition_unless_skewed(keyed, key), [key, loaded_at], []
    ).join(calendar, loaded_at)

    window = Window.partitionBy(key).orderBy(loaded_at)
    state = F.struct(*tracked_cols)
    load = F.col(loaded_at)
    next_load = F.col("_next_load")
    matches_previous = F.lag(next_load).over(window).eqNullSafe(load) & F.lag(
        state
    ).over(window).eqNullSafe(state)
    matches_next = F.lead(load).over(window).eqNullSafe(next_load) & F.lead(state).over(
        window
    ).eqNullSafe(state)
    boundaries = per_load.withColumns(
        {"_opens": ~matches_previous, "_closes": ~matches_next}
    ).filter("_opens or _closes")
    valid_to = F.when(F.col("_closes"), next_load).otherwise(
        F.lead(next_load).over(window)
    )
    versions = boundaries.withColumns(
        {"valid_from": load, "valid_to": valid_to}
    ).filter("_opens")
    return versions.select(*snapshots.columns, "valid_from", "valid_to")


def deduplicate_states(
    feed: DataFrame, key: str, changed_at: str, loaded_at: str
) -> DataFrame:
    """Return the most recently loaded row for each non-null key and change timestamp."""
    return latest_per_key(
        feed.dropna(subset=[key, changed_at]), [key, changed_at], [loaded_at]
    )


def build_scd2_versions(
    states: DataFrame, key: str, changed_at: str, slices: TimeSlices = UNSLICED
) -> DataFrame:
    """Convert each state to a version valid until the key's next state, with ``version_number`` starting at 1."""
    versions = along_time(
        states,
        key,
        changed_at,
        slices,
        following={"valid_to": F.col(changed_at)},
        totals={"version_number": F.lit(1)},
    )
    return versions.withColumns(
        {
            "valid_from": F.col(changed_at),
            "version_number": F.col("version_number").cast("int"),
        }
    )


def collapse_consecutive_states(
    states: DataFrame,
    key: str,
    changed_at: str,
    tracked_cols: Sequence[str],
    slices: TimeSlices = UNSLICED,
) -> DataFrame:
    """Collapse consecutive states with equal ``tracked_cols`` values into periods (gaps and islands).

    Returns the key, the tracked columns, the period's bounds, its ``state_count`` and its ``last_state``, a
    struct of the remaining columns.
    """
    state = F.struct(*tracked_cols)
    untracked_cols = [
        name for name in states.columns if name not in (key, *tracked_cols)
    ]
    sequenced = along_time(
        states,
        key,
        changed_at,
        slices,
        following={"valid_to": F.col(changed_at)},
        preceding={"_before": state},
    )
    is_period_start = (~F.col("_before").eqNullSafe(state)).cast("int")
    numbered = along_time(
        sequenced, key, changed_at, slices, totals={"_period": is_period_start}
    )
    periods = numbered.groupBy(key, "_period", *tracked_cols).agg(
        F.min(changed_at).alias("valid_from"),
        F.max_by("valid_to", changed_at).alias("valid_to"),
        F.count("*").alias("state_count"),
        F.max_by(F.struct(*untracked_cols), changed_at).alias("last_state"),
    )
    return periods.drop("_period")
