"""Incrementally update an SCD Type 2 history from snapshots of its source."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.errors import QualityError
from paystrata.functions.times import time_literal
from paystrata.operators.history import (
    version_id,
    build_history_from_snapshots,
    build_history_from_change_feed,
)
from paystrata.operators.schema import union_all, merge_schemas
from paystrata.operators.sieve import semi_join, possibly_among, anti_join
from paystrata.operators.skew import UNSLICED, TimeSlices, compute_version_slices
from paystrata.operators.temporal import count_overlaps
from paystrata.session import run_in_parallel
from paystrata.storage.scratch import Scratch
from paystrata.storage.table import Draft, Folder, Table

# Metadata stored alongside the source columns in a history table. `opened_by` and `closed_by` are run timestamps.
SCD_METADATA_FIELDS = {
    "scd_id": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "opened_by": "timestamp_ntz",
    "closed_by": "timestamp_ntz",
    "was_deleted": "boolean",
    "is_current": "boolean",
}


@dataclass(frozen=True)
class SnapshotRule:
    """Change detection strategy: either a newer ``changed_at`` timestamp or a difference in ``tracked`` columns.

    With ``closes_missing``, the source is assumed to be a full snapshot and missing keys are treated as deletes.
    """

    key: str
    changed_at: str | None = None
    tracked: tuple[str, ...] = ()
    closes_missing: bool = False

    def __post_init__(self) -> None:
        if bool(self.changed_at) == bool(self.tracked):
            raise ValueError("give either changed_at or tracked")


def _build_scd_metadata(
    key: str, valid_from: Column, valid_to: Column, opened_by: datetime | None
) -> dict[str, Column]:
    return {
        "scd_id": version_id(F.col(key), valid_from),
        "valid_from": valid_from,
        "valid_to": valid_to,
        "opened_by": time_literal(opened_by),
        "closed_by": time_literal(None),
        "was_deleted": F.lit(False),
        "is_current": valid_to.isNull(),
    }


def add_scd_metadata(versions_df: DataFrame, key: str) -> DataFrame:
    """Add SCD metadata columns to versions built in bulk, so that later snapshots can update them."""
    return versions_df.withColumns(
        _build_scd_metadata(key, F.col("valid_from"), F.col("valid_to"), None)
    )


def build_versions_from_loads(
    loads_df: DataFrame, rule: SnapshotRule, loaded_at: str
) -> DataFrame:
    """Build the versions that taking a snapshot after every load would have produced."""
    if rule.changed_at:
        return build_history_from_change_feed(
            loads_df, rule.key, rule.changed_at, loaded_at
        ).drop(loaded_at)
    return build_history_from_snapshots(
        loads_df, rule.key, rule.tracked, loaded_at
    ).drop(loaded_at)


def _get_candidate_versions(
    history_df: DataFrame, source_df: DataFrame, rule: SnapshotRule
) -> DataFrame:
    """Return open versions that may change: all with ``closes_missing``, else those that may match a source key."""
    open_df = history_df.filter("is_current")
    return (
        open_df
        if rule.closes_missing
        else possibly_among(open_df, source_df, [rule.key])
    )


def holds_open_versions(folder: Folder) -> bool:
    return folder.partition == ("true",)


def compute_snapshot_changes(
    history_df: DataFrame, source_df: DataFrame, rule: SnapshotRule, run_time: datetime
) -> DataFrame:
    """Return the versions that this run closes and opens.

    ``source_df`` must have one row per key. If a deleted key reappears, its new version never predates the deletion.
    """
    key, run_ts = rule.key, time_literal(run_time)
    columns = [*source_df.columns, *SCD_METADATA_FIELDS]
    old, new = F.col("_old"), F.col("_new")
    open_df = _get_candidate_versions(history_df, source_df, rule).select(
        key, F.struct(*columns).alias("_old")
    )
    incoming_df = source_df.select(key, F.struct(*source_df.columns).alias("_new"))

    valid_from = new[rule.changed_at] if rule.changed_at else run_ts
    is_changed = valid_from > old["valid_from"]
    if rule.tracked:
        before, after = (
            F.struct(*(side[name].alias(name) for name in rule.tracked))
            for side in (old, new)
        )
        is_changed &= ~before.eqNullSafe(after)
    opens_version = (
        new.isNotNull() & valid_from.isNotNull() & (old.isNull() | is_changed)
    )
    is_deleted = F.lit(False)
    if rule.closes_missing:
        deletions_df = (
            history_df.filter("not is_current and was_deleted")
            .groupBy(key)
            .agg(F.max("valid_to").alias("_ended"))
        )
        incoming_df = incoming_df.join(deletions_df, key, "left")
        valid_from = F.greatest(valid_from, "_ended")
        is_deleted = new.isNull() & (run_ts > old["valid_from"])

    closed_version = (
        old.withField("valid_to", F.when(is_deleted, run_ts).otherwise(valid_from))
        .withField("closed_by", run_ts)
        .withField("was_deleted", is_deleted)
        .withField("is_current", F.lit(False))
    )
    new_version = {name: new[name] for name in source_df.columns} | _build_scd_metadata(
        key, valid_from, time_literal(None), run_time
    )
    changes = F.array(
        F.when(opens_version | is_deleted, closed_version),
        F.when(
            opens_version,
            F.struct(*(new_version[name].alias(name) for name in columns)),
        ),
    )
    versions_df = open_df.join(incoming_df, key, "full").select(
        F.explode(changes).alias("_version")
    )
    return versions_df.dropna(subset="_version").select("_version.*")


def validate_history(
    history_df: DataFrame, key: str, slices: TimeSlices = UNSLICED
) -> None:
    """Raise if a version has a null key or two versions of a key overlap: either would corrupt joins."""
    null_keys_df = history_df.filter(F.col(key).isNull()).select(
        F.lit("version(s) without a key").alias("fault")
    )
    overlaps_df = count_overlaps(history_df, key, slices).select(
        F.lit("key(s) with overlapping versions").alias("fault")
    )
    violations = null_keys_df.union(overlaps_df).groupBy("fault").count().collect()
    if violations:
        raise QualityError(
            "the history has "
            + " and ".join(f"{count} {violation}" for violation, count in violations)
        )


def _write_changes(
    table: Table, changes_df: DataFrame, key: str, scratch: Scratch, **notes
) -> None:
    """Replace the open versions of changed keys with ``changes_df``, publishing only if those keys pass validation."""
    if not table.exists():
        draft = table.draft(changes_df, arranged=True)
        validate_history(table.read(draft.folders, draft.fields), key)
        table.publish(draft, **notes)
        return
    changes_df = scratch.store(changes_df)
    if changes_df.isEmpty():
        table.publish(Draft(fields=dict(changes_df.dtypes)), **notes)
        return
    open_folders = table.folders(holds_open_versions)

    def write_draft() -> Draft:
        return table.draft(
            union_all(
                [anti_join(table.read(open_folders), changes_df, [key]), changes_df]
            ),
            arranged=True,
        )

    def validate_changed_keys() -> None:
        versions_df = union_all(
            [
                semi_join(table.read().filter("not is_current"), changes_df, [key]),
                changes_df,
            ]
        )
        versions_df = scratch.store(versions_df.select(key, "valid_from", "valid_to"))
        validate_history(
            versions_df, key, compute_version_slices(versions_df, key, "valid_from")
        )

    draft, _ = run_in_parallel(
        table.spark, lambda step: step(), (write_draft, validate_changed_keys)
    )
    table.publish(draft, open_folders, **notes)


def take_snapshot(
    table: Table, source_df: DataFrame, rule: SnapshotRule, run_time: datetime
) -> None:
    """Apply one snapshot to a history table that is partitioned by ``is_current``.

    Without ``closes_missing``, ``source_df`` only needs the keys that may have changed, and no others are shuffled.
    Closed versions are never rewritten. The changed keys are validated before anything is published, so a failed
    or interrupted run leaves the previous history in place. Reruns are idempotent and rewrite nothing.
    """
    history_df = table.read(
        fields=merge_schemas(
            table.version().fields, dict(source_df.dtypes) | SCD_METADATA_FIELDS
        )
    )
    with Scratch(table.spark) as scratch:
        source_df = source_df if rule.closes_missing else scratch.store(source_df)
        _write_changes(
            table,
            compute_snapshot_changes(history_df, source_df, rule, run_time),
            rule.key,
            scratch,
        )


def apply_loads(
    table: Table, loads_df: DataFrame, rule: SnapshotRule, loaded_at: str, **notes
) -> None:
    """Apply any number of loads to a history table. All must be later than the loads already applied.

    The open versions act as an initial load that represents all earlier ones. The result therefore matches
    ``build_versions_from_loads`` over all loads, regardless of how they were batched.
    """
    baseline_df = _get_candidate_versions(table.read(), loads_df, rule).withColumn(
        loaded_at, time_literal(datetime.min)
    )
    feed_df = union_all(
        [
            loads_df,
            baseline_df.select(
                *loads_df.columns, F.col("valid_from").alias("_open_since")
            ),
        ]
    )
    versions_df = build_versions_from_loads(feed_df, rule, loaded_at).filter(
        "_open_since is null or valid_to is not null"
    )
    versions_df = versions_df.withColumn(
        "valid_from", F.coalesce("_open_since", "valid_from")
    ).drop("_open_since")
    with Scratch(table.spark) as scratch:
        _write_changes(
            table, add_scd_metadata(versions_df, rule.key), rule.key, scratch, **notes
        )
