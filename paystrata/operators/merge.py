"""Incremental table updates: upserts by key and date partition overwrites.

Each function makes one atomic commit, so it is safe to rerun after an interruption, and rewrites only the folders that
contain changed rows. For the other folders, only the key columns are read and no data is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.errors import AmbiguousKeyError
from paystrata.operators.latest import (
    latest_per_key_sparse_duplicates,
    latest_per_key,
    get_ordering_columns,
)
from paystrata.operators.quarantine import has_null_key
from paystrata.operators.schema import align_to_schema, quoted, merge_schemas
from paystrata.operators.sieve import (
    semi_join,
    possibly_among,
    split_by_bloom_filter,
    anti_join,
)
from paystrata.session import TASK_ROWS
from paystrata.storage.scratch import Scratch
from paystrata.storage.table import FOLDER, Draft, Folder, Table, Version

# Spark config key and default for the number of deferred upsert batches to accumulate before merging them.
MAX_DEFERRED_BATCHES = ("spark.paystrata.deferredBatches", 64)


def _require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    invalid_keys = (
        source.groupBy(*keys)
        .count()
        .filter((F.col("count") > 1) | has_null_key(keys))
        .take(1)
    )
    if invalid_keys:
        raise AmbiguousKeyError(
            f"the source has a null or repeated key, such as {invalid_keys[0].asDict()}"
        )


def _write_source_draft(
    table: Table, source: DataFrame, arranged: bool = False
) -> Draft:
    return table.draft(
        align_to_schema(
            source, merge_schemas(table.version().fields, dict(source.dtypes))
        ),
        arranged=arranged,
    )


def _merge(
    table: Table,
    source: Draft,
    keys: Sequence[str],
    should_replace: Callable[[Column, Column], Column],
    deleted_keys: DataFrame | None,
    notes: dict,
) -> None:
    """Merge the ``source`` draft: insert new keys and replace matched rows where ``should_replace(new, old)`` is true.

    Insert-only source partitions are published without a rewrite. Unchanged target rows in a rewritten folder are
    already partitioned correctly, so they are copied without a shuffle.
    """
    fields = source.fields
    old = F.col("_old")
    new = F.col("_new")
    row = F.struct(*map(quoted, fields))
    incoming = table.located(source.folders, fields).select(
        *keys, row.alias("_new"), F.col(FOLDER).alias("_drafted")
    )
    if deleted_keys is not None:
        incoming = incoming.unionByName(deleted_keys, allowMissingColumns=True)
    matched_folders = table.folders_holding(
        lambda target: semi_join(target, incoming, keys)
    )
    if not matched_folders:
        table.publish(source, **notes)
        return
    existing = possibly_among(
        table.located(matched_folders, fields), incoming, keys
    ).select(*keys, row.alias("_old"), FOLDER)
    with Scratch(table.spark) as scratch:
        existing = scratch.store(existing)
        matched = possibly_among(incoming, existing, keys).join(existing, list(keys))
        merge_actions = scratch.store(
            matched.select(
                *keys, FOLDER, "_drafted", should_replace(new, old).alias("_wins")
            )
        )
        changed_keys = merge_actions.filter("_wins")
        skipped_keys = merge_actions.filter("not _wins")
        stale_folders = merge_actions.selectExpr(
            f"if(_wins, {FOLDER}, _drafted) as {FOLDER}"
        )
        stale_folders = set(
            table.folders_of(stale_folders, [*matched_folders, *source.folders])
        )
        stale_partitions = {folder.partition for folder in stale_folders}
        replaced_folders = [
            folder for folder in matched_folders if folder in stale_folders
        ]
        insert_only_folders = [
            folder
            for folder in source.folders
            if folder.partition not in stale_partitions
        ]
        changes = anti_join(
            table.read(set(source.folders) - set(insert_only_folders), fields),
            skipped_keys,
            keys,
        )
        candidates, unchanged = split_by_bloom_filter(
            table.read(replaced_folders, fields), changed_keys, keys
        )
        changes = table.arrange(
            changes.unionByName(candidates.join(changed_keys, list(keys), "left_anti"))
        )
        rewritten = table.draft(unchanged.unionByName(changes), arranged=True)
        table.publish(
            Draft([*insert_only_folders, *rewritten.folders], fields),
            replaced_folders,
            **notes,
        )


def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    deleted_keys: DataFrame | None = None,
    arranged: bool = False,
    **notes,
) -> None:
    """Upsert ``source`` by key: fully replace matching target rows in any partition and insert the rest.

    A source row identical to the target row is a no-op. ``deleted_keys`` lists other keys to delete in the same commit.
    New columns are added to the schema and read as null in older rows. A source that changes a column's type or has a
    null or duplicate key is rejected. See ``Table.draft`` for ``arranged``.
    """
    draft = _write_source_draft(table, source, arranged)
    _require_unique_keys(table.read(draft.folders, draft.fields), keys)
    with Scratch(table.spark) as scratch:
        deleted_keys = None if deleted_keys is None else scratch.store(deleted_keys)
        _merge(
            table,
            draft,
            keys,
            lambda new, old: ~new.eqNullSafe(old),
            deleted_keys,
            notes,
        )


def build_recency_comparator(
    columns: Sequence[str], keys: Sequence[str], recency: Sequence[str]
) -> Callable[[Column, Column], Column]:
    """Build a predicate that tests whether one row struct ranks above another in the ``latest_per_key`` ordering."""

    def sort_key(row: Column) -> Column:
        return F.struct(
            *(
                row[name].alias(name)
                for name in get_ordering_columns(columns, keys, recency)
            )
        )

    return lambda new, old: sort_key(new) > sort_key(old)


def upsert_latest(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    **notes,
) -> None:
    """Upsert a source with one row per key, replacing a target row only if the source row ranks higher.

    Rows are ranked as in ``latest_per_key``, using the source's column order. Calls are therefore idempotent, and
    the final table does not depend on their order.
    """
    if not table.exists():
        table.publish(table.draft(source), **notes)
        return
    _merge(
        table,
        _write_source_draft(table, source),
        keys,
        build_recency_comparator(source.columns, keys, recency),
        None,
        notes,
    )


@dataclass(frozen=True)
class DeferredUpserts:
    """Merge-on-read ``upsert_latest`` for many small batches: writes append, and reads deduplicate by key.

    Once enough batches accumulate in ``pending``, they are compacted into the ``settled`` table in one merge.
    """

    settled: Table
    pending: Table
    keys: Sequence[str]
    recency: Sequence[str]

    def add(self, rows: DataFrame, tag: str) -> None:
        """Append a batch of upserts, compacting if the pending batch limit is reached. Calls are idempotent."""
        self.pending.append(rows, tag)
        conf_key, default = MAX_DEFERRED_BATCHES
        if len(self.pending.folders()) >= int(
            self.pending.spark.conf.get(conf_key, str(default))
        ):
            latest_rows = latest_per_key(self.pending.read(), self.keys, self.recency)
            upsert_latest(self.settled, latest_rows, self.keys, self.recency)
            self.pending.remove(lambda _: True)

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for every key, or at least for ``lookup_keys`` if given.

        In a full read, rows with a unique key skip the shuffle.
        """
        # Read pending rows first, so a merge between the two reads can duplicate rows but never lose them.
        pending = self.pending.read()
        settled = self.settled.read(fields=dict(pending.dtypes))
        if lookup_keys is not None:
            return latest_per_key(
                possibly_among(pending.union(settled), lookup_keys, self.keys),
                self.keys,
                self.recency,
            )
        # A key has at most one row per batch, so partitions are not skewed. The count reads only file footers.
        row_count = pending.union(settled).count()
        tasks = max(
            ceil(row_count / TASK_ROWS),
            self.pending.spark.sparkContext.defaultParallelism,
        )
        if not self.settled.exists():
            return latest_per_key_sparse_duplicates(
                pending, self.keys, self.recency, tasks=tasks
            )
        candidates, unchanged = split_by_bloom_filter(settled, pending, self.keys)
        return unchanged.union(
            latest_per_key_sparse_duplicates(
                pending.union(candidates), self.keys, self.recency, tasks=tasks
            )
        )


class TableChanges(NamedTuple):
    """Changes to a table between the version a downstream table last processed (``seen``) and the ``latest`` one."""

    seen: Version
    latest: Version

    @classmethod
    def of(
        cls, source: Table, downstream: Table, note: str = "source_version"
    ) -> TableChanges:
        """Return the changes to ``source`` that ``downstream`` has not yet processed.

        The processed version is stored in the downstream table's commit metadata, so no change is missed after a crash.
        """
        return cls(
            source.version(downstream.version().notes.get(note, 0)), source.version()
        )

    @property
    def added(self) -> set[Folder]:
        return set(self.latest.folders) - set(self.seen.folders)

    @property
    def dropped(self) -> set[Folder]:
        return set(self.seen.folders) - set(self.latest.folders)

    def values_touched(self, source: Table, column: str) -> DataFrame:
        """Return the values of ``column`` in added or removed rows, ignoring rows that only moved to a new folder.

        An unchanged row stays in its partition, so only partitions with both added and dropped folders are diffed.
        """
        rewritten = {folder.partition for folder in self.added} & {
            folder.partition for folder in self.dropped
        }
        unpaired_folders = {
            folder
            for folder in self.added | self.dropped
            if folder.partition not in rewritten
        }
        row_hash = "xxhash64(to_json(struct(*))) as _row"
        added_rows, removed_rows = (
            source.read(folders - unpaired_folders).selectExpr(
                column, row_hash, f"{sign} as _sign"
            )
            for folders, sign in ((self.added, 1), (self.dropped, -1))
        )
        net_counts = (
            added_rows.union(removed_rows)
            .groupBy(column, "_row")
            .agg(F.sum("_sign").alias("_balance"))
        )
        return (
            net_counts.filter("_balance <> 0")
            .select(column)
            .union(source.read(unpaired_folders).select(column).distinct())
        )


def get_partition_date(folder: Folder) -> date | None:
    """Return a folder's partition date. The table must be partitioned by a single date column."""
    (partition_value,) = folder.partition
    return None if partition_value is None else date.fromisoformat(partition_value)


def get_folders_for_dates(table: Table, days: Iterable[date | None]) -> list[Folder]:
    days = set(days)
    return table.folders(lambda folder: get_partition_date(folder) in days)


def overwrite_date_partitions(
    table: Table, days: Iterable[date | None], rows: DataFrame, **notes
) -> None:
    """Overwrite the partitions for ``days`` with ``rows``. Any of them that receives no rows becomes empty."""
    table.publish(table.draft(rows), get_folders_for_dates(table, days), **notes)


def refresh_changed_dates(
    summary: Table, source: Table, summarise: Callable[[DataFrame], DataFrame]
) -> None:
    """Recompute the date partitions of ``summary`` whose ``source`` data has changed since the last refresh."""
    changes = TableChanges.of(source, summary)
    if changes.seen.number == changes.latest.number and summary.exists():
        return
    days = {get_partition_date(folder) for folder in changes.added | changes.dropped}
    if not changes.seen.number:
        days |= {get_partition_date(folder) for folder in summary.folders()}
    source_rows = source.read(
        [
            folder
            for folder in changes.latest.folders
            if get_partition_date(folder) in days
        ]
    )
    overwrite_date_partitions(
        summary, days, summarise(source_rows), source_version=changes.latest.number
    )
