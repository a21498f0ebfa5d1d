"""Weekly maintenance, run separately from the daily pipeline to avoid slowing down incremental loads."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.conversions import cast_value
from paystrata.functions.times import time_literal
from paystrata.operators.schema import create_literal_df, union_all
from paystrata.plans.dimensions import SCD2_DIMENSIONS
from paystrata.plans.fact import fact_table
from paystrata.session import run_in_parallel
from paystrata.storage.table import Draft, Folder, Table
from paystrata.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 256 << 20
# How long a superseded file is kept for readers that may still be using it.
RETENTION = timedelta(hours=168)

# Cluster by the merge key first, then by the join keys used by the marts.
FACT_CLUSTERING = ("transaction_id", "customer_sk", "merchant_sk")

STALE_FILE_FIELDS = {
    "table_name": "string",
    "path": "string",
    "bytes": "bigint",
    "modified_at": "timestamp_ntz",
}
_COMPACTED = "compacted"


@dataclass
class _PartitionStats:
    folders: list[Folder] = field(default_factory=list)
    files: int = 0
    size: int = 0


def _collect_partition_stats(
    table: Table, folders: Sequence[Folder]
) -> dict[tuple, _PartitionStats]:
    partition_stats: dict[tuple, _PartitionStats] = defaultdict(_PartitionStats)
    for folder in folders:
        num_files, size_bytes = (table.data / folder.path).usage()
        stats = partition_stats[folder.partition]
        stats.folders.append(folder)
        stats.files += num_files
        stats.size += size_bytes
    return partition_stats


def _rewrite_partition(
    table: Table, stats: _PartitionStats, cluster_by: Sequence[str], file_bytes: int
) -> Draft:
    """Rewrite one partition as sorted, range-partitioned files. Skip the shuffle for a single output file."""
    df = table.read(stats.folders)
    num_files = min(stats.files, ceil(stats.size / file_bytes))
    df = (
        df.repartitionByRange(num_files, *cluster_by)
        if num_files > 1
        else df.coalesce(1)
    )
    return table.draft(
        df.sortWithinPartitions(*table.partition_by, *cluster_by),
        _COMPACTED,
        arranged=True,
    )


def compact(
    table: Table, cluster_by: Sequence[str], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table into files of about ``file_bytes``, sorted by ``cluster_by`` to enable data skipping.

    Small partitions are coalesced into one file; large ones are range-partitioned and written in parallel.
    Partitions unchanged since their last compaction are skipped, and a partition's file count never increases.
    Files are replaced atomically, so an interruption cannot lose or duplicate rows.
    """
    uncompacted_partitions = {
        folder.partition for folder in table.folders() if folder.tag != _COMPACTED
    }
    pending = _collect_partition_stats(
        table, table.folders(lambda folder: folder.partition in uncompacted_partitions)
    )
    drafts = run_in_parallel(
        table.spark,
        lambda stats: _rewrite_partition(table, stats, cluster_by, file_bytes),
        pending.values(),
    )
    if drafts:
        compacted = Draft([folder for draft in drafts for folder in draft.folders])
        table.publish(
            compacted,
            [folder for stats in pending.values() for folder in stats.folders],
            **table.version().notes,
        )


def _count_files_per_day(fact_df: DataFrame, output_col: str) -> DataFrame:
    files_df = fact_df.select("transaction_date", F.input_file_name()).distinct()
    return files_df.groupBy("transaction_date").agg(F.count("*").alias(output_col))


def compact_star_schema(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the fact table and SCD2 dimensions. Return control totals and file counts per transaction date."""
    fact = fact_table(warehouse)
    before_df = fact.read()
    clustering = {fact: FACT_CLUSTERING} | {
        dim.table(warehouse): (dim.entity.key,) for dim in SCD2_DIMENSIONS
    }
    run_in_parallel(
        warehouse.spark,
        lambda table: compact(table, clustering[table], file_bytes),
        clustering,
    )
    after_df = fact.read()
    file_counts = _count_files_per_day(before_df, "files_before"), _count_files_per_day(
        after_df, "files_after"
    )
    transactions_df = after_df.select("transaction_date", "transaction_id", "amount")
    return (
        union_all([transactions_df, *file_counts])
        .groupBy("transaction_date")
        .agg(
            F.count("transaction_id").alias("row_count"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            F.sum("amount").alias("total_amount"),
            F.max("files_before").alias("files_before"),
            F.max("files_after").alias("files_after"),
        )
    )


def _get_referenced_folders(table: Table, since: datetime) -> set[str]:
    """Return the folders referenced by any table version that was current at or after ``since``."""
    version = table.version()
    referenced_paths = {folder.path for folder in version.folders}
    while version.number and version.published_at >= since:
        version = table.version(version.number - 1)
        referenced_paths.update(folder.path for folder in version.folders)
    return referenced_paths


def find_stale_files(
    table: Table, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return unreferenced files that are past the retention period and safe to delete.

    These were superseded, or orphaned by a failed write, more than ``retention`` ago. Old files that were
    replaced only recently are excluded, since a running query may still be reading them.
    """
    cutoff = now - retention
    listing_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.data.path)
    )
    files_df = listing_df.select(
        F.lit(table.name).alias("table_name"),
        "path",
        F.col("length").alias("bytes"),
        cast_value(F.col("modificationTime"), "timestamp", "timestamp_ntz").alias(
            "modified_at"
        ),
        F.regexp_extract("path", r".*/data/(write_id=.*)/", 1).alias("folder"),
    )
    referenced = ({"folder": path} for path in _get_referenced_folders(table, cutoff))
    unused_df = files_df.join(
        create_literal_df(table.spark, referenced, {"folder": "string"}),
        "folder",
        "left_anti",
    )
    return unused_df.filter(F.col("modified_at") < time_literal(cutoff)).select(
        *STALE_FILE_FIELDS
    )


def publish_purge_list(
    warehouse: Warehouse, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """List the stale files of all history and gold tables in the ``purge_list`` table and return it.

    No files are deleted, as this library never removes output from earlier runs. The list is the input for the
    storage system's own batch delete, where deletion is authorised, audited and reversible.
    """
    tables = [
        warehouse.table(layer, name)
        for layer in ("history", "gold")
        for name in warehouse.table_names(layer)
    ]
    per_table_dfs = run_in_parallel(
        warehouse.spark, lambda table: find_stale_files(table, now, retention), tables
    )
    stale_df = union_all(
        [create_literal_df(warehouse.spark, [], STALE_FILE_FIELDS), *per_table_dfs]
    )
    return warehouse.table("observability", "purge_list").overwrite(stale_df).read()


def run_weekly(
    warehouse: Warehouse, run_id: str, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Run weekly maintenance: compact the star schema, then publish and return the purge list."""
    with warehouse.logged(run_id, "maintenance", "compact"):
        compact_star_schema(warehouse)
    with warehouse.logged(run_id, "maintenance", "purge_list"):
        return publish_purge_list(warehouse, now, retention)
