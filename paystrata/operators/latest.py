"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.schema import quoted
from paystrata.operators.sieve import split_by_bloom_filter


def get_ordering_columns(
    columns: Iterable[str], keys: Sequence[str], recency: Sequence[str]
) -> list[str]:
    """Return the sort columns for a key's rows: ``recency`` first, then the other non-key columns as tie-breakers."""
    return [name for name in dict.fromkeys([*recency, *columns]) if name not in keys]


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency`` and then the other columns (descending, nulls last).

    The ordering is total, so input order and duplicate rows do not affect the result. Spark keeps only the top row
    per key in each task before the shuffle, so a hot key costs one shuffled row per task.

    ``columns`` selects the output columns. Sort columns after the last selected one cannot affect the result, so they
    are neither read nor shuffled; the optimizer cannot prune them by itself.
    """
    order_cols = get_ordering_columns(rows.columns, keys, recency)
    columns = list(columns or rows.columns)
    while order_cols and order_cols[-1] not in columns:
        order_cols.pop()
    if not order_cols:
        return rows.select(*keys).distinct().select(*columns)
    partition_by = ", ".join(map(quoted, keys))
    order_by = ", ".join(f"{quoted(name)} desc nulls last" for name in order_cols)
    row_number = F.expr(
        f"row_number() over (partition by {partition_by} order by {order_by})"
    )
    return (
        rows.withColumn("_place", row_number)
        .filter("_place = 1")
        .selectExpr(*map(quoted, columns))
    )


def latest_per_key_sparse_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    columns: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the same rows as ``latest_per_key``, more cheaply when most keys are unique.

    Key hashes are counted first, so rows with a unique key skip the sort and shuffle. ``rows`` is scanned three
    times, so it should be materialized.

    If ``tasks`` is set, rows are repartitioned by key into that many partitions before counting and ranking, so task
    memory depends on neither the session's split size nor its shuffle partitions. Use it only if there are no hot keys.
    """

    def maybe_repartition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.repartition(tasks, *map(quoted, partition_cols)) if tasks else df

    hashed = rows.withColumn("_digest", F.xxhash64(*map(quoted, keys)))
    duplicate_hashes = (
        maybe_repartition(hashed.select("_digest"), ["_digest"])
        .groupBy("_digest")
        .count()
        .filter("count > 1")
    )
    candidates, unique_rows = (
        df.drop("_digest")
        for df in split_by_bloom_filter(hashed, duplicate_hashes, ["_digest"])
    )
    deduplicated = latest_per_key(
        maybe_repartition(candidates, keys), keys, recency, columns
    )
    return unique_rows.selectExpr(*map(quoted, deduplicated.columns)).union(
        deduplicated
    )
