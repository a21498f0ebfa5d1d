"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.storage.scratch import Scratch

BROADCAST_THRESHOLD_CONF = ("spark.paystrata.llm.broadcastBytes", 16 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def is_broadcastable(stored_df: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether the DataFrame's size, summed from ``row_bytes``, is within the broadcast threshold."""
    total_bytes = stored_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return total_bytes <= int(
        stored_df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF[0], str(BROADCAST_THRESHOLD_CONF[1])
        )
    )


def broadcast_if_small(stored_df: DataFrame, row_bytes: Column | int = 8) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the threshold. Larger DataFrames use a shuffle join."""
    return (
        F.broadcast(stored_df) if is_broadcastable(stored_df, row_bytes) else stored_df
    )


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join a two-column (key, value) lookup table and add its value as ``output_col``. The join is null-safe."""
    key_col = unique_column_name(df, f"{output_col}_key")
    return df.join(
        lookup.toDF(key_col, output_col), key.eqNullSafe(F.col(key_col)), "left"
    ).drop(key_col)


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    scratch: Scratch,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value`` within each group. Scales to groups of any size.

    Rows are range-partitioned by the sort order. Each partition is summed independently and offset by the totals of
    the preceding partitions, so the group-wide window only processes one row per partition.
    """

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    # Range boundaries are sampled, so materialize the partitioning to keep it consistent across both uses.
    partitioned = scratch.store(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    join_key = F.struct(*group_by, "range")
    totals = partitioned.groupBy(*group_by, "range").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        join_key, sum_preceding(F.col("total"), group_by, ["range"])
    )
    joined = join_lookup(
        partitioned.withColumn(
            "sum_before", sum_preceding(value, [*group_by, "range"], order_by)
        ),
        join_key,
        offsets,
        "start",
    )
    return joined.withColumn("sum_before", F.col("sum_before") + F.col("start")).drop(
        "range", "start"
    )
