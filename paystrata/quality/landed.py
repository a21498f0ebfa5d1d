"""Data quality reports for landing tables: freshness, duplicate keys and unparseable values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import CUSTOMERS, ENTITIES, TRANSACTIONS, WALLETS, Entity
from paystrata.functions.conversions import cast_value
from paystrata.functions.times import HOUR, micros_between, time_literal
from paystrata.operators.schema import union_all
from paystrata.sources.exports import Frames, read_landing

# Freshness thresholds as (warn, error), in hours since the last load.
FRESHNESS_LIMITS = {CUSTOMERS: (24, 48), WALLETS: (24, 48), TRANSACTIONS: (6, 24)}

CHECK_TIMES = (
    datetime(2024, 3, 4),
    datetime(2024, 4, 1, 6),
    datetime(2024, 4, 1, 12),
    datetime(2024, 4, 2, 12),
    datetime(2024, 4, 4),
)


def _add_table_name(entity: Entity, report_df: DataFrame) -> DataFrame:
    return report_df.select(F.lit(entity.landing).alias("table_name"), "*")


def compute_freshness(
    landed_df: DataFrame,
    check_times: Sequence[datetime],
    warn_hours: float,
    error_hours: float,
) -> DataFrame:
    """Compute a table's age and freshness status at each check time, in a single scan of ``ingested_at``."""
    loaded_at = F.col("ingested_at")
    age = F.col("age_hours")
    checks = (
        F.struct(
            as_of.alias("checked_at"),
            F.max(F.when(loaded_at <= as_of, loaded_at)).alias("last_loaded_at"),
        )
        for as_of in map(time_literal, check_times)
    )
    return (
        landed_df.agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .withColumn(
            "age_hours",
            micros_between(F.col("last_loaded_at"), F.col("checked_at")) / HOUR,
        )
        .withColumn(
            "status",
            F.when(age <= warn_hours, "pass")
            .when(age <= error_hours, "warn")
            .otherwise("error"),
        )
    )


def compute_landing_freshness(
    landing: Frames, check_times: Sequence[datetime]
) -> DataFrame:
    """Check each incremental table against its freshness thresholds. Tables never loaded get status ``error``."""
    return union_all(
        _add_table_name(
            entity, compute_freshness(landing[entity], check_times, *thresholds)
        )
        for entity, thresholds in FRESHNESS_LIMITS.items()
    )


def source_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Report the freshness of an export's incremental tables at each of ``check_times``."""
    return compute_landing_freshness(
        read_landing(spark, data_dir, FRESHNESS_LIMITS), check_times
    )


def find_duplicate_ids(landed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return keys with multiple rows. A ``content_count`` of 1 means the records are exact duplicates."""
    payload = F.struct(*(name for name in entity.fields if name != entity.key))
    counts_df = landed_df.groupBy(F.col(entity.key).alias("natural_id")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_distinct(payload).alias("content_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return counts_df.filter("natural_id is not null and row_count > 1")


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the incremental landing tables, distinguishing exact duplicates from updates."""
    landing = read_landing(spark, data_dir, (TRANSACTIONS, CUSTOMERS, WALLETS))
    return union_all(
        _add_table_name(entity, find_duplicate_ids(df, entity))
        for entity, df in landing.items()
    )


def count_unparseable_values(landed_df: DataFrame, entity: Entity) -> DataFrame:
    """Count source nulls and cast failures for each column that staging converts."""
    batch_aggs = [F.count("*").alias("rows")]
    column_totals = []
    for name, target_type in entity.conversions.items():
        value = F.col(name)
        null_count_col = f"{name}_nulls"
        unparseable_count_col = f"{name}_unreadable"
        cast_failed = (
            value.isNotNull()
            & cast_value(value, entity.fields[name], target_type).isNull()
        )
        batch_aggs += [
            F.count_if(value.isNull()).alias(null_count_col),
            F.count_if(cast_failed).alias(unparseable_count_col),
        ]
        sum_cols = {
            "row_count": "rows",
            "null_count": null_count_col,
            "unreadable_count": unparseable_count_col,
        }
        column_totals.append(
            F.struct(
                F.lit(name).alias("column_name"),
                *(
                    F.zeroifnull(F.sum(batch_col)).alias(total_col)
                    for total_col, batch_col in sum_cols.items()
                ),
                F.count_if(F.col(unparseable_count_col) > 0).alias("affected_batches"),
            )
        )
    return (
        landed_df.groupBy("batch_id")
        .agg(*batch_aggs)
        .agg(F.array(*column_totals).alias("totals"))
        .select(F.inline("totals"))
    )


def unreadable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values staging would silently cast to null, scanning each table once."""
    landing = read_landing(
        spark, data_dir, [entity for entity in ENTITIES if entity.conversions]
    )
    return union_all(
        _add_table_name(entity, count_unparseable_values(df, entity))
        for entity, df in landing.items()
    )
