"""Measure late-arriving transactions and how many a strict watermark or short lookback window would miss."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.functions.times import DAY, micros_between, time_literal
from paystrata.plans.staging import latest_record_agg, stage, cast_landed_rows
from paystrata.sources.exports import read_landed
from paystrata.storage.scratch import materialize


def mark_lateness_audit(
    spark: SparkSession, data_dir: str, allowed_lateness: timedelta = timedelta(days=3)
) -> DataFrame:
    """Count, per source and load, the rows that are after the watermark, within ``allowed_lateness``, or missed.

    Watermarks are computed over one aggregated row per load. The transactions are only scanned and counted.
    """
    load_keys = ["source_system", "ingested_at"]
    event_time = F.col("transaction_timestamp")
    landed = read_landed(spark, data_dir, TRANSACTIONS)
    prior_loads = (
        Window.partitionBy("source_system")
        .orderBy("ingested_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = materialize(
        landed.groupBy(*load_keys).agg(
            F.max(F.max(event_time)).over(prior_loads).alias("mark_before")
        )
    )
    watermark = F.col("mark_before")
    is_on_time = watermark.isNull() | (event_time > watermark)
    is_allowed_late = (event_time <= watermark) & (
        event_time > watermark - F.lit(allowed_lateness)
    )
    return (
        landed.join(watermarks, load_keys)
        .groupBy(*load_keys, "mark_before")
        .agg(
            F.max(F.when(is_on_time, event_time)).alias("target_mark"),
            F.count_if(is_on_time).alias("after_mark"),
            F.count_if(is_allowed_late).alias("within_allowance"),
            (F.count("*") - F.count_if(is_on_time) - F.count_if(is_allowed_late)).alias(
                "missed"
            ),
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by whole days between event time and first ingestion, with the cumulative share.

    The share at 2 days is roughly what a three-day lookback captures. The running sum is computed over one row
    per ``days_late`` value.
    """
    landed = cast_landed_rows(read_landed(spark, data_dir, TRANSACTIONS), TRANSACTIONS)
    latest = latest_record_agg(TRANSACTIONS, through="transaction_timestamp")
    transactions = landed.groupBy("transaction_id").agg(
        latest.alias("latest"), F.min("ingested_at").alias("first")
    )
    delay_micros = micros_between(F.col("latest.transaction_timestamp"), F.col("first"))
    days_late = F.call_function(
        "div", delay_micros - F.pmod(delay_micros, F.lit(DAY)), F.lit(DAY)
    )
    profile = transactions.groupBy(days_late.alias("days_late")).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(F.col("latest.ingested_at") > F.col("first")).alias(
            "redelivered_count"
        ),
    )
    is_delay_known = F.col("days_late").isNotNull()
    window = Window.partitionBy(is_delay_known)
    count_sum = F.sum("transaction_count")
    cumulative_share = count_sum.over(window.orderBy("days_late")) / count_sum.over(
        window
    )
    return profile.withColumn(
        "cumulative_share", F.when(is_delay_known, cumulative_share)
    )


def stage_with_rereads(
    landed: DataFrame, batch_id: str, watermark: datetime | None
) -> DataFrame:
    """Return the staged transactions with counts of the rows that allowed lateness added to landing.

    ``landed_count`` is the number of landed rows per id. ``allowance_count`` is how many of those the batch read
    at or before its starting ``watermark``.
    """
    is_reread = (F.col("batch_id") == batch_id) & (
        F.col("transaction_timestamp") <= time_literal(watermark)
    )
    counts = F.count("*").alias("landed_count"), F.count_if(is_reread).alias(
        "allowance_count"
    )
    return stage(landed, TRANSACTIONS).join(
        landed.groupBy("transaction_id").agg(*counts), "transaction_id"
    )
