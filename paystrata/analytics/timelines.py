"""Reports that require SCD Type 2 history: point-in-time wallet state and customer status transitions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.entities import WALLET_ATTRIBUTES, WALLETS
from paystrata.functions.times import DAY, micros_between
from paystrata.operators.skew import compute_salt, salted_lookup_join
from paystrata.operators.temporal import as_of
from paystrata.plans.dimensions import DIM_CUSTOMERS, DIM_WALLET, read_members
from paystrata.sources.exports import read_landed


def wallets_as_of(
    spark: SparkSession, data_dir: str, as_of_time: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of wallets and their owners, flagging wallets that have changed since."""
    owner_cols = ("risk_level", "kyc_status", "country")
    raw_wallets = read_landed(spark, data_dir, WALLETS)
    wallets = as_of(DIM_WALLET.members(raw_wallets), as_of_time)
    owners = as_of(read_members(spark, data_dir, DIM_CUSTOMERS), as_of_time)
    owners = owners.selectExpr(
        "customer_id", *owner_cols, "valid_from as customer_from"
    )
    return salted_lookup_join(
        wallets,
        owners,
        ["customer_id"],
        "wallet_id",
        salt=compute_salt(raw_wallets, "customer_id"),
    ).selectExpr(
        "wallet_id",
        *WALLET_ATTRIBUTES,
        "valid_from as wallet_from",
        *owner_cols,
        "customer_from",
        "not is_current as changed_since",
    )


def daily_wallet_balances(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Aggregate end-of-day wallet balances by currency and status.

    Versions that cover the same date range are pre-aggregated, so only the totals are exploded into daily rows
    rather than every wallet.
    """
    versions = read_members(spark, data_dir, DIM_WALLET).withColumns(
        {
            "first_day": F.greatest(F.col("valid_from").cast("date"), F.lit(first_day)),
            "last_day": F.least(
                F.date_sub(F.col("valid_to").cast("date"), 1), F.lit(last_day)
            ),
        }
    )
    totals = (
        versions.filter("first_day <= last_day")
        .groupBy("currency", "wallet_status", "first_day", "last_day")
        .agg(
            F.count("*").alias("wallets"),
            F.count_if(F.col("current_balance") < 0).alias("overdrawn"),
            F.sum("current_balance").alias("balance"),
        )
    )
    exploded = totals.withColumn(
        "balance_date", F.explode(F.sequence("first_day", "last_day"))
    )
    return exploded.groupBy("balance_date", "currency", "wallet_status").agg(
        F.sum("wallets").alias("wallet_count"),
        F.sum("overdrawn").alias("overdrawn_count"),
        F.sum("balance").cast("decimal(28,2)").alias("total_balance"),
    )


def customer_kyc_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count KYC status transitions and compute the mean number of days spent in the previous status."""
    history_window = Window.partitionBy("customer_id").orderBy("valid_from")
    status = F.col("kyc_status")
    previous_status = F.lag(status).over(history_window)
    previous_start = F.lag("valid_from").over(history_window)
    status_starts = (
        read_members(spark, data_dir, DIM_CUSTOMERS)
        .withColumn(
            "arrives", previous_start.isNull() | ~previous_status.eqNullSafe(status)
        )
        .filter("arrives")
    )
    transitions = status_starts.select(
        "customer_id",
        previous_status.alias("from_status"),
        status.alias("to_status"),
        (micros_between(previous_start, F.col("valid_from")) / DAY).alias("stay_days"),
    )
    return (
        transitions.filter("stay_days is not null")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.avg("stay_days").alias("mean_stay_days"),
        )
    )
