"""Payment reports by channel, merchant and customer risk level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.entities import (
    CUSTOMERS,
    DEVICES,
    MERCHANTS,
    PAYMENT_METHODS,
    TRANSACTIONS,
    WALLETS,
)
from paystrata.plans.dimensions import build_members_from_landing
from paystrata.plans.fact import DimensionResolver
from paystrata.plans.staging import stage, stage_payments, transaction_day
from paystrata.sources.exports import read_landing


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly payments, fees and failures by device type and payment method, using their current names."""
    landing = read_landing(spark, data_dir, (TRANSACTIONS, DEVICES, PAYMENT_METHODS))
    payments = DimensionResolver.from_landing(landing).with_channel(
        stage_payments(landing[TRANSACTIONS])
    )
    month = F.trunc(transaction_day(), "month").alias("month_start")
    return payments.groupBy(month, "device_type", "payment_method", "currency").agg(
        F.count("*").alias("transaction_count"),
        F.count_if(F.col("status") == "Failed").alias("failed_count"),
        F.count_distinct("wallet_id").alias("wallet_count"),
        F.sum("amount").alias("total_amount"),
        F.sum("transaction_fee").alias("total_fees"),
    )


def top_merchants_by_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top merchants by total successful payment amount per currency and category.

    A merchant that changed category is ranked in each using that period's payments. Each task emits only its
    local ``top_n`` rows per group, so a large category is never fully sorted in a single partition.
    """
    landing = read_landing(spark, data_dir, (TRANSACTIONS, MERCHANTS))
    raw_payments = landing[TRANSACTIONS]
    resolver = DimensionResolver.from_landing(landing)
    staged = stage(
        raw_payments,
        TRANSACTIONS,
        ["merchant_id", "transaction_timestamp", "amount", "status", "currency"],
    )
    successful_payments = staged.filter("status = 'Success' and amount is not null")
    totals = (
        resolver.with_merchant(successful_payments, "merchant_category")
        .filter("merchant_from is not null")
        .groupBy("merchant_category", "currency", "merchant_id")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("*").alias("transaction_count"),
        )
    )
    rank_window = Window.partitionBy("merchant_category", "currency").orderBy(
        F.desc("total_amount"), "merchant_id"
    )
    ranked = totals.withColumn(
        "merchant_rank", F.row_number().over(rank_window)
    ).filter(F.col("merchant_rank") <= top_n)
    latest_name = F.max_by("merchant_name", "valid_from").alias("merchant_name")
    merchant_names = resolver.members[MERCHANTS].groupBy("merchant_id").agg(latest_name)
    return ranked.join(merchant_names, "merchant_id").select(
        "merchant_category",
        "currency",
        "merchant_rank",
        "merchant_id",
        "merchant_name",
        "total_amount",
        "transaction_count",
    )


def spend_by_risk_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by the customer's risk level at payment time and their current risk level.

    Rows where the two differ would be misattributed by joining only to current customer records.
    """
    landing = read_landing(spark, data_dir, (TRANSACTIONS, WALLETS, CUSTOMERS))
    raw_payments = landing[TRANSACTIONS]
    members = build_members_from_landing(landing)
    current_risk = F.max_by("risk_level", "valid_from").over(
        Window.partitionBy("customer_id")
    )
    members[CUSTOMERS] = members[CUSTOMERS].withColumns(
        {"risk_then": F.col("risk_level"), "risk_now": current_risk}
    )
    resolver = DimensionResolver(members, raw_payments, landing[WALLETS])
    payments = resolver.with_owner(
        stage_payments(raw_payments), "risk_then", "risk_now"
    )
    return (
        payments.filter("customer_id is not null")
        .groupBy("risk_then", "risk_now", "currency")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_if("fraud_flag").alias("fraud_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
