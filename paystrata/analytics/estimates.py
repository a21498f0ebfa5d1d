"""Fixed-size sketch estimates of non-additive metrics, which cannot be rolled up from the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.operators.skew import estimate_frequent_values
from paystrata.plans.staging import stage, transaction_day
from paystrata.sources.exports import read_landed

# 2**14 HyperLogLog registers give a standard error of 0.8%, and near-exact counts at low cardinality.
_HLL_LG_CONFIG_K = 14
# Bounds a quantile's rank error to 1/2000 of the group size.
_PERCENTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Midpoint of two bounds: keys with at least 1% of rows must be reported, and keys below 0.5% must not be.
HOT_KEY_MIN_SUPPORT = 0.0075


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day active wallets per currency.

    One HLL sketch is built per day and currency. The 7-day counts merge those sketches without rescanning payments.
    """
    columns = ["wallet_id", "transaction_timestamp", "currency"]
    payments = stage(
        read_landed(spark, data_dir, TRANSACTIONS), TRANSACTIONS, columns
    ).dropna(subset=columns[:2])
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("wallet_id"), _HLL_LG_CONFIG_K)
    daily_sketches = payments.groupBy(transaction_day().alias("day"), "currency").agg(
        F.count("*").alias("payments"), sketch.alias("wallets")
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("age") == 0
    rolling_counts = exploded.groupBy(
        F.date_add("day", "age").alias("transaction_date"), "currency"
    ).agg(
        F.max(F.when(is_same_day, F.col("payments"))).alias("transaction_count"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("wallets"))).alias(
            "active_wallets"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("wallets")).alias("active_wallets_7d"),
    )
    return rolling_counts.filter("transaction_count is not null")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amount per currency and type, without sorting any group."""
    columns = ["currency", "transaction_type", "amount"]
    payments = stage(
        read_landed(spark, data_dir, TRANSACTIONS), TRANSACTIONS, columns
    ).filter("amount is not null")
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return payments.groupBy("currency", "transaction_type").agg(
        F.count("*").alias("amount_count"),
        F.min("amount").alias("min_amount"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        F.max("amount").alias("max_amount"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets and merchants with about 1% or more of the landed rows, in one scan with no shuffle by key."""
    columns = ["wallet_id", "merchant_id"]
    estimates = estimate_frequent_values(
        read_landed(spark, data_dir, TRANSACTIONS).select(*columns)
    )
    key_counts = estimates.unpivot(
        "total_rows", columns, "column_name", "frequent"
    ).select("*", F.inline("frequent"))
    hot_keys = key_counts.filter(
        F.col("item").isNotNull()
        & (F.col("count") >= HOT_KEY_MIN_SUPPORT * F.col("total_rows"))
    )
    return hot_keys.selectExpr(
        "column_name", "item as hot_key", "count as estimated_rows", "total_rows"
    )
