"""Data quality reports for the star schema: SCD2 integrity, join fan-out, row parity and unresolved keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import CUSTOMERS, MERCHANTS, TRANSACTIONS, WALLETS
from paystrata.operators.skew import compute_time_slices, compute_version_slices
from paystrata.operators.temporal import (
    point_in_time_join,
    find_overlapping_pairs,
    build_validity_windows,
    fill_window_gaps,
)
from paystrata.plans.fact import DimensionResolver, build_merchant_windows
from paystrata.plans.increments import replay_lookback
from paystrata.plans.staging import stage
from paystrata.sources.exports import read_landed, read_landing


def find_overlapping_versions(
    history_df: DataFrame, key: str, tiebreaker_col: str
) -> DataFrame:
    """Return pairs of versions of a key with overlapping validity. ``tiebreaker_col`` orders equal start times."""
    return find_overlapping_pairs(
        history_df,
        key,
        tiebreaker_col,
        compute_version_slices(history_df, key, "valid_from"),
    )


def find_multiple_current_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Return keys with multiple versions at their latest ``valid_from``, which would fan out a join to current rows."""
    start_counts_df = versions_df.groupBy(key, "valid_from").count()
    counts_df = start_counts_df.groupBy(key).agg(
        F.max_by("count", "valid_from").alias("current_version_count"),
        F.sum("count").alias("version_count"),
        F.max("valid_from").alias("valid_from"),
    )
    return counts_df.filter("current_version_count > 1")


def find_fanout_transactions(
    landed_df: DataFrame, history_df: DataFrame, key: str
) -> DataFrame:
    """Return staged transactions that match multiple dimension versions and would produce duplicate fact rows."""
    time_col = "transaction_timestamp"
    slices = compute_time_slices(landed_df, key, time_col) | compute_version_slices(
        history_df, key, "valid_from"
    )
    staged_df = stage(landed_df, TRANSACTIONS, ["transaction_id", key, time_col])
    joined_df = point_in_time_join(
        staged_df,
        build_validity_windows(history_df, key, "valid_from"),
        key,
        time_col,
        slices,
        "inner",
    )
    counts_df = joined_df.groupBy("transaction_id", key).agg(
        F.count("*").alias("row_count"),
        F.min("valid_from").alias("earliest_from"),
        F.max("valid_from").alias("latest_from"),
    )
    return counts_df.filter("row_count > 1")


def check_fact_row_parity(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Reconcile staging with the fact table after an initial load at ``first_run`` and one incremental merge.

    Late-arriving transactions and updates outside the lookback window are reported as missing or stale.
    """
    replayed_df = replay_lookback(
        read_landed(spark, data_dir, TRANSACTIONS), [first_run]
    )
    stored, staged = (
        F.col(name).dropFields("ingested_at") for name in ("stored", "staged")
    )
    return replayed_df.agg(
        F.count(stored).alias("fact_row_count"),
        F.count("*").alias("staging_row_count"),
        (F.count(stored) == F.count("*")).alias("matched"),
        F.count_if(stored.isNull()).alias("missing_count"),
        F.count_if(stored != staged).alias("stale_count"),
    )


def _describe_unresolved_key(
    dimension: str, lookup_key: str, gap_reason_col: str, blocked: str = "false"
) -> Column:
    """Build a struct with the failure reason and lookup key for a transaction with no match in ``dimension``."""
    missing_input_reason = (
        F.when(F.col("transaction_timestamp").isNull(), "no_timestamp")
        .when(F.expr(blocked), "no_wallet")
        .when(F.col(lookup_key).isNull(), "no_id")
    )
    failure = F.struct(
        F.lit(dimension).alias("dimension"),
        F.coalesce(missing_input_reason, gap_reason_col, F.lit("unknown_id")).alias(
            "reason"
        ),
        F.when(missing_input_reason.isNull(), F.col(lookup_key)).alias("natural_id"),
    )
    return F.when(F.col(f"{dimension}_from").isNull(), failure)


def unresolved_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed wallet, customer and merchant lookups by reason, such as a null timestamp or a history gap.

    Gaps are represented as extra validity windows, so the joins that build the fact table also supply the reason.
    """
    landing = read_landing(
        spark, data_dir, (TRANSACTIONS, WALLETS, CUSTOMERS, MERCHANTS)
    )
    resolver = DimensionResolver.from_landing(landing)
    wallets_df = fill_window_gaps(resolver.ownership(), "wallet_id", "wallet_absence")
    merchants_df = fill_window_gaps(
        build_merchant_windows(resolver.members[MERCHANTS]),
        "merchant_id",
        "merchant_absence",
    )
    staged_df = stage(
        landing[TRANSACTIONS],
        TRANSACTIONS,
        ["wallet_id", "merchant_id", "transaction_timestamp"],
    )
    joined_df = resolver.join(
        resolver.join(staged_df, merchants_df, "merchant_id"), wallets_df, "wallet_id"
    )
    lookup_failures = F.array(
        _describe_unresolved_key("wallet", "wallet_id", "wallet_absence"),
        _describe_unresolved_key(
            "customer", "owner_id", "parent_absence", blocked="wallet_from is null"
        ),
        _describe_unresolved_key("merchant", "merchant_id", "merchant_absence"),
    )
    return (
        joined_df.select(F.inline(lookup_failures))
        .filter("dimension is not null")
        .groupBy("dimension", "reason")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("natural_id").alias("id_count"),
        )
    )
