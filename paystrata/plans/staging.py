"""Staging layer: cast landed rows to their target types and deduplicate to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import (
    API,
    CUSTOMERS,
    DEVICES,
    MERCHANTS,
    PAYMENT_METHODS,
    POSTGRES,
    TRANSACTIONS,
    WALLETS,
    Entity,
)
from paystrata.functions.conversions import cast_columns, normalise_text
from paystrata.operators.latest import (
    latest_per_key_sparse_duplicates,
    latest_per_key,
    get_ordering_columns,
)
from paystrata.operators.merge import TableChanges, upsert, upsert_latest
from paystrata.operators.schema import align_to_schema
from paystrata.operators.sieve import possibly_among
from paystrata.sources.exports import filter_by_load_time, read_landed
from paystrata.storage.warehouse import Warehouse


def cast_landed_rows(landed_df: DataFrame, entity: Entity) -> DataFrame:
    """Drop rows with a null key, then cast and normalise the rest. Extra or missing source columns are tolerated."""
    df = align_to_schema(landed_df, entity.landed_fields).filter(
        f"{entity.key} is not null"
    )
    df = cast_columns(df, entity.staged_fields)
    return df.withColumns({name: normalise_text(F.col(name)) for name in entity.folded})


def stage(
    landed_df: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest typed record per key. Pass only the required ``columns`` to reduce shuffle size."""
    return latest_per_key(
        cast_landed_rows(landed_df, entity), [entity.key], entity.recency, columns
    )


def latest_record_agg(
    entity: Entity, through: str, among: Column | None = None
) -> Column:
    """Build an aggregate that returns a key's latest typed record, as a struct of the columns up to ``through``.

    This lets jobs compute other per-key aggregates in the same shuffle. ``among`` filters the candidate rows.
    """
    ordering_cols = get_ordering_columns(
        entity.staged_fields, [entity.key], entity.recency
    )
    record = F.struct(*ordering_cols[: ordering_cols.index(through) + 1])
    return F.max(record if among is None else F.when(among, record))


def transaction_day() -> Column:
    return F.col("transaction_timestamp").cast("date")


def add_transaction_date(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.withColumn("transaction_date", transaction_day())


def stage_payments(landed_df: DataFrame) -> DataFrame:
    """Stage transactions without ingestion metadata columns, for use by the fact table and reports."""
    return stage(landed_df, TRANSACTIONS, list(TRANSACTIONS.fields))


def stage_for_dimension_lookup(
    landed_df: DataFrame, columns: Sequence[str] = tuple(TRANSACTIONS.fields)
) -> DataFrame:
    """Stage stored transactions, shuffling only those with duplicate keys."""
    return latest_per_key_sparse_duplicates(
        cast_landed_rows(landed_df, TRANSACTIONS),
        [TRANSACTIONS.key],
        TRANSACTIONS.recency,
        columns,
    )


def stage_payments_where(landed_df: DataFrame, predicate: Column) -> DataFrame:
    """Return staged transactions that match a timestamp predicate, without staging the full history.

    The predicate cannot be pushed below deduplication, since a later record for the same key may no longer match.
    However, only keys with a matching record can appear in the result, and a record is only superseded by one
    ingested at the same time or later. It is therefore enough to stage those keys from the first load with a match.
    """
    matching_df = cast_landed_rows(landed_df, TRANSACTIONS).filter(predicate)
    (first_load,) = matching_df.agg(F.min("ingested_at")).collect()[0]
    candidates_df = (
        filter_by_load_time(landed_df, since=first_load)
        if first_load
        else landed_df.filter(F.lit(False))
    )
    return stage_payments(
        possibly_among(candidates_df, matching_df, ["transaction_id"])
    ).filter(predicate)


def stage_for_storage(landed_df: DataFrame, entity: Entity) -> DataFrame:
    staged_df = stage(landed_df, entity)
    return add_transaction_date(staged_df) if entity is TRANSACTIONS else staged_df


def refresh_staging(
    warehouse: Warehouse, entity: Entity, full_refresh: bool = False
) -> None:
    """Refresh a stored staging table from its landing table.

    By default, only rows landed since the last refresh are staged and upserted. If a previously staged batch
    has been rolled back, its keys are restaged to restore the records it superseded.
    """
    landing = warehouse.landing(entity)
    staging = warehouse.staging(entity)
    changes = TableChanges.of(landing, staging)
    metadata = {"source_version": changes.latest.number}
    if full_refresh or not changes.seen.folders:
        staging.overwrite(
            stage_for_storage(landing.read(changes.latest.folders), entity), **metadata
        )
    elif changes.dropped:
        affected_keys_df = (
            landing.read(changes.added | changes.dropped).select(entity.key).dropna()
        )
        landed_df = possibly_among(
            landing.read(changes.latest.folders), affected_keys_df, [entity.key]
        )
        deleted_keys_df = affected_keys_df.distinct().join(
            landed_df, entity.key, "left_anti"
        )
        upsert(
            staging,
            stage_for_storage(landed_df, entity),
            [entity.key],
            deleted_keys_df,
            **metadata,
        )
    elif changes.added:
        updates_df = stage_for_storage(landing.read(changes.added), entity)
        upsert_latest(staging, updates_df, [entity.key], entity.recency, **metadata)


def publish_view(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Stage an exported landing table and register it as a temp view under the entity's staging name."""
    staged_df = stage(read_landed(spark, data_dir, entity), entity)
    staged_df.createOrReplaceTempView(entity.staging)
    return staged_df


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction, with decimal amounts and a boolean fraud flag."""
    return publish_view(spark, data_dir, TRANSACTIONS)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest record with parsed dates and a normalised email, ignoring stale late arrivals."""
    return publish_view(spark, data_dir, CUSTOMERS)


def stage_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each wallet, with parsed timestamps and a decimal balance."""
    return publish_view(spark, data_dir, WALLETS)


def stage_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each merchant, even if it is missing from later snapshots."""
    return publish_view(spark, data_dir, MERCHANTS)


def stage_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each device, with its ingestion metadata."""
    return publish_view(spark, data_dir, DEVICES)


def stage_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each payment method, with its ingestion metadata."""
    return publish_view(spark, data_dir, PAYMENT_METHODS)


def fill_gaps_from_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction from the primary source, or from the fallback if missing, and flag mismatches.

    A single aggregation selects the latest record from each source, avoiding a join.
    """
    source = F.col("source_system")
    typed_df = cast_landed_rows(
        read_landed(spark, data_dir, TRANSACTIONS), TRANSACTIONS
    ).filter(source.isin(POSTGRES, API))
    latest_df = typed_df.groupBy("transaction_id").agg(
        latest_record_agg(TRANSACTIONS, "status", among=source == POSTGRES).alias(
            "primary"
        ),
        latest_record_agg(TRANSACTIONS, "status", among=source == API).alias(
            "fallback"
        ),
    )
    primary = F.col("primary")
    fallback = F.col("fallback")
    compare_cols = ("transaction_timestamp", "amount", "status")
    primary_values, fallback_values = (
        F.struct(*(record[name].alias(name) for name in compare_cols))
        for record in (primary, fallback)
    )
    in_both = primary.isNotNull() & fallback.isNotNull()
    return latest_df.select(
        "transaction_id",
        *(
            F.coalesce(primary, fallback)[name].alias(name)
            for name in ("wallet_id", *compare_cols)
        ),
        F.when(primary.isNotNull(), POSTGRES).otherwise(API).alias("source_system"),
        in_both.alias("in_both"),
        (in_both & ~primary_values.eqNullSafe(fallback_values)).alias("differs"),
    )
