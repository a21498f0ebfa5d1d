"""Append-only streaming jobs: land raw transactions, unpack API pages and deduplicate deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.functions.times import time_literal, utc_now
from paystrata.ingestion.landing import write_to_landing
from paystrata.operators.merge import get_partition_date, get_folders_for_dates
from paystrata.operators.quarantine import from_quarantine_records
from paystrata.operators.schema import union_all
from paystrata.operators.sieve import possibly_among
from paystrata.plans.staging import transaction_day, add_transaction_date
from paystrata.session import run_in_parallel
from paystrata.sources.api_pages import (
    PAGE_FIELDS,
    RESPONSE_KEY,
    inspect_pages,
    unpack_records,
)
from paystrata.storage.scratch import Scratch
from paystrata.storage.table import Table
from paystrata.storage.warehouse import BY_DAY, Warehouse
from paystrata.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(days=3)

_RESPONSE_FIELDS = {name: PAGE_FIELDS[name] for name in RESPONSE_KEY}
_PAYMENT_KEY = ["transaction_id", "transaction_timestamp"]
_FIRST_DELIVERY_COLUMNS = [
    "ingested_at",
    "wallet_id",
    "amount",
    "status",
    "source_system",
]


def _land_batch(warehouse: Warehouse, batch: DataFrame, tag: str) -> None:
    written_count, quarantined_count = write_to_landing(
        warehouse, TRANSACTIONS, batch, tag
    )
    extracted_count = batch.count()
    gap = extracted_count - written_count - quarantined_count
    warehouse.reconciliation_log.add(
        {
            "run_id": tag,
            "table_name": TRANSACTIONS.name,
            "source_system": "stream",
            "checked_at": utc_now(),
            "extracted_count": extracted_count,
            "written_count": written_count,
            "quarantined_count": quarantined_count,
            "unexplained_gap": gap,
            "matched": gap == 0,
        },
        once=tag,
    )


def _read_all_deliveries(warehouse: Warehouse) -> DataFrame:
    quarantined_df = warehouse.quarantine.read().filter(
        F.col("table_name") == TRANSACTIONS.name
    )
    dfs_by_destination = {
        "landing": warehouse.landing(TRANSACTIONS).read(),
        "quarantine": from_quarantine_records(quarantined_df, TRANSACTIONS.fields),
    }
    deliveries_df = union_all(
        df.withColumn("destination", F.lit(name))
        for name, df in dfs_by_destination.items()
    )
    return deliveries_df.select(*TRANSACTIONS.landed_fields, "destination", "reason")


# Writes each row unchanged and exactly once to the landing table, or to quarantine if it has no ID.
LAND_TRANSACTIONS = StreamJob(
    "land_transactions", TRANSACTIONS.landed_fields, _land_batch, _read_all_deliveries
)


def _responses_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "landing",
        "api_responses",
        fields=_RESPONSE_FIELDS | {"fault": "string", "body": "string"},
    )


def _records_table(warehouse: Warehouse) -> Table:
    fields = _RESPONSE_FIELDS | {"record_number": "int"} | TRANSACTIONS.fields
    return warehouse.table("landing", "api_records", fields=fields)


def read_malformed_responses(warehouse: Warehouse) -> DataFrame:
    """Return the malformed API responses with their ``fault`` and full body."""
    return _responses_table(warehouse).read().filter("fault is not null")


def _unpack_batch(warehouse: Warehouse, batch: DataFrame, tag: str) -> None:
    """Deduplicate the batch's API responses, then append the new responses and their records.

    Duplicates share the same ``fetched_at``, so the lookup is limited to the batch's time range.
    """
    responses_table = _responses_table(warehouse)
    time_range = batch.agg(F.min("fetched_at"), F.max("fetched_at")).collect()[0]
    previous_df = responses_table.read(
        responses_table.folders(lambda folder: folder.tag != tag)
    )
    existing_df = previous_df.filter(
        F.col("fetched_at").between(*map(time_literal, time_range))
    )
    with Scratch(warehouse.spark) as scratch:
        new_df = scratch.store(
            batch.dropDuplicates(RESPONSE_KEY).join(
                existing_df, RESPONSE_KEY, "left_anti"
            )
        )
        malformed_body = F.when(F.col("fault").isNotNull(), F.col("body")).alias("body")
        writes = {
            _records_table(warehouse): unpack_records(new_df, *RESPONSE_KEY),
            responses_table: inspect_pages(new_df).select(
                *RESPONSE_KEY, "fault", malformed_body
            ),
        }
        run_in_parallel(
            warehouse.spark, lambda table: table.append(writes[table], tag), writes
        )


# Unpacks each response into records once, on arrival. A malformed page does not block other pages.
UNPACK_PAGES = StreamJob(
    "unpack_pages",
    PAGE_FIELDS,
    _unpack_batch,
    lambda warehouse: _records_table(warehouse).read(),
)


def _delivery_table(
    warehouse: Warehouse,
    layer: str,
    name: str,
    columns: list[str],
    by: Sequence[str] = (),
) -> Table:
    return warehouse.table(
        layer,
        name,
        by,
        {column: TRANSACTIONS.landed_fields[column] for column in columns},
    )


def _first_deliveries_table(warehouse: Warehouse) -> Table:
    return _delivery_table(
        warehouse, "staging", "first_deliveries", _PAYMENT_KEY + _FIRST_DELIVERY_COLUMNS
    )


def remembered_payments(warehouse: Warehouse) -> Table:
    """Return the deduplication state table: keys of emitted payments whose date is within the allowed lateness."""
    return _delivery_table(
        warehouse, "state", "remembered_payments", _PAYMENT_KEY, BY_DAY
    )


def deliveries_set_aside(warehouse: Warehouse) -> Table:
    """Return the table of rows rejected for a null ID, a null timestamp or exceeding the allowed lateness."""
    return _delivery_table(
        warehouse,
        "observability",
        "deliveries_set_aside",
        list(TRANSACTIONS.landed_fields),
    )


def _append_first_deliveries(warehouse: Warehouse, batch: DataFrame, tag: str) -> None:
    """Append the earliest delivery of each new payment. Batches must arrive in ingestion order.

    Spark's built-in watermark is unsuitable here. It tracks the maximum event time, so a single clock running ahead
    would cause on-time payments to be dropped. Spark's deduplication also keeps an arbitrary row from a micro-batch
    rather than the earliest. State is instead evicted by ingestion time, in whole date partitions, and is never
    rewritten.

    The lookup reads only the state partitions for dates in the batch. Its key filter is built only from payments
    whose date has state, because every lookup task holds a copy of the filter. The state table is written last and
    marks the batch as committed.
    """
    state_table = remembered_payments(warehouse)
    output_table = _first_deliveries_table(warehouse)
    if state_table.version().notes.get("batch") == tag:
        return
    event_time = F.col("transaction_timestamp")
    is_on_time = event_time.isNotNull() & (
        event_time >= F.col("ingested_at") - F.lit(ALLOWED_LATENESS)
    )
    is_valid = F.col("transaction_id").isNotNull() & is_on_time
    earliest_df = (
        batch.filter(is_valid)
        .groupBy(*_PAYMENT_KEY)
        .agg(F.min(F.struct(*_FIRST_DELIVERY_COLUMNS)).alias("first"))
    )
    max_ingested_at, batch_dates = batch.agg(
        F.max("ingested_at"), F.collect_set(F.when(is_valid, transaction_day()))
    ).collect()[0]
    state_folders = get_folders_for_dates(state_table, batch_dates)
    candidates_df = batch.filter(
        is_valid
        & transaction_day().isin(
            {get_partition_date(folder) for folder in state_folders}
        )
    )
    existing_keys_df = possibly_among(
        state_table.read(state_folders), candidates_df, _PAYMENT_KEY
    )
    writes = {
        output_table: earliest_df.select(*_PAYMENT_KEY, "first.*").join(
            existing_keys_df, _PAYMENT_KEY, "left_anti"
        ),
        deliveries_set_aside(warehouse): batch.filter(~is_valid),
    }
    run_in_parallel(
        warehouse.spark, lambda table: table.append(writes[table], tag), writes
    )

    cutoff_date = (
        (max_ingested_at - ALLOWED_LATENESS).date() if max_ingested_at else date.min
    )
    new_keys_df = add_transaction_date(
        output_table.read(output_table.tagged(tag)).select(*_PAYMENT_KEY)
    ).filter(F.col("transaction_date") >= cutoff_date)
    state_table.publish(
        state_table.draft(new_keys_df),
        state_table.folders(lambda folder: get_partition_date(folder) < cutoff_date),
        batch=tag,
    )


# Emits each payment once, on its first delivery. State is bounded by the allowed lateness.
FIRST_DELIVERIES = StreamJob(
    "first_deliveries",
    TRANSACTIONS.landed_fields,
    _append_first_deliveries,
    lambda warehouse: _first_deliveries_table(warehouse).read(),
)

JOBS = (LAND_TRANSACTIONS, UNPACK_PAGES, FIRST_DELIVERIES)
