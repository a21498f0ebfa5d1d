"""Jobs that ingest the fallback API's stored pages and validate their completeness."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import API, TRANSACTIONS, string_fields
from paystrata.functions.times import Period, time_literal, utc_now
from paystrata.ingestion.feeds import api_feed
from paystrata.ingestion.loader import Loader
from paystrata.ingestion.marks import mark_key
from paystrata.operators.reconcile import reconcile
from paystrata.sources.api_pages import (
    extract_field_names,
    read_pages,
    summarise_pages,
    resolve_pagination,
    select_completed_request_pages,
)
from paystrata.sources.exports import read_export, read_landed
from paystrata.storage.scratch import Scratch, materialize
from paystrata.storage.warehouse import QUARANTINE_FIELDS, Warehouse

# Maps each run's batch id to its cutoff: the run only sees pages fetched before that time.
FETCH_RUNS = {"b1": datetime(2024, 3, 1), "b2": datetime(2024, 3, 11), "b3": None}


def _read_landed_transactions(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.landing(TRANSACTIONS)
        .read()
        .select(*TRANSACTIONS.fields, "source_system", "batch_id")
    )


def _create_loader_at_watermark(spark: SparkSession, watermark: datetime) -> Loader:
    loader = Loader(Warehouse.fresh(spark))
    loader.marks.set(mark_key(API, TRANSACTIONS), watermark.isoformat())
    return loader


def ingest_api_incremental(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = datetime(2024, 2, 24, 12),
    run_id: str = "pages",
) -> DataFrame:
    """Ingest records newer than ``watermark`` from all complete requests, keeping each page's batch id."""
    loader = _create_loader_at_watermark(spark, watermark)
    loader.load(
        api_feed(loader.warehouse, read_pages(spark, data_dir), keep_page_batch=True),
        run_id,
    )
    return _read_landed_transactions(loader.warehouse)


def ingest_api_backfill(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date] | tuple[date, date] = (date(2024, 3, 9), date(2024, 3, 10)),
    watermark: datetime = datetime(2024, 3, 20),
    run_id: str = "fill",
) -> DataFrame:
    """Backfill whole days before the stored ``watermark``. ``date_range`` is the first and, optionally, last day."""
    loader = _create_loader_at_watermark(spark, watermark)
    loader.backfill(
        api_feed(loader.warehouse, read_pages(spark, data_dir)),
        run_id,
        Period.days(*date_range),
    )
    return _read_landed_transactions(loader.warehouse)


def ingest_api_new_fields(
    spark: SparkSession, data_dir: str, runs: Mapping[str, datetime | None] = FETCH_RUNS
) -> DataFrame:
    """Run successive loads and return the landed rows with the new ``channel`` field and each run's request size.

    Each run requests records from its watermark's date onward, counted in ``requested_count``, and lands only
    those newer than the watermark.
    """
    warehouse = Warehouse.fresh(spark)
    requested_counts = {}

    def load_batch(batch_id: str, cutoff: datetime | None) -> None:
        feed = api_feed(
            warehouse,
            read_pages(spark, data_dir).filter(
                Period(end=cutoff).holds(F.col("fetched_at"))
            ),
        )

        def extract_and_count(period: Period, scratch: Scratch) -> DataFrame:
            records = feed.extract(period, scratch)
            requested_counts[batch_id] = records.count()
            return records

        Loader(warehouse).load(replace(feed, extract=extract_and_count), batch_id)

    for run in runs.items():
        load_batch(*run)
    count_by_batch = F.map_from_arrays(
        F.lit(list(requested_counts)),
        F.lit(list(requested_counts.values())).cast("array<bigint>"),
    )
    output_fields = TRANSACTIONS.fields | string_fields(
        "channel", "source_system", "batch_id"
    )
    return (
        warehouse.landing(TRANSACTIONS)
        .read(fields=output_fields)
        .withColumn("requested_count", count_by_batch[F.col("batch_id")])
    )


def api_request_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated request completed and, if not, at which page it stopped and why."""
    return resolve_pagination(materialize(summarise_pages(read_pages(spark, data_dir))))


def api_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per request: required fields missing from all of its records, and any extra fields."""
    fields = extract_field_names(read_pages(spark, data_dir))
    requests = fields.groupBy("request_id").agg(F.collect_set("field").alias("present"))
    required = F.lit(TRANSACTIONS.required)
    missing = F.array_except(required, "present")
    return requests.select(
        "request_id",
        F.array_join(missing, ", ").alias("missing_columns"),
        F.array_join(F.sort_array(F.array_except("present", required)), ", ").alias(
            "extra_columns"
        ),
        (F.size(missing) == 0).alias("is_valid"),
    )


def reconcile_api_loads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check, per run, that every record returned by the API was either landed or quarantined.

    Counts are computed from the pages and tables themselves rather than taken from the loader's report. They are
    also appended to the reconciliation log.
    """
    pages = materialize(summarise_pages(read_pages(spark, data_dir)))
    extracted_pages = select_completed_request_pages(
        pages, resolve_pagination(pages)
    ).filter("record_count > 0")
    is_from_api = F.col("source_system") == API
    quarantined = read_export(spark, data_dir, "quarantine_records", QUARANTINE_FIELDS)
    reconciliation = materialize(
        reconcile(
            extracted_pages.selectExpr(
                "batch_id as run_id", "record_count as extracted_count"
            ),
            read_landed(spark, data_dir, TRANSACTIONS)
            .filter(is_from_api)
            .selectExpr("batch_id as run_id"),
            quarantined.filter(
                is_from_api & (F.col("table_name") == TRANSACTIONS.name)
            ),
            by=["run_id"],
        )
    )
    audit_columns = {
        "table_name": F.lit(TRANSACTIONS.name),
        "source_system": F.lit(API),
        "checked_at": time_literal(utc_now()),
    }
    (warehouse or Warehouse.fresh(spark)).reconciliation_log.extend(
        reconciliation.withColumns(audit_columns)
    )
    return reconciliation
