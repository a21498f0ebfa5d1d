"""Tests that large micro-batches increase task count, not task size, even in a session configured for a single task."""

from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paystrata import session
from paystrata.entities import TRANSACTIONS
from paystrata.operators import merge
from paystrata.streaming import appends
from tests.support import (
    to_multiset,
    make_landed_row,
    create_landed_df,
    march_timestamp,
    values,
)

FILES, ROWS_PER_FILE = 8, 2_000
PAYMENT_COUNT = FILES * ROWS_PER_FILE
SINGLE_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def inbox(spark, tmp_path, settings, monkeypatch):
    rows = [
        make_landed_row(
            TRANSACTIONS, str(n), transaction_timestamp=march_timestamp(1), amount=n / 4
        )
        for n in range(PAYMENT_COUNT)
    ]
    create_landed_df(spark, TRANSACTIONS, rows).repartition(FILES).write.parquet(
        str(tmp_path / "inbox")
    )
    monkeypatch.setattr(session, "SCAN_BYTES", (session.SCAN_BYTES[0], 32 << 10))
    for name, value in SINGLE_TASK_CONF.items():
        settings(name, value)
    return str(tmp_path / "inbox")


def get_max_rows_per_task(table):
    """Return the highest row count of any file, a proxy for task size since each task writes its own files."""
    return max(pq.read_metadata(path).num_rows for path in table.read().inputFiles())


def test_deduplication_is_split_across_tasks(warehouse, inbox):
    appends.FIRST_DELIVERIES.start(warehouse, inbox, drain=True).awaitTermination()
    assert (
        get_max_rows_per_task(warehouse.table("staging", "first_deliveries"))
        <= 2 * ROWS_PER_FILE
    )
    assert appends.FIRST_DELIVERIES.result(warehouse).count() == PAYMENT_COUNT


def test_landing_limits_task_size_and_refreshes_catalog_entry(spark, warehouse, inbox):
    warehouse.publish_names({"landing": "streamed"}, [warehouse.landing(TRANSACTIONS)])
    assert spark.table("streamed.raw_transactions").count() == 0
    appends.LAND_TRANSACTIONS.start(warehouse, inbox, drain=True).awaitTermination()
    assert get_max_rows_per_task(warehouse.landing(TRANSACTIONS)) <= 2 * ROWS_PER_FILE
    assert spark.table("streamed.raw_transactions").count() == PAYMENT_COUNT


def test_deduplication_bloom_filter_includes_only_payments_for_dates_in_state(
    spark, warehouse
):
    def create_batch(ingestion_day, event_day_by_key):
        rows = [
            make_landed_row(
                TRANSACTIONS,
                key,
                ingestion_day,
                transaction_timestamp=march_timestamp(day),
            )
            for key, day in event_day_by_key.items()
        ]
        return create_landed_df(spark, TRANSACTIONS, rows)

    new_payments = {str(n): 3 for n in range(100)}
    with patch.object(
        appends, "possibly_among", wraps=appends.possibly_among
    ) as filter_spy:
        appends.FIRST_DELIVERIES.handle(
            warehouse, create_batch(2, {"repeated": 1}), "first/0"
        )
        appends.FIRST_DELIVERIES.handle(
            warehouse,
            create_batch(3, {"repeated": 1, "late": 1, **new_payments}),
            "first/1",
        )
    assert [
        values(call.args[1], "transaction_id") for call in filter_spy.call_args_list
    ] == [[], ["late", "repeated"]]
    assert values(
        appends.FIRST_DELIVERIES.result(warehouse), "transaction_id"
    ) == sorted([*new_payments, "late", "repeated"])


def test_landing_splits_large_row_group_across_tasks(
    spark, warehouse, tmp_path, settings
):
    row_count = 1_200_000
    inbox = str(tmp_path / "inbox")
    payment_df = create_landed_df(
        spark, TRANSACTIONS, [make_landed_row(TRANSACTIONS, "a", amount=1.5)]
    )
    spark.range(row_count, numPartitions=1).crossJoin(
        payment_df.hint("broadcast")
    ).drop("id").write.parquet(inbox)
    for name, value in SINGLE_TASK_CONF.items():
        settings(name, value)
    appends.LAND_TRANSACTIONS.start(warehouse, inbox, drain=True).awaitTermination()
    landing = warehouse.landing(TRANSACTIONS)
    assert get_max_rows_per_task(landing) <= 1_000_000
    assert to_multiset(landing.read().groupBy(*payment_df.columns).count()) == {
        (*payment_df.first(), row_count): 1
    }
    assert values(
        warehouse.reconciliation_log.read().filter("matched"), "extracted_count"
    ) == [row_count]


@pytest.mark.parametrize("deferred_batches", [2, 64])
def test_deferred_upserts_read_parallelism_scales_with_row_count(
    spark, warehouse, settings, monkeypatch, deferred_batches
):
    monkeypatch.setattr(merge, "TASK_ROWS", 1_000, raising=False)
    for name, value in {
        **SINGLE_TASK_CONF,
        merge.MAX_DEFERRED_BATCHES[0]: deferred_batches,
    }.items():
        settings(name, value)
    ids_df = spark.range(2_000 * spark.sparkContext.defaultParallelism)
    tables = (warehouse.table("state", name) for name in ("settled", "pending"))
    upserts = merge.DeferredUpserts(*tables, ["id"], ["amount"])
    for amount in range(3):
        upserts.add(ids_df.withColumn("amount", F.lit(amount)), str(amount))
    latest_df = upserts.read()
    assert (
        max(values(latest_df.groupBy(F.spark_partition_id()).count(), "count")) <= 1_000
    )
    assert to_multiset(latest_df) == to_multiset(ids_df.withColumn("amount", F.lit(2)))
