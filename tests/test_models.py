"""Tests for model job guarantees beyond row contents: views, schemas and idempotent updates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from paystrata.entities import DEVICES, TRANSACTIONS
from paystrata.errors import SchemaError
from paystrata.functions.times import Period
from paystrata.plans.dimensions import DIM_DEVICE, dim_device
from paystrata.plans.staging import stage_payments_where, stage_wallets
from paystrata.storage.table import Table
from tests.support import make_landed_row, create_landed_df, march_timestamp, values

PAYMENT_ROWS = [
    make_landed_row(
        TRANSACTIONS,
        key,
        ingestion_day,
        transaction_timestamp=march_timestamp(event_day),
    )
    for key, ingestion_day, event_day in [
        ("settled", 2, 1),
        ("moved in", 3, 2),
        ("moved out", 9, 8),
        ("newest", 11, 10),
        ("moved in", 12, 9),
        ("moved out", 12, 3),
        ("on the cutoff", 12, 7),
        ("too late", 12, 6.5),
    ]
]


def test_dimension_with_wrong_column_type_is_not_written(spark, warehouse):
    with pytest.raises(SchemaError, match="device_type is int"):
        DIM_DEVICE.publish(
            warehouse,
            create_landed_df(spark, DEVICES, []).withColumn("device_type", F.lit(1)),
        )
    assert not warehouse.root.exists()


def test_staging_deduplicates_before_applying_time_filter(spark):
    is_recent = Period(march_timestamp(7)).holds(F.col("transaction_timestamp"))
    recent_df = stage_payments_where(
        create_landed_df(spark, TRANSACTIONS, PAYMENT_ROWS), is_recent
    )
    assert values(recent_df, "transaction_id") == [
        "moved in",
        "newest",
        "on the cutoff",
    ]
