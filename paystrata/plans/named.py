"""Expose the warehouse to analysts as catalog tables that stay in sync with every write."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paystrata.operators.schema import quoted
from paystrata.plans.daily_run import exported_between, published_tables, run_daily
from paystrata.storage.catalog import LAYER_SCHEMAS
from paystrata.storage.warehouse import Warehouse

_PAYMENTS_ACROSS_LAYERS = """
    SELECT transaction_id, fact.transaction_date, fact.status, fact.amount,
           wallet_status, risk_level, merchant_category, device_type, payment_method,
           staged.status AS staged_status, coalesce(deliveries, 0) AS landed_count
    FROM {gold}.fact_transactions fact
    LEFT JOIN {gold}.dim_wallet USING (wallet_sk)
    LEFT JOIN {gold}.dim_customers USING (customer_sk)
    LEFT JOIN {gold}.dim_merchant USING (merchant_sk)
    LEFT JOIN {gold}.dim_device USING (device_sk)
    LEFT JOIN {gold}.dim_payment_method USING (payment_method_sk)
    LEFT JOIN {staging}.stage_transactions staged USING (transaction_id)
    LEFT JOIN (SELECT transaction_id, count(*) AS deliveries FROM {landing}.raw_transactions GROUP BY transaction_id)
        USING (transaction_id)"""


def publish_warehouse(
    warehouse: Warehouse, schemas: Mapping[str, str] | None = None
) -> None:
    """Register all layers in the session catalog. Name overrides in ``schemas`` are retained for later calls."""
    schema_names = {**LAYER_SCHEMAS, **warehouse.schemas, **(schemas or {})}
    warehouse.publish_names(
        schema_names, [*published_tables(warehouse), warehouse.quarantine]
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 3, 15),
    schemas: Mapping[str, str] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish a warehouse as of ``first_run``, load the remaining data, and query payments across catalog layers."""
    warehouse = warehouse or Warehouse.fresh(spark)
    run_daily(warehouse, "run_1", exported_between(spark, data_dir, before=first_run))
    publish_warehouse(warehouse, schemas)
    run_daily(warehouse, "run_2", exported_between(spark, data_dir, since=first_run))
    return spark.sql(
        _PAYMENTS_ACROSS_LAYERS.format(
            **{layer: quoted(name) for layer, name in warehouse.schemas.items()}
        )
    )
