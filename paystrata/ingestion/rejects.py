"""Jobs that quarantine rejected rows and later identify which of them are still missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS, string_fields
from paystrata.functions.conversions import cast_columns, parse_json_object
from paystrata.operators.quarantine import split_on_null_keys, to_quarantine_records
from paystrata.operators.schema import to_ddl, require_columns
from paystrata.operators.skew import salted_lookup_join
from paystrata.plans.staging import stage
from paystrata.session import run_in_parallel
from paystrata.sources.exports import read_export, read_landed
from paystrata.storage.scratch import materialize
from paystrata.storage.warehouse import QUARANTINE_FIELDS, Warehouse

# Columns that identify a transaction when its id is missing.
FINGERPRINT_COLUMNS = ["wallet_id", "merchant_id", "transaction_timestamp", "amount"]


def quarantine_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("transaction_id", "wallet_id", "merchant_id"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Split transactions on nulls in a composite key, write both outputs and return the quarantine records.

    Valid rows are published only after the rejected rows have been persisted.
    """
    require_columns(TRANSACTIONS.fields, keys, TRANSACTIONS.name)
    warehouse = warehouse or Warehouse.fresh(spark)
    valid, rejected = split_on_null_keys(
        read_landed(spark, data_dir, TRANSACTIONS), keys
    )
    records = to_quarantine_records(
        rejected, keys, TRANSACTIONS.name, shown=[*keys, "transaction_timestamp"]
    )
    writes = {
        warehouse.quarantine: records,
        warehouse.table("landing", "keyed_transactions"): valid,
    }
    for table, draft in zip(
        writes, run_in_parallel(spark, lambda table: table.draft(writes[table]), writes)
    ):
        table.publish(draft)
    return warehouse.quarantine.read().select(*records.columns)


def quarantined_rows_relanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match quarantined transactions to staged ones by fingerprint. Rows with no match are still missing.

    Staged transactions are pre-aggregated by fingerprint, so one that repeats on both sides causes no join fan-out.
    """
    records = read_export(spark, data_dir, "quarantine_records", QUARANTINE_FIELDS)
    string_schema = to_ddl(string_fields(*FINGERPRINT_COLUMNS))
    quarantined = (
        records.filter(F.col("table_name") == TRANSACTIONS.name)
        .groupBy("run_id", "row_data")
        .agg(F.count("*").alias("times_parked"))
        .withColumn("content", parse_json_object(F.col("row_data"), string_schema))
        .select("run_id", "row_data", "times_parked", "content.*")
    )
    quarantined = materialize(
        cast_columns(
            cast_columns(quarantined, TRANSACTIONS.fields), TRANSACTIONS.conversions
        )
    )
    staged = stage(
        read_landed(spark, data_dir, TRANSACTIONS),
        TRANSACTIONS,
        ["transaction_id", *FINGERPRINT_COLUMNS],
    )
    matches = (
        staged.dropna()
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("match_count"),
            F.min("transaction_id").alias("matched_id"),
        )
    )
    joined = salted_lookup_join(
        quarantined, matches, FINGERPRINT_COLUMNS, "row_data"
    ).fillna({"match_count": 0})
    return joined.select(*quarantined.columns, "match_count", "matched_id")
