"""Quarantine rows with null natural keys in a format that allows them to be restored."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.entities import LOAD_METADATA_FIELDS
from paystrata.operators.schema import Fields, to_ddl, quoted
from paystrata.storage.log import MICROSECOND_FORMAT

# Followed by the names of the null key columns.
REASON_PREFIX = "null natural key column(s): "


def row_as_json(columns: Iterable[str]) -> Column:
    """Serialize columns to a JSON object, preserving null fields and microsecond timestamp precision."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": MICROSECOND_FORMAT}
    return F.to_json(F.expr(f"struct({', '.join(map(quoted, columns))})"), options)


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a condition that is true if any key column is null. Empty strings do not count as null."""
    return reduce(or_, (F.col(key).isNull() for key in keys))


def split_on_null_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rows rejected for a null key. Each row is in exactly one output.

    A missing key column is a schema error rather than a row-level error, so no rows are rejected in that case.
    """
    is_rejected = has_null_key(keys) if set(keys) <= set(df.columns) else F.lit(False)
    return df.filter(~is_rejected), df.filter(is_rejected)


def to_quarantine_records(
    rejected_df: DataFrame,
    keys: Sequence[str],
    table_name: str,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Build quarantine records with each row's load metadata, rejection reason and source columns as JSON.

    The record format works for any table. The ``shown`` columns are also kept as top-level columns for filtering.
    """
    null_keys = F.concat_ws(", ", *(F.when(F.col(key).isNull(), key) for key in keys))
    return rejected_df.select(
        F.col("batch_id").alias("run_id"),
        F.lit(table_name).alias("table_name"),
        "source_system",
        F.col("ingested_at").alias("quarantined_at"),
        F.concat(F.lit(REASON_PREFIX), null_keys).alias("reason"),
        *shown,
        row_as_json(
            name for name in rejected_df.columns if name not in LOAD_METADATA_FIELDS
        ).alias("row_data"),
    )


def from_quarantine_records(quarantine_df: DataFrame, fields: Fields) -> DataFrame:
    """Restore the original rows from quarantine records, with their load metadata and rejection ``reason``."""
    parsed_df = quarantine_df.withColumn(
        "_row", F.from_json("row_data", to_ddl(fields))
    )
    return parsed_df.selectExpr(
        "_row.*",
        "quarantined_at as ingested_at",
        "source_system",
        "run_id as batch_id",
        "reason",
    )
