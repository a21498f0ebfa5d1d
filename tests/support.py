"""Shared test helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.entities import Entity
from paystrata.operators.schema import Fields, to_ddl


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def march_timestamp(day: float) -> datetime:
    """Return the timestamp for a fractional day of March 2024: 1 is March 1 at 00:00, 1.5 is March 1 at 12:00."""
    return datetime(2024, 3, 1) + timedelta(days=day - 1)


def _to_arrow_table(records: list[dict], fields: Fields) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(fields)))
    )


def create_dataframe(spark: SparkSession, rows: list, fields: Fields) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, fields), to_ddl(fields))


def make_landed_row(
    entity: Entity, key: str | None, loaded: float = 1, **column_values
) -> dict:
    """Build a landed row with ingestion metadata for day ``loaded`` of March 2024."""
    metadata = {
        "ingested_at": march_timestamp(loaded),
        "source_system": entity.source_system,
        "batch_id": f"load-{loaded}",
    }
    return {entity.key: key, **metadata, **column_values}


def create_landed_df(
    spark: SparkSession, entity: Entity, rows: list[dict]
) -> DataFrame:
    return create_dataframe(spark, rows, entity.landed_fields)


def patch_to_raise(target: object, name: str):
    """Return a context manager that makes a function or method raise OSError, simulating a storage outage."""
    return patch.object(target, name, side_effect=OSError("made to fail"))


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an expression that fails any task that evaluates it."""
    return df.withColumn(
        column, F.raise_error("made to fail").cast(dict(df.dtypes)[column])
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(column).orderBy(column).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the number of shuffle records written, according to Spark's stage metrics."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)
