"""Read an export directory, which stores landing tables and logs as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import ENTITIES, Entity
from paystrata.functions.times import Period
from paystrata.operators.schema import Fields, to_ddl
from paystrata.session import limit_scan_size

Frames = dict[Entity, DataFrame]


def read_export(
    spark: SparkSession, data_dir: str, table_name: str, fields: Fields
) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    limit_scan_size(spark)
    return spark.read.schema(to_ddl(fields)).parquet(
        f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )


def filter_by_load_time(
    landing_df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter rows by ``ingested_at``. Landing tables are append-only, so ``before`` gives a point-in-time snapshot."""
    return (
        landing_df.filter(Period(since, before).holds(F.col("ingested_at")))
        if since or before
        else landing_df
    )


def read_landed(
    spark: SparkSession, data_dir: str, entity: Entity, before: datetime | None = None
) -> DataFrame:
    return filter_by_load_time(
        read_export(spark, data_dir, entity.landing, entity.landed_fields),
        before=before,
    )


def read_landing(
    spark: SparkSession,
    data_dir: str,
    entities: Iterable[Entity] = ENTITIES,
    before: datetime | None = None,
) -> Frames:
    return {entity: read_landed(spark, data_dir, entity, before) for entity in entities}
