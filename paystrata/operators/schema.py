"""Validate, merge and align schemas, given as mappings of column name to type name. Nothing here runs a Spark job."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.errors import SchemaError

Fields = Mapping[str, str]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_ddl(fields: Fields) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], fields: Fields
) -> DataFrame:
    """Create a DataFrame from a few records, such as run results, without starting Python workers."""
    records_json = F.lit(json.dumps(list(records), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, f"array<struct<{to_ddl(fields)}>>"))
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a ``SchemaError`` listing any missing required columns. Extra columns are allowed."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(
            f"{dataset_name} lacks required column(s): {', '.join(missing)}"
        )


def enforce_schema(df: DataFrame, expected: Fields, dataset_name: str) -> DataFrame:
    """Return ``df`` with columns in the expected order. Raise unless names and types match exactly."""
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'missing')} but should be {expected.get(name, 'absent')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaError(
            f"{dataset_name} differs from its declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*expected)


def merge_schemas(existing: Fields, incoming: Fields) -> dict[str, str]:
    """Merge two schemas by column name. Columns may be added or omitted, but may not change type or case."""
    names_by_lowercase = {name.lower(): name for name in existing}
    for name, data_type in incoming.items():
        existing_name = names_by_lowercase.get(name.lower())
        if existing_name and (existing_name, existing[existing_name]) != (
            name,
            data_type,
        ):
            raise SchemaError(
                f"column {existing_name} {existing[existing_name]} cannot become {name} {data_type}"
            )
    return {**existing, **incoming}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_to_schema(df: DataFrame, fields: Fields) -> DataFrame:
    """Select exactly ``fields``, with typed nulls for those missing from ``df``."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in existing_columns
                else f"cast(null as {data_type}) as {quoted(name)}"
            )
            for name, data_type in fields.items()
        )
    )
