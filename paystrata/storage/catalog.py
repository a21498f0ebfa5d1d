"""Register tables in the session catalog under names such as ``gold.fact_transactions``.

A table's files are registered as an external Parquet table in a helper schema. Readers query a view of the current
version's folders, which is replaced atomically after each change. Dropping the table or the view deletes no data.
"""

from __future__ import annotations

from hashlib import sha256

from paystrata.operators.schema import to_ddl, quoted
from paystrata.storage.files import Location
from paystrata.storage.partitions import parse_partition_value, unescape_partition_sql
from paystrata.storage.table import WRITE_ID, Table

# Default catalog schema for each warehouse area.
LAYER_SCHEMAS = {
    "landing": "bronze",
    "staging": "silver",
    "gold": "gold",
    "observability": "observability",
}
_FILES_SCHEMA = "paystrata_files"


def _sql_literal(value: str | None) -> str:
    if value is None:
        return "null"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def register_in_catalog(
    table: Table, schema: str, name: str, schemas_root: Location
) -> None:
    """Expose the table's current version as the view ``schema.name``. Create missing schemas under ``schemas_root``."""
    run_sql = table.spark.sql
    version = table.version()
    for schema_name in (schema, _FILES_SCHEMA):
        run_sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(schema_name)} LOCATION {_sql_literal((schemas_root / schema_name).uri())}"
        )
    fields = version.fields or table.empty_fields
    view_prefix = f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} AS SELECT"
    if not version.folders:
        run_sql(
            f"{view_prefix} {', '.join(f'cast(null as {data_type}) {quoted(column)}' for column, data_type in fields.items())} LIMIT 0"
        )
        return

    partition_columns = version.folders[0].columns
    quoted_keys = list(map(quoted, partition_columns))
    string_keys = [
        column for column in partition_columns if fields.get(column) == "string"
    ]
    table_ddl = f"({to_ddl({**fields, WRITE_ID: 'string'})}) USING parquet PARTITIONED BY ({', '.join(quoted_keys)})"
    table_ddl += f" LOCATION {_sql_literal(table.data.uri())}"
    external_table = (
        f"{_FILES_SCHEMA}.{table.name}_{sha256(table_ddl.encode()).hexdigest()[:16]}"
    )
    run_sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")
    partition_values = [
        [
            _sql_literal(parse_partition_value(segment))
            for segment in folder.path.split("/")
        ]
        for folder in version.folders
    ]
    partition_specs = (
        ", ".join(f"{key} = {value}" for key, value in zip(quoted_keys, values))
        for values in partition_values
    )
    run_sql(
        f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in partition_specs)}"
    )

    select_exprs = (
        (
            f"{unescape_partition_sql(column)} {quoted(column)}"
            if column in string_keys
            else quoted(column)
        )
        for column in fields
    )
    partition_expr, *active_partitions = (
        f"array({', '.join(f'string({value})' for value in values)})"
        for values in (quoted_keys, *partition_values)
    )
    run_sql(
        f"{view_prefix} {', '.join(select_exprs)} FROM {external_table} WHERE {partition_expr} IN ({', '.join(active_partitions)})"
    )
