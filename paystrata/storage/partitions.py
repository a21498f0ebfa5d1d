"""Escape string partition values so they round-trip. Spark stores both empty strings and its null marker as null."""

from __future__ import annotations

from urllib.parse import unquote

from paystrata.operators.schema import quoted

_NULL = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE = "~"


def escape_partition_sql(column: str) -> str:
    """Return a SQL expression that escapes a string column for use as a partition value."""
    name = quoted(column)
    return f"if({name} in ('', '{_NULL}') or startswith({name}, '{_ESCAPE}'), '{_ESCAPE}' || {name}, {name})"


def unescape_partition_sql(column: str) -> str:
    """Return a SQL expression that reverses ``escape_partition_sql``."""
    name = quoted(column)
    return f"if(startswith({name}, '{_ESCAPE}'), substr({name}, 2), {name})"


def parse_partition_value(step: str) -> str | None:
    """Parse the value of a ``column=value`` path segment as Spark would."""
    value = step.split("=", 1)[1]
    return None if value == _NULL else unquote(value)


def true_value(step: str) -> str | None:
    value = parse_partition_value(step)
    return value and value.removeprefix(_ESCAPE)
