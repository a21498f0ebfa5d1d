"""Parse and cast raw source values. Invalid values become null instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from paystrata.functions.times import EPOCH, time_literal
from paystrata.operators.schema import to_ddl

# Accepted boolean strings, matched case-insensitively after trimming spaces.
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")

# Spark's casts also accept partial dates such as "2024" or "2024-03", so validate the format first.
_YEAR = r"(?!0000)\d{4}"
_MONTH_FIRST = rf"^(\d\d?)/(\d\d?)/({_YEAR})"
_ISO_DATE = rf"^{_YEAR}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_ISO_WITH_OFFSET = rf"({_ISO_DATE}{_ISO_TIME})([+-])([01]\d|2[0-3])(?::?([0-5]\d))?\z"

_MARKER = f"marker_{token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "objection",
}


def _to_year_first(text: Column) -> Column:
    return F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")


def parse_date(value: Column) -> Column:
    """Parse a date in ``M/d/yyyy`` or ``yyyy-MM-dd`` format."""
    text = F.trim(value)
    iso = F.when(text.rlike(rf"{_MONTH_FIRST}\z"), _to_year_first(text)).when(
        text.rlike(rf"{_ISO_DATE}\z"), text
    )
    return iso.try_cast("date")


def parse_time(value: Column) -> Column:
    """Parse a timestamp in ``M/d/yyyy H:mm`` or ISO 8601 format as UTC. Date-only ISO values default to midnight."""
    text = F.trim(value)

    def extract_part(template: str, data_type: str) -> Column:
        return F.regexp_replace(text, _ISO_WITH_OFFSET, template).try_cast(data_type)

    offset = F.make_dt_interval(
        hours=extract_part("$2$3", "int"), mins=extract_part(r"$2\0$4", "int")
    )
    return (
        F.when(
            text.rlike(rf"{_MONTH_FIRST} \d\d?:\d\d\z"),
            _to_year_first(text).try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(rf"{_ISO_DATE}(?:{_ISO_TIME}Z?)?\z"),
            F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(_ISO_WITH_OFFSET), extract_part("$1", "timestamp_ntz") - offset
        )
    )


def normalise_text(value: Column) -> Column:
    """Trim and lowercase text so that equivalent email addresses compare equal."""
    return F.lower(F.trim(value))


def parse_flag(value: Column) -> Column:
    normalised = normalise_text(value)
    return F.when(normalised.isin(*FALSE_STRINGS), False).when(
        normalised.isin(*TRUE_STRINGS), True
    )


_STRING_PARSERS = {
    "date": parse_date,
    "timestamp_ntz": parse_time,
    "boolean": parse_flag,
}


def cast_value(value: Column, source_type: str, target_type: str) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``.

    Double-to-decimal casts use the shortest string representation and round half away from zero, so 1.005 gives
    1.01. NaN, infinities and values that overflow the target type become null.
    """
    if source_type == target_type:
        return value
    if source_type == "string" and target_type in _STRING_PARSERS:
        return _STRING_PARSERS[target_type](value)
    if source_type == "timestamp":
        value = F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), time_literal(EPOCH)
        )
    return value.try_cast(target_type)


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the columns of ``df`` listed in ``target_types``, preserving column order."""
    return df.withColumns(
        {
            name: cast_value(F.col(name), source_type, target_types[name])
            for name, source_type in df.dtypes
            if target_types.get(name, source_type) != source_type
        }
    )


def _parse_json_lenient(text: Column, dtype: DataType) -> Column:
    """Parse JSON text as ``dtype``. Array elements are parsed separately so an invalid one does not null the rest."""
    if isinstance(dtype, ArrayType):
        return F.transform(
            F.from_json(text, "array<string>"),
            lambda element: _parse_json_lenient(element, dtype.elementType),
        )
    if isinstance(dtype, StructType | MapType):
        return F.when(text.startswith("{"), F.from_json(text, dtype))
    return text.try_cast(dtype)


def parse_json_object(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` into a struct matching ``schema_ddl``, or return null if it is not exactly one JSON object.

    A type mismatch nulls only the affected value. Spark's parsers ignore trailing content after the first value,
    so the text is wrapped in an array with a random marker that must parse as the second element. ``from_json``
    is three times faster than variant parsing but does not say what failed, so records it flags as corrupt are
    reparsed as variants. Variants reject duplicate keys, which JSON allows; those records are parsed field by field.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_MARKER}":true}}]}}')
    )
    schema = StructType.fromDDL(schema_ddl)

    def build_wrapper_ddl(ddl: str) -> str:
        return f"{_MARKER} array<struct<{ddl}, {_MARKER} boolean>>"

    def parse(ddl: str) -> Column:
        return F.from_json(
            wrapped, f"{build_wrapper_ddl(ddl)}, objection string", _STRICT_JSON_OPTIONS
        )

    def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
        """Apply ``func`` through a one-element array so that ``value`` is evaluated at most once per row."""
        return F.transform(F.array(value), func)[0]

    def unwrap(parsed: Column) -> Column:
        items = parsed[_MARKER]
        return F.when(
            (F.array_size(items) == 2) & F.get(items, 1)[_MARKER],
            F.get(items, 0).dropFields(_MARKER),
        )

    def parse_by_field(parsed: Column) -> Column:
        raw_values = unwrap(parsed)
        values = (
            _parse_json_lenient(raw_values[field.name], field.dataType).alias(
                field.name
            )
            for field in schema
        )
        return F.when(
            parsed["objection"].isNull() & raw_values.isNotNull(), F.struct(*values)
        )

    def parse_fallback(variant: Column) -> Column:
        as_strings = parse(to_ddl(dict.fromkeys(schema.names, "string")))
        typed = F.try_variant_get(
            variant, "$", f"struct<{build_wrapper_ddl(schema_ddl)}>"
        )
        return F.when(
            variant.isNull(), eval_once(as_strings, parse_by_field)
        ).otherwise(eval_once(typed, unwrap))

    def unwrap_or_reparse(parsed: Column) -> Column:
        fallback = eval_once(F.try_parse_json(wrapped), parse_fallback)
        return F.when(parsed["objection"].isNull(), unwrap(parsed)).otherwise(fallback)

    return eval_once(parse(schema_ddl), unwrap_or_reparse)
