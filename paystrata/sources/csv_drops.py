"""Read merchant, device and payment method lists delivered as CSV files with a header row."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.entities import Entity
from paystrata.errors import EmptySourceError, MalformedFileError, MissingFileError
from paystrata.operators.schema import to_ddl, quoted, require_columns
from paystrata.storage.files import Location
from paystrata.storage.partitions import unescape_partition_sql
from paystrata.storage.scratch import Scratch

# Values treated as null in any column.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "None")

# RFC 4180: a quote is escaped by doubling it, and spaces and backslashes are literal characters.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Substrings of Spark error messages that indicate a malformed file rather than a cluster failure.
_NOT_A_NUMBER = "CSV field is not a number"
_MALFORMED_CSV_MARKERS = (
    "MALFORMED_",
    "TextParsingException",
    "CSV header",
    _NOT_A_NUMBER,
)


def _cast_or_raise(name: str, data_type: str) -> Column:
    raw_value = F.col(quoted(name))
    value = F.when(~raw_value.isin(*NULL_TOKENS), raw_value)
    if data_type == "string":
        return value
    cast_error = F.raise_error(F.concat(F.lit(f"{_NOT_A_NUMBER}: {name} = "), value))
    return F.when(value.isNotNull(), F.coalesce(value.try_cast(data_type), cast_error))


def _scan(location: Location, entity: Entity, has_batches: bool) -> DataFrame:
    def create_reader():
        return location.spark.read.options(**DIALECT, **_STRICT_OPTIONS)

    try:
        header = create_reader().csv(location.path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        header = []
    if not set(header) - {"batch_id"}:
        raise EmptySourceError(f"{location.path} has no content")
    require_columns(header, entity.required, location.path)
    raw_df = (
        create_reader()
        .schema(to_ddl(dict.fromkeys(header, "string")))
        .csv(location.path)
    )
    columns = {
        name: _cast_or_raise(name, entity.fields.get(name, "string")) for name in header
    }
    if has_batches:
        columns["batch_id"] = F.expr(unescape_partition_sql("batch_id"))
    return raw_df.select(*(value.alias(name) for name, value in columns.items()))


def read_drops(location: Location, entity: Entity, scratch: Scratch) -> DataFrame:
    """Parse and validate a CSV file, a directory of files, or a directory of ``batch_id=<id>`` partitions.

    All batches are read in one scan and keep their id in a ``batch_id`` column. Files read together must share a
    header; extra columns are kept as strings. Multiline CSV is not splittable, so a large batch should be delivered
    as many files. The input is parsed once and materialized in ``scratch``. One leading ``~`` is stripped from
    each batch id, so ``batch_id=~`` represents an empty id.
    """
    if not location.exists():
        raise MissingFileError(f"{location.path} does not exist")
    batch_count = len(location.find("batch_id=*"))
    try:
        df = scratch.store(_scan(location, entity, bool(batch_count)))
    except Exception as error:
        if any(marker in str(error) for marker in _MALFORMED_CSV_MARKERS):
            raise MalformedFileError(
                f"{location.path} is not well-formed CSV"
            ) from error
        raise
    nonempty_batch_count = (
        df.select("batch_id").distinct().count()
        if batch_count
        else int(not df.isEmpty())
    )
    if nonempty_batch_count < max(batch_count, 1):
        raise EmptySourceError(f"{location.path} has a drop without rows")
    return df
