"""Parse stored responses from a paginated JSON API: ``{"data": [...], "pagination": {...}, "links": {...}}``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS, string_fields
from paystrata.functions.conversions import cast_columns, parse_json_object, parse_time
from paystrata.operators.latest import latest_per_key
from paystrata.operators.schema import to_ddl
from paystrata.operators.skew import salted_lookup_join
from paystrata.sources.exports import read_export

PAGE_FIELDS = {
    "request_id": "bigint",
    "page": "int",
    "page_size": "int",
    "batch_id": "string",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}
RESPONSE_KEY = ["request_id", "page", "fetched_at"]
RECORD_FIELDS = TRANSACTIONS.fields | {"transaction_timestamp": "string"}
INDEX_FIELDS = {
    **{name: data_type for name, data_type in PAGE_FIELDS.items() if name != "body"},
    **{"record_count": "int", "fault": "string", "has_next": "boolean"},
    **{
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "field_names": "array<string>",
    },
}
_PAGINATION_SCHEMA = (
    "links struct<next variant>, pagination struct<page double, total_pages double>"
)
_STRING_MAP_TYPE = "map<string, string>"


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "api_pages", PAGE_FIELDS)


def _parse_data_array(element_type: str) -> Column:
    return parse_json_object(F.col("body"), f"data array<{element_type}>")["data"]


def _inspect(pages: DataFrame, element_type: str) -> DataFrame:
    envelope = F.col("_envelope")
    record_count = F.col("record_count")
    next_link = F.col("_envelope.links.next")
    total_pages = F.col("_envelope.pagination.total_pages")
    page_number = F.coalesce("_envelope.pagination.page", "page")
    has_next = (
        F.when(
            (F.schema_of_variant(next_link) == "STRING")
            & (next_link.try_cast("string") != ""),
            True,
        )
        .when(total_pages.isNotNull(), page_number < total_pages)
        .otherwise((record_count > 0) & (record_count == F.col("page_size")))
    )
    fault = F.when(envelope.isNull(), "bad_json").when(record_count.isNull(), "no_data")
    return (
        pages.withColumn(
            "_envelope",
            parse_json_object(
                F.col("body"), f"data array<{element_type}>, {_PAGINATION_SCHEMA}"
            ),
        )
        .withColumn("record_count", F.array_size(envelope["data"]))
        .withColumns({"fault": fault, "has_next": has_next})
    )


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add the ``fault`` (null for a valid page), ``record_count`` and ``has_next`` columns.

    ``has_next`` is based on the next link, then on the total page count. If neither is present, a full page
    is assumed to have a next page.
    """
    return _inspect(pages, "struct<>").drop("_envelope")


def index_pages(pages: DataFrame) -> DataFrame:
    """Build the index used to select pages to load: page metadata, record timestamp bounds and field names."""
    records = F.array_compact("_envelope.data")
    timestamps = F.transform(
        F.transform(records, lambda record: record[TRANSACTIONS.mark_column]),
        parse_time,
    )
    field_names = F.array_distinct(F.flatten(F.transform(records, F.map_keys)))
    inspected_df = _inspect(pages, _STRING_MAP_TYPE).withColumns(
        {"_times": timestamps, "field_names": field_names}
    )
    time_bounds = {"first_at": F.array_min("_times"), "last_at": F.array_max("_times")}
    return inspected_df.withColumns(time_bounds).select(*INDEX_FIELDS)


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    return latest_per_key(pages, ["request_id", "page"], ["fetched_at"])


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Return metadata for the latest fetch of each page. Bodies are dropped first to keep the shuffle small."""
    return get_latest_fetches(inspect_pages(pages).drop("body"))


def resolve_pagination(summaries: DataFrame) -> DataFrame:
    """Return each request's ``outcome``, ``stop_page`` and total ``record_count`` from page 1 to ``stop_page``.

    Pagination stops at the first missing, malformed or final page. That page is found with a minimum per request
    instead of by iterating, so the work is distributed however many pages a request has. ``summaries`` is read
    several times and should be materialized.
    """
    page = F.col("page")
    stop_page = F.col("stop_page")
    page_status = F.coalesce(
        "fault", F.when(F.col("has_next"), "more").otherwise("complete")
    )
    exploded_df = summaries.withColumn(
        "stop_page", F.explode(F.array(F.lit(1), page, F.try_add(page, F.lit(1))))
    )
    outcome = F.coalesce(
        F.max(F.when(stop_page == page, page_status)), F.lit("missing_page")
    )
    candidates_df = (
        exploded_df.filter(stop_page >= 1)
        .groupBy("request_id", "stop_page")
        .agg(outcome.alias("outcome"))
    )
    first_stop = F.min(F.struct("stop_page", "outcome")).alias("stop")
    stops_df = (
        candidates_df.filter("outcome <> 'more'")
        .groupBy("request_id")
        .agg(first_stop)
        .select("request_id", "stop.*")
    )
    in_range_count = F.when(page.between(1, stop_page), F.col("record_count"))
    return (
        salted_lookup_join(summaries, stops_df, ["request_id"], "page", "inner")
        .groupBy("request_id", "outcome", "stop_page")
        .agg(F.coalesce(F.sum(in_range_count), F.lit(0)).alias("record_count"))
    )


def select_completed_request_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return pages 1 through ``stop_page`` of each completed request."""
    completed_df = requests.filter("outcome = 'complete'").select(
        "request_id", "stop_page"
    )
    return salted_lookup_join(
        pages,
        completed_df,
        ["request_id"],
        "page",
        "left_semi",
        where=F.expr("page between 1 and stop_page"),
    )


def unpack_records(
    pages: DataFrame, *page_columns: str, extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode ``data`` into one row per record, with ``page_columns`` and a 1-based ``record_number``.

    Missing fields are null. Unknown fields are ignored unless ``extra`` maps them to string column names.
    Malformed pages produce no rows.
    """
    passthrough_fields = [
        name for name, column in (extra or {}).items() if name == column
    ]
    renamed_fields = {
        name: column for name, column in (extra or {}).items() if name != column
    }
    # A struct cannot hold names that differ only in case, so renamed fields are read from a map.
    parsed_arrays = [
        _parse_data_array(
            f"struct<{to_ddl(RECORD_FIELDS | string_fields(*passthrough_fields))}>"
        ).alias("typed")
    ]
    parsed_arrays += (
        [_parse_data_array(_STRING_MAP_TYPE).alias("texts")] if renamed_fields else []
    )
    exploded_df = pages.select(
        *page_columns,
        F.posexplode(F.arrays_zip(*parsed_arrays)).alias("_place", "_record"),
    )
    renamed_columns = (
        F.col("_record.texts")[name].alias(column)
        for name, column in renamed_fields.items()
    )
    flattened_df = exploded_df.select(
        *page_columns,
        (F.col("_place") + 1).alias("record_number"),
        "_record.typed.*",
        *renamed_columns,
    )
    return cast_columns(flattened_df, TRANSACTIONS.fields)


def extract_field_names(pages: DataFrame) -> DataFrame:
    """Return the ``field`` names in each request's records, partially deduplicated. Empty records yield null."""
    records = F.array_compact(_parse_data_array(_STRING_MAP_TYPE))
    field_lists_df = pages.select(
        "request_id",
        F.explode(F.array_distinct(F.transform(records, F.map_keys))).alias("names"),
    )
    return field_lists_df.select("request_id", F.explode_outer("names").alias("field"))
