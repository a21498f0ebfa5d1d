"""Populate the run log from build and check results, and compute run statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.times import SECOND
from paystrata.observability.health import duration_seconds
from paystrata.sources.exports import read_export
from paystrata.storage.warehouse import RUN_LOG_FIELDS, Warehouse

INVOCATION_FIELDS = {
    "invocation_id": "bigint",
    "run_id": "string",
    "job_name": "string",
    "started_at": "timestamp_ntz",
    "results": "array<struct<unique_id string, status string, execution_time double, failures bigint, message string>>",
}

# Result statuses that count as passed, failed and warned.
PASSED = ("pass", "success")
FAILED = ("fail", "error")
WARNED = ("warn",)


def roll_up_results(invocations: DataFrame) -> DataFrame:
    """Return a summary row per invocation (``result_number`` 0) and a detail row for each result that did not pass.

    A null entry prepended to the results becomes the summary row, so both row types come from one scan with no shuffle.
    """

    def count_results(statuses: tuple[str, ...]) -> Column:
        matching = F.filter("results", lambda result: result["status"].isin(*statuses))
        return F.zeroifnull(F.array_size(matching)).cast("bigint")

    counts = {
        "tests_passed": count_results(PASSED),
        "tests_failed": count_results(FAILED),
        "tests_warned": count_results(WARNED),
    }
    entries = F.concat(F.array(F.lit(None)), F.coalesce("results", F.array()))
    exploded = invocations.withColumns(counts).select(
        "*", F.posexplode(entries).alias("result_number", "result")
    )

    is_summary = F.col("result_number") == 0
    result = F.col("result")
    overall_status = F.when(F.col("tests_failed") > 0, "failed").otherwise("success")
    duration_micros = (
        result["execution_time"].try_cast("decimal(20,6)") * SECOND
    ).try_cast("bigint")
    duration = F.expr("interval '0.000001' second") * duration_micros
    return exploded.filter(
        result["status"].isNull() | ~result["status"].isin(*PASSED)
    ).select(
        "invocation_id",
        "result_number",
        "run_id",
        "job_name",
        result["unique_id"].alias("table_name"),
        F.when(is_summary, overall_status).otherwise(result["status"]).alias("status"),
        "started_at",
        F.try_add("started_at", duration).alias("ended_at"),
        result["failures"].alias("rows_processed"),
        *(F.when(is_summary, F.col(name)).alias(name) for name in counts),
        result["message"].alias("error_message"),
    )


def check_results_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append exported build and check results to the run log. The rows are returned even if the write fails."""
    log_entries = roll_up_results(
        read_export(spark, data_dir, "check_runs", INVOCATION_FIELDS)
    )
    (warehouse or Warehouse.fresh(spark)).run_log.extend(
        log_entries.withColumn("stage", F.lit("transform"))
    )
    return log_entries


def summarise_runs(run_log: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, row counts and durations per stage, job and table. Duplicate entries count once."""
    status = F.col("status")
    return (
        run_log.distinct()
        .groupBy("stage", "job_name", "table_name")
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_if(status == "failed").alias("failed_count"),
            F.sum("rows_processed").alias("total_rows"),
            F.avg(duration_seconds()).alias("mean_seconds"),
            F.max(duration_seconds()).alias("max_seconds"),
            F.max(F.when(status == "success", F.col("ended_at"))).alias(
                "last_success_at"
            ),
        )
    )


def run_log_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise an exported run log to identify slow or frequently failing load and build jobs."""
    return summarise_runs(read_export(spark, data_dir, "run_log", RUN_LOG_FIELDS))
