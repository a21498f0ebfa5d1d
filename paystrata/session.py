"""SparkSession configuration and a helper for submitting independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance. Results do not depend on any of them, including the time zone.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Maximum input split size per task, used unless the session already configures it.
SCAN_BYTES = ("spark.sql.files.maxPartitionBytes", 16 << 20)
# Rows per task for streaming sorts and aggregations, regardless of compression ratio.
TASK_ROWS = 1_000_000


def limit_scan_size(spark: SparkSession) -> None:
    """Set the input split size to ``SCAN_BYTES`` unless it is already configured.

    Landing and staging sort each task's entire input, and transactions are over 15x larger in memory than in
    Parquet. With Spark's default of 128 MiB, such a sort needs gigabytes of memory and spills to disk.
    """
    conf_key, max_bytes = SCAN_BYTES
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(max_bytes))


def limit_task_size(spark: SparkSession) -> None:
    """Cap input split and advisory shuffle partition sizes at ``SCAN_BYTES``. Do not use on a shared session."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_size_key, max_bytes = SCAN_BYTES
    for conf_key in (split_size_key, "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.set(
            conf_key,
            str(min(max_bytes, parse_bytes(spark.conf.get(conf_key, str(max_bytes))))),
        )


def create_size_limited_session(spark: SparkSession) -> SparkSession:
    """Create a new session with the configuration of ``spark``, then apply ``limit_task_size``."""
    session = spark.newSession()
    for conf_key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static, application-level configs cannot be set at runtime and are already shared across sessions.
        with suppress(AnalysisException):
            session.conf.set(conf_key, value)
    limit_task_size(session)
    return session


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS`` and any overrides. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("paystrata").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 32,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so small jobs can use cores that larger jobs leave idle.

    Results are returned in input order. All calls finish before the first exception is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
