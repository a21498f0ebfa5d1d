"""Shared streaming job infrastructure: a Parquet file source, checkpointing and a micro-batch handler."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystrata.operators.schema import Fields, to_ddl
from paystrata.session import (
    SCAN_BYTES,
    TASK_ROWS,
    limit_task_size,
    create_size_limited_session,
)
from paystrata.storage.scratch import Scratch
from paystrata.storage.warehouse import Warehouse

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_OPEN_COST = "spark.sql.files.openCostInBytes"


@contextmanager
def _limit_split_rows(batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch with at most ``TASK_ROWS`` rows per input split, rewriting it to smaller files if needed.

    A byte limit is not enough: a scan cannot split a row group, and the producer controls its size and compression.
    The rewrite does not sort or shuffle, so it can also split up identical rows.
    """
    if (
        batch.groupBy(F.spark_partition_id())
        .count()
        .filter(F.col("count") > TASK_ROWS)
        .isEmpty()
    ):
        yield batch
        return
    conf = batch.sparkSession.conf
    original_open_cost = conf.get(_OPEN_COST)
    # Raise the file open cost to a full split so that Spark does not pack the small files back together.
    conf.set(_OPEN_COST, str(SCAN_BYTES[1]))
    try:
        with Scratch(batch.sparkSession) as scratch:
            yield scratch.store(batch, maxRecordsPerFile=str(TASK_ROWS))
    finally:
        conf.set(_OPEN_COST, original_open_cost)


@dataclass(frozen=True)
class StreamJob:
    """A Structured Streaming job that processes incoming Parquet files in micro-batches.

    ``handle`` receives the warehouse, a micro-batch and a tag identifying that batch. ``result`` reads the output.

    After a crash, Spark replays the uncommitted micro-batch with the same tag. Every handler is idempotent,
    which gives the job exactly-once semantics.
    """

    name: str
    fields: Fields
    handle: Callable[[Warehouse, DataFrame, str], None]
    result: Callable[[Warehouse], DataFrame]

    def start(
        self,
        warehouse: Warehouse,
        input_path: str,
        max_files_per_trigger: int | None = None,
        drain: bool = False,
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. With ``drain``, stop after processing all available input."""
        writer = (
            self._arrivals(warehouse.spark, input_path, max_files_per_trigger)
            .writeStream.foreachBatch(partial(self._process, warehouse))
            .option(
                "checkpointLocation",
                (warehouse.root / "state" / "streams" / self.name).path,
            )
        )
        return (writer.trigger(availableNow=True) if drain else writer).start()

    def _arrivals(
        self, spark: SparkSession, input_path: str, max_files_per_trigger: int | None
    ) -> DataFrame:
        """Read the input directory as a stream with small splits, regardless of the caller's session config.

        Splits must be small because handlers sort everything a task reads, and their size is set by the session that
        opens the files. A global temp view exposes the stream to the caller's session, so that the query is visible
        to its listeners and appears in its active streams.
        """
        reader = (
            create_size_limited_session(spark)
            .readStream.schema(to_ddl(self.fields))
            .option("recursiveFileLookup", True)
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        view_name = f"arrivals_{uuid4().hex}"
        reader.parquet(input_path).createGlobalTempView(view_name)
        try:
            return spark.readStream.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    def _process(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch in the stream's cloned session, scaling the task count to keep task size bounded."""
        session = batch.sparkSession
        limit_task_size(session)
        configured_partitions = int(warehouse.spark.conf.get(_SHUFFLE_PARTITIONS))
        with _limit_split_rows(batch) as df:
            session.conf.set(
                _SHUFFLE_PARTITIONS,
                str(max(configured_partitions, df.rdd.getNumPartitions())),
            )
            self.handle(warehouse.in_session(session), df, f"{self.name}/{batch_id}")
