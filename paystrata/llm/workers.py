"""Helpers for running NumPy kernels on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from paystrata.llm.arrays import slice_by_weight
from paystrata.storage.files import Location
from paystrata.storage.scratch import new_shared_path

Batches = Iterator[pa.RecordBatch]

# Kernels need tens of bytes of memory per byte of text.
BATCH_BYTES = 3 << 20
# Spark's default is tens of megabytes, and each task holds several copies of a batch off-heap.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20)

_prepared_contexts: WeakSet = WeakSet()
_prepare_lock = threading.Lock()


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and ship this package to the executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_module_files(
                resources.files("paystrata"), "paystrata"
            ):
                archive.writestr(name, source)
        fs, path = Location(spark, f"{new_shared_path(spark)}.zip").on_hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
        _prepared_contexts.add(spark.sparkContext)


def map_arrow_partitions(
    df: DataFrame, kernel: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches. It must yield tuples of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Batches) -> Batches:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch_by_size(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Rebatch to about ``max_bytes`` of the ``text`` column per batch. An oversized text gets its own batch."""
    buffered, buffered_bytes = [], 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in _slice_by_bytes(batch["text"], max_bytes // 8)
    ):
        if buffered and buffered_bytes + chunk["text"].nbytes > max_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(chunk)
        buffered_bytes += chunk["text"].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def make_text_udf(
    spark: SparkSession, kernel: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``kernel`` on a few megabytes of text at a time, plus any additional columns."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_kernel(*columns):
        slices = _slice_by_bytes(columns[0], BATCH_BYTES)
        return pa.concat_arrays(
            [
                pa.array(kernel(*(column[rows] for column in columns)), arrow_type)
                for rows in slices
            ]
        )

    # Mark as nondeterministic so that Catalyst never inlines the UDF into a filter, which would evaluate it twice.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound the group size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        buffered_group_end = (
            int(np.searchsorted(keys, buffered[0][key][0].as_py(), "right"))
            if buffered
            else 0
        )
        if buffered_group_end == len(keys):
            buffered.append(batch)
            continue
        if buffered:
            yield pa.concat_batches([*buffered, batch[:buffered_group_end]])
        if (
            last_group_start := int(np.searchsorted(keys, keys[-1]))
        ) > buffered_group_end:
            yield batch[buffered_group_end:last_group_start]
        # Copy the rows, since a slice would keep the whole batch in memory alongside the next one.
        buffered = [batch.take(np.arange(last_group_start, len(keys)))]
    if buffered:
        yield pa.concat_batches(buffered)


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
