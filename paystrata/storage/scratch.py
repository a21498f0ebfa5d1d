"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paystrata.errors import PipelineError
from paystrata.session import Item, run_in_parallel
from paystrata.storage.files import Location


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under ``spark.checkpoint.dir``. The checkpoint directory is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise PipelineError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paystrata-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/paystrata-{uuid4().hex}"


class Scratch:
    """A scratch directory for DataFrames that are read more than once.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained so that the
    caller can read the results later.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._own_folder = Location(spark, new_shared_path(spark))

    def store(self, df: DataFrame, **write_options: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate lineage and get column pruning and size statistics."""
        path = (self._own_folder / uuid4().hex).path
        df.write.options(**write_options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        fs, path = self._own_folder.on_hadoop()
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, retaining its files for lazily evaluated results that depend on it."""
    return Scratch(df.sparkSession).store(df)


def materialize_all(dfs: Mapping[Item, DataFrame]) -> dict[Item, DataFrame]:
    """Materialize independent DataFrames in parallel."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(zip(dfs, run_in_parallel(spark, Scratch(spark).store, dfs.values())))
