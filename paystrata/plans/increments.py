"""Incremental transaction upserts and simulation of incremental loads with a lookback window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.functions.times import time_literal
from paystrata.operators.merge import upsert
from paystrata.plans.fact import LOOKBACK, compute_lookback_cutoff
from paystrata.plans.staging import (
    latest_record_agg,
    stage,
    cast_landed_rows,
    add_transaction_date,
)
from paystrata.sources.exports import filter_by_load_time, read_landed
from paystrata.storage.scratch import materialize
from paystrata.storage.warehouse import Warehouse

WEEKLY_RUNS = tuple(datetime(2024, 2, 5) + timedelta(weeks=week) for week in range(9))
_REPLAY_COLUMNS = ("transaction_timestamp", "amount", "status", "ingested_at")


def upsert_moving_partitions(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Upsert records ingested at or after ``cutoff`` into a date-partitioned table of the earlier records.

    A transaction whose date changes moves to its new partition. ``effect`` marks rows as inserted, updated or kept.
    """
    landed = read_landed(spark, data_dir, TRANSACTIONS)
    columns = [*TRANSACTIONS.fields, "ingested_at"]
    table = Warehouse.fresh(spark).staging(TRANSACTIONS)
    table.overwrite(
        add_transaction_date(
            stage(filter_by_load_time(landed, before=cutoff), TRANSACTIONS, columns)
        )
    )
    existing_ids = table.read().select("transaction_id", F.lit(True).alias("known"))
    upsert(
        table,
        add_transaction_date(
            stage(filter_by_load_time(landed, since=cutoff), TRANSACTIONS, columns)
        ),
        ["transaction_id"],
    )
    effect = F.when(F.col("ingested_at") < time_literal(cutoff), "kept").when(
        F.col("known"), "updated"
    )
    merged = table.read().join(existing_ids, "transaction_id", "left")
    return merged.select(
        *TRANSACTIONS.fields,
        "transaction_date",
        effect.otherwise("inserted").alias("effect"),
    )


def _stage_per_run(
    landed: DataFrame, run_times: Sequence[datetime], runs: range
) -> DataFrame:
    """Pivot landed records into one row per transaction, with two columns for each run n.

    ``new_<n>`` is the latest record first visible to run n, and ``time_<n>`` is the staged timestamp as of that run.
    """
    arrival_run = sum(
        (
            (F.col("ingested_at") >= time_literal(run_time)).cast("int")
            for run_time in run_times
        ),
        F.lit(1),
    )
    latest_per_run = (
        cast_landed_rows(landed, TRANSACTIONS)
        .withColumn("run", arrival_run)
        .groupBy("transaction_id")
        .agg(
            *(
                latest_record_agg(
                    TRANSACTIONS, "status", among=F.col("run") == run
                ).alias(f"new_{run}")
                for run in runs
            )
        )
    )
    select_exprs = ["transaction_id"]
    for run in runs:
        struct_fields = ", ".join(f"new_{run}.{name}" for name in _REPLAY_COLUMNS)
        visible_records = ", ".join(f"new_{n}" for n in range(run, 0, -1))
        select_exprs.append(
            f"if(new_{run} is null, null, struct({struct_fields})) as new_{run}"
        )
        select_exprs.append(
            f"coalesce({visible_records}).transaction_timestamp as time_{run}"
        )
    return latest_per_run.selectExpr(*select_exprs)


def replay_lookback(
    landed: DataFrame, run_times: Sequence[datetime], lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Simulate incremental runs at ``run_times``, followed by a final run with all records visible.

    Returns each transaction's ``staged`` record, its ``stored`` record (null if never loaded) and the numbers of the
    first and last runs that wrote it. Each cutoff depends only on what earlier runs stored, so the records are
    shuffled once into one row per transaction, and each run then needs a single scan to compute its watermark.
    """
    runs = range(1, len(run_times) + 2)
    payments = materialize(_stage_per_run(landed, run_times, runs))
    write_conditions = {1: F.col("new_1").isNotNull()}
    stored_time = F.col("time_1")
    for run in runs[1:]:
        (watermark,) = payments.agg(F.max(stored_time)).collect()[0]
        write_conditions[run] = F.col(f"time_{run}") >= time_literal(
            compute_lookback_cutoff(watermark, lookback)
        )
        stored_time = F.when(write_conditions[run], F.col(f"time_{run}")).otherwise(
            stored_time
        )
    write_runs = [F.when(condition, run) for run, condition in write_conditions.items()]
    with_runs = payments.withColumns(
        {
            "first_run": F.coalesce(*write_runs),
            "last_run": F.coalesce(*reversed(write_runs)),
        }
    )
    staged = F.coalesce(*(f"new_{run}" for run in reversed(runs)))
    stored = F.coalesce(
        *(
            F.when(F.col("last_run") >= run, F.col(f"new_{run}"))
            for run in reversed(runs)
        )
    )
    return with_runs.select(
        "transaction_id",
        staged.alias("staged"),
        stored.alias("stored"),
        "first_run",
        "last_run",
    )


def fact_replay_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = WEEKLY_RUNS
) -> DataFrame:
    """Return the fact rows after simulated incremental runs, including stale rows and excluding those never loaded."""
    replayed = replay_lookback(read_landed(spark, data_dir, TRANSACTIONS), run_times)
    return replayed.filter("last_run is not null").select(
        "transaction_id", "stored.*", "first_run", "last_run"
    )
