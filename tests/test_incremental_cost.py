"""Shuffle cost of incremental updates with broadcast joins disabled, measured in rows from Spark metrics."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from paystrata.functions.times import time_literal
from paystrata.operators.merge import upsert, upsert_latest
from paystrata.operators.sieve import semi_join, split_by_bloom_filter, anti_join
from paystrata.operators.skew import HOT_KEY_ROWS, compute_salt
from paystrata.operators.snapshot import SnapshotRule, take_snapshot
from paystrata.operators.temporal import point_in_time_join, build_validity_windows
from paystrata.storage.scratch import materialize
from tests.support import (
    march_timestamp,
    get_executed_plan,
    count_shuffled_rows,
    values,
)


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    probe_df = spark.range(0, 3_000, 3).selectExpr("int(id) as id")
    candidate_count, excluded_count = (
        split_df.count() for split_df in split_by_bloom_filter(df, probe_df, ["id"])
    )
    assert (
        1_000 <= candidate_count < 1_010 and candidate_count + excluded_count == 100_000
    )
    assert (
        semi_join(df, probe_df, ["id"]).count(),
        anti_join(df, probe_df, ["id"]).count(),
    ) == (1_000, 99_000)


def generate_payments(spark, row_count, amount):
    return spark.range(row_count).selectExpr(
        "id", "date'2024-03-01' + int(id / 1000) as day", f"{amount} as amount"
    )


def test_upsert_shuffle_stays_flat_when_table_grows_tenfold(spark, warehouse):
    def measure_shuffle(row_count):
        table = warehouse.table("gold", f"payments_{row_count}", ["day"]).overwrite(
            generate_payments(spark, row_count, 1)
        )
        return count_shuffled_rows(
            spark, lambda: upsert(table, generate_payments(spark, 200, 2), ["id"])
        )

    assert 0 < measure_shuffle(30_000) < 1.1 * measure_shuffle(3_000)


def test_upsert_rewrites_only_changed_partitions(spark, warehouse):
    table = warehouse.table("gold", "payments", ["day"]).overwrite(
        generate_payments(spark, 3_000, 1)
    )
    folders = table.folders()
    upsert(table, generate_payments(spark, 3_000, 1), ["id"])
    upsert_latest(table, generate_payments(spark, 3_000, 0), ["id"], ["amount"])
    assert table.folders() == folders
    upsert(table, generate_payments(spark, 3_000, "if(id = 7, 2, 1)"), ["id"])
    assert len(set(folders) - set(table.folders())) == 1


def test_snapshot_does_not_shuffle_unchanged_keys(spark, warehouse):
    def run_snapshot(history, row_count, day):
        current_df = spark.range(row_count).selectExpr(
            "string(id) as id", f"timestamp_ntz'{march_timestamp(day)}' as changed"
        )
        take_snapshot(
            history,
            current_df,
            SnapshotRule("id", changed_at="changed"),
            march_timestamp(day),
        )

    def measure_shuffle(row_count):
        history = warehouse.table("history", f"things_{row_count}", ["is_current"])
        for day in (1, 2):
            run_snapshot(history, row_count, day)
        shuffled_rows = count_shuffled_rows(spark, lambda: run_snapshot(history, 50, 3))
        assert history.read().count() == 2 * row_count + 50
        return shuffled_rows

    assert 0 < measure_shuffle(20_000) < 1.1 * measure_shuffle(2_000)


def test_salts_all_hot_keys_regardless_of_count(spark, settings):
    settings(HOT_KEY_ROWS[0], 50)
    df = spark.range(40_000).selectExpr("if(id < 36000, id % 600, id) as key", "id")
    salt = compute_salt(df, "key")
    assert set(salt.parts) == set(map(str, range(600)))
    assert (
        df.groupBy("key", salt.of("key", "id")).count().agg(F.max("count")).first()[0]
        < 15
    )


def test_aqe_skew_join_handles_undetected_hot_key(spark, settings):
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        settings(f"spark.sql.adaptive.{name}", "10k")
    timestamp_expr = "timestamp_ntz'2024-03-01' + make_interval(0, 0, 0, 0, 0, 0, id)"
    events_df = materialize(
        spark.range(50_000).selectExpr(
            "id as event", "if(id < 99, id, 0) as key", f"{timestamp_expr} as at"
        )
    )
    history_df = spark.range(99).selectExpr(
        "id as key", f"{timestamp_expr} as valid_from", "null as valid_to"
    )
    windows_df = build_validity_windows(
        history_df.withColumn("born", time_literal(march_timestamp(0))),
        "key",
        "valid_from",
        born_at="born",
    )
    joined_df = point_in_time_join(events_df, windows_df, "key", "at")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)
