"""Tests for tables, logs and merges, covering data visibility after successful and failed writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paystrata.entities import DEVICES
from paystrata.errors import (
    AmbiguousKeyError,
    ConflictError,
    PipelineError,
    SchemaError,
)
from paystrata.ingestion.landing import write_to_landing, roll_back_batch
from paystrata.operators.merge import (
    get_folders_for_dates,
    refresh_changed_dates,
    upsert,
    upsert_latest,
)
from paystrata.storage.scratch import Scratch, new_shared_path
from paystrata.storage.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_landed_row,
    with_failing_column,
    create_dataframe,
    create_landed_df,
    values,
)

FIELDS = {"id": "string", "day": "date", "amount": "int"}
MON, TUE, WED = (date(2024, 3, day) for day in (4, 5, 6))
ROWS = [("a", MON, 1), ("b", TUE, 2), ("c", TUE, 3), ("d", WED, 4), ("e", None, 5)]


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("gold", "payments", ["day"]).overwrite(
        create_dataframe(spark, ROWS, FIELDS)
    )


def test_append_merges_columns_by_name_and_skips_empty_dataframes(spark, warehouse):
    table = warehouse.table("landing", "rows")
    assert (
        table.append(create_dataframe(spark, [(1, "x")], {"a": "int", "b": "string"}))
        == 1
    )
    initial_version = table.version()
    assert table.append(create_dataframe(spark, [], {"never": "int"})) == 0
    assert table.version() == initial_version
    table.append(
        create_dataframe(spark, [(2.5, 2)], {"odd. name": "double", "a": "int"})
    )
    assert set(to_multiset(table.read())) == {(1, "x", None), (2, None, 2.5)}
    assert set(initial_version.folders) < set(table.folders())


def test_append_replaces_rows_with_same_tag(spark, table):
    for amount in (6, 7):
        table.append(
            create_dataframe(spark, [("f", MON, amount)], FIELDS), tag="retried"
        )
    assert values(table.read(), "amount") == [1, 2, 3, 4, 5, 7]


def test_failed_write_leaves_table_unchanged(spark, warehouse, table):
    for write in (table.overwrite, table.append, lambda df: upsert(table, df, ["id"])):
        with pytest.raises(Exception, match="made to fail"):
            write(with_failing_column(table.read(), "amount"))
    assert set(
        to_multiset(
            Warehouse(spark, warehouse.root.path).table("gold", "payments").read()
        )
    ) == set(ROWS)


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("amount = 1").drop("id"))
    assert set(to_multiset(snapshot_df)) == set(ROWS)
    assert set(to_multiset(table.read())) == {(MON, 1)}


def test_publish_raises_conflict_when_folders_were_already_replaced(table):
    stale_folders = table.folders()
    draft = table.draft(table.read())
    table.overwrite(table.read())
    with pytest.raises(ConflictError):
        table.publish(draft, stale_folders)


EDGE_CASE_BATCH_IDS = [
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "~",
    "~~a",
    "a/b=c%41 *{x}",
    "it's \\ ${x}",
    "plain",
]


def test_any_batch_id_round_trips_as_partition_value_and_can_be_rolled_back(
    spark, warehouse
):
    rows = [
        make_landed_row(DEVICES, key) | {"batch_id": batch_id}
        for batch_id in EDGE_CASE_BATCH_IDS
        for key in ("d", None)
    ]
    warehouse.publish_names({"landing": "odd_batches"})
    write_to_landing(
        warehouse, DEVICES, create_landed_df(spark, DEVICES, rows), "restored"
    )
    for index, batch_id in enumerate(EDGE_CASE_BATCH_IDS):
        for df in (
            warehouse.landing(DEVICES).read(),
            spark.table("odd_batches.raw_devices"),
        ):
            assert values(df, "batch_id") == sorted(EDGE_CASE_BATCH_IDS[index:])
        assert values(warehouse.quarantine.read(), "run_id") == sorted(
            EDGE_CASE_BATCH_IDS[index:]
        )
        roll_back_batch(warehouse, DEVICES, "csv", batch_id)


def test_catalog_name_resolves_to_latest_version_from_any_writer(
    spark, warehouse, table
):
    for _ in range(2):
        warehouse.publish_names(
            {"gold": "reports", "observability": "logs"}, [warehouse.quarantine]
        )
    assert to_multiset(spark.sql("select * from reports.payments")) == to_multiset(
        table.read()
    )
    assert spark.table("logs.quarantine").isEmpty()

    same_table = Warehouse(spark, warehouse.root.path).table(
        "gold", "payments", ["day"]
    )
    upsert(
        same_table,
        create_dataframe(spark, [("a", None, 9, "moved")], FIELDS | {"note": "string"}),
        ["id"],
    )
    assert to_multiset(spark.sql("select * from reports.payments")) == to_multiset(
        table.read()
    )
    assert (
        len(spark.table("reports.payments").filter(F.col("day") == WED).inputFiles())
        == 1
    )
    same_table.remove(lambda folder: True)
    assert spark.table("reports.payments").isEmpty()


def test_reading_unwritten_table_raises(warehouse):
    with pytest.raises(PipelineError, match="not been written"):
        warehouse.table("gold", "absent").read()


def test_upsert_moves_rows_across_partitions_and_preserves_unaffected_folders(
    spark, table
):
    unaffected_folders = get_folders_for_dates(table, [WED])
    source_rows = [("a", TUE, None), ("e", TUE, 50), ("c", TUE, 30), ("f", WED, 6)]
    for _ in range(2):
        upsert(table, create_dataframe(spark, source_rows, FIELDS), ["id"])
        assert sorted(to_multiset(table.read()).elements()) == sorted(
            [*source_rows, ROWS[1], ROWS[3]]
        )
    assert get_folders_for_dates(table, [MON, None]) == []
    assert set(unaffected_folders) < set(table.folders())


def test_upsert_evolves_schema_with_new_columns(spark, table):
    upsert(
        table,
        create_dataframe(
            spark,
            [("new", "b", TUE)],
            {"note": "string", "id": "string", "day": "date"},
        ),
        ["id"],
    )
    assert {("b", None, "new"), ("c", 3, None), ("d", 4, None)} < set(
        to_multiset(table.read(), "id", "amount", "note")
    )


@pytest.mark.parametrize(
    ("rows", "fields", "error"),
    [
        ([("a", MON, 1), ("a", MON, 1)], FIELDS, AmbiguousKeyError),
        ([(None, MON, 1)], FIELDS, AmbiguousKeyError),
        ([("a", MON, 1)], FIELDS | {"amount": "smallint"}, SchemaError),
    ],
)
def test_upsert_rejects_invalid_source(spark, table, rows, fields, error):
    initial_version = table.version()
    with pytest.raises(error):
        upsert(table, create_dataframe(spark, rows, fields), ["id"])
    assert table.version() == initial_version


def test_upsert_latest_ignores_stale_updates(spark, table):
    upsert_latest(
        table,
        create_dataframe(spark, [("a", WED, 0), ("b", WED, 9)], FIELDS),
        ["id"],
        ["amount"],
    )
    assert set(to_multiset(table.read())) == {*ROWS, ("b", WED, 9)} - {ROWS[1]}


def test_incremental_refresh_applies_all_changes_since_last_refresh(
    spark, warehouse, table
):
    summary = warehouse.table("gold", "totals", ["day"])

    def refresh_summary():
        refresh_changed_dates(
            summary,
            table,
            lambda df: df.groupBy("day").agg(F.sum("amount").alias("total")),
        )

    refresh_summary()
    unaffected_folders = get_folders_for_dates(summary, [WED])
    upsert(table, create_dataframe(spark, [("a", TUE, 10)], FIELDS), ["id"])
    upsert(table, create_dataframe(spark, [("f", None, 1)], FIELDS), ["id"])
    refresh_summary()
    assert sorted(to_multiset(summary.read()).elements(), key=str) == [
        (None, 6),
        (TUE, 15),
        (WED, 4),
    ]
    assert get_folders_for_dates(summary, [WED]) == unaffected_folders
    refreshed_version = summary.version()
    refresh_summary()
    assert summary.version() == refreshed_version


def test_run_log_records_job_failures_and_suppresses_log_write_errors(
    spark, warehouse, tmp_path
):
    with pytest.raises(KeyError), warehouse.logged("run", "transform", "build"):
        raise KeyError("gone")
    (entry,) = warehouse.run_log.read().collect()
    assert (entry.status, entry.error_message) == ("failed", "KeyError: 'gone'")
    assert entry.started_at <= entry.ended_at

    (tmp_path / "a_file").touch()
    unwritable_log = Warehouse(spark, str(tmp_path / "a_file")).run_log
    assert not unwritable_log.add({"run_id": "run"})
    assert not unwritable_log.extend(warehouse.run_log.read())


def test_scratch_uses_shared_directory_and_deletes_only_its_own_files(spark):
    shared_dir = Path(new_shared_path(spark).removeprefix("file:")).parent
    retained_df = Scratch(spark).store(spark.range(3))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.store(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert shared_dir in scratch_file.parents
    assert not scratch_file.exists()
    assert retained_df.count() == 3
