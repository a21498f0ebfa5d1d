"""Tests for shuffle volume and write amplification when building and updating the warehouse."""

from unittest.mock import patch

import pytest
from paystrata.operators.latest import latest_per_key
from paystrata.operators.merge import TableChanges, DeferredUpserts, upsert
from paystrata.plans.fact import fact_table, fact_transactions
from paystrata.plans.maintenance import compact
from paystrata.quality.staged import check_orphan_references
from paystrata.storage.warehouse import Warehouse
from tests.support import to_multiset, count_shuffled_rows


def generate_payments(spark, start, end, amount_expr):
    return spark.range(start, end).selectExpr(
        "id", "date'2024-03-01' + int(id / 1000) as day", f"{amount_expr} as amount"
    )


def test_upsert_publishes_new_partitions_without_rewriting(spark, warehouse):
    table = warehouse.table("gold", "payments", ["day"]).overwrite(
        generate_payments(spark, 0, 1_000, 1)
    )
    upsert(table, generate_payments(spark, 990, 3_000, "if(id = 990, 1, 2)"), ["id"])
    write_ids = {folder.partition[0]: folder.values[0] for folder in table.folders()}
    assert (
        len(table.folders()) == 3
        and write_ids["2024-03-01"]
        != write_ids["2024-03-02"]
        == write_ids["2024-03-03"]
    )
    assert to_multiset(table.read()) == to_multiset(
        generate_payments(spark, 0, 3_000, "if(id <= 990, 1, 2)")
    )


def test_upsert_does_not_shuffle_unchanged_rows_in_partition(spark, warehouse):
    table = warehouse.table("gold", "payments", ["day"]).overwrite(
        generate_payments(spark, 0, 5_000, 1)
    )
    updates_df = generate_payments(spark, 0, 5_000, 2).filter("id % 1000 = 0")
    deletes_df = spark.range(1, 2)
    assert (
        count_shuffled_rows(
            spark, lambda: upsert(table, updates_df, ["id"], deletes_df)
        )
        < 500
    )
    assert to_multiset(table.read()) == to_multiset(
        generate_payments(spark, 0, 5_000, "if(id % 1000 = 0, 2, 1)").filter("id <> 1")
    )


def test_change_detection_skips_row_comparison_for_new_partitions(spark, warehouse):
    table = warehouse.table("gold", "payments", ["day"]).overwrite(
        generate_payments(spark, 0, 10, "int(id)")
    )
    base_version = table.version()
    upsert(
        table,
        generate_payments(spark, 3, 4, 30).union(
            generate_payments(spark, 1_000, 4_000, 40)
        ),
        ["id"],
    )
    changed_df = TableChanges(base_version, table.version()).values_touched(
        table, "amount"
    )
    amounts = set()
    assert (
        count_shuffled_rows(
            spark, lambda: amounts.update(amount for (amount,) in changed_df.collect())
        )
        < 100
    )
    assert amounts == {3, 30, 40}


def test_max_partition_bytes_is_capped_unless_already_configured(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    Warehouse(session, str(tmp_path))
    assert session.conf.get(conf_key) == str(16 << 20)
    session.conf.set(conf_key, "1g")
    Warehouse(session, str(tmp_path))
    assert session.conf.get(conf_key) == "1g"


PAYMENT_COUNT = 3_000


def test_partitions_that_fit_one_file_are_compacted_without_shuffle(spark, warehouse):
    table = warehouse.table("gold", "payments", ["day"])
    payments_df = generate_payments(spark, 0, 3_000, 1)
    for batch in range(2):
        table.append(payments_df.filter(f"id % 2 = {batch}"))
    assert count_shuffled_rows(spark, lambda: compact(table, ["id"])) == 0
    assert len(table.read().inputFiles()) == 3 and to_multiset(
        table.read()
    ) == to_multiset(payments_df)


def test_deferred_upserts_rank_only_duplicate_keys(spark, warehouse):
    upserts = DeferredUpserts(
        *(warehouse.table("state", name) for name in ("settled", "pending")),
        ["id"],
        ["amount"],
    )
    upserts.add(generate_payments(spark, 0, 3_000, 1), "first")
    upserts.add(generate_payments(spark, 0, 5, 2), "second")
    with patch(
        "paystrata.operators.latest.latest_per_key", wraps=latest_per_key
    ) as latest_per_key_spy:
        assert to_multiset(upserts.read()) == to_multiset(
            generate_payments(spark, 0, 3_000, "if(id < 5, 2, 1)")
        )
    assert latest_per_key_spy.call_args.args[0].count() == 10


def test_hexadecimal_keys_are_stored_compressed(spark, warehouse):
    columns = "md5(string(id)) as wallet_sk", "date'2024-03-01' as transaction_date"
    keys_df = spark.range(20_000, numPartitions=1).selectExpr(*columns)
    _, size_bytes = fact_table(warehouse).overwrite(keys_df).data.usage()
    assert size_bytes < 20_000 * 22
