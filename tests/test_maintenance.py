import os
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paystrata.functions.times import utc_now
from paystrata.plans.maintenance import (
    RETENTION,
    compact,
    publish_purge_list,
    find_stale_files,
)
from paystrata.storage.table import Table
from tests.support import to_multiset, patch_to_raise, values


@pytest.fixture
def table(spark, warehouse):
    """Build a table from six appends, each adding one file to a large date partition and one to the null partition."""
    table = warehouse.table("gold", "payments", ["day"])
    columns = "md5(string(id)) as id", "if(id < 60, null, date'2024-03-01') as day"
    for offset in range(6):
        table.append(spark.range(offset, 6_000, 6).selectExpr(*columns))
    return table


def get_data_files(table):
    return {Path(uri.removeprefix("file://")) for uri in table.read().inputFiles()}


def test_compaction_preserves_rows_in_fewer_files_with_disjoint_key_ranges(table):
    rows = to_multiset(table.read())
    with patch_to_raise(Table, "publish"), pytest.raises(OSError):
        compact(table, ["id"], file_bytes=80_000)
    assert (len(get_data_files(table)), to_multiset(table.read())) == (12, rows)

    compact(table, ["id"], file_bytes=80_000)
    assert (len(get_data_files(table)), to_multiset(table.read())) == (4, rows)
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in get_data_files(table)
        if "2024" in path.parent.name
    )
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert all(left[-1] < right[0] for left, right in pairwise(ids_per_file))

    compacted_version = table.version()
    compact(table, ["id"], file_bytes=80_000)
    assert table.version() == compacted_version


def test_compaction_sorts_oversized_files_and_leaves_no_orphan_files(table):
    rows = to_multiset(table.read())
    superseded_files = get_data_files(table)
    compact(table, ["id"], file_bytes=500)
    assert to_multiset(table.read()) == rows and len(get_data_files(table)) <= len(
        superseded_files
    )
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in get_data_files(table)
        if "2024" in path.parent.name
    )
    assert sum(ids_per_file, []) == sorted(key for key, day in rows if day)
    assert set(
        Path(table.data.path).rglob("*.parquet")
    ) == superseded_files | get_data_files(table)


def test_file_is_stale_only_when_unreferenced_for_retention_period(warehouse, table):
    superseded_files = get_data_files(table)
    compact(table, ["id"])
    for path in superseded_files | get_data_files(table):
        os.utime(path, (0, 0))
    assert find_stale_files(table, utc_now()).isEmpty()

    purge_list_df = publish_purge_list(
        warehouse, utc_now() + RETENTION + timedelta(seconds=1)
    )
    assert {
        Path(path.removeprefix("file:")) for path in values(purge_list_df, "path")
    } == superseded_files
    assert all(path.exists() for path in superseded_files)
