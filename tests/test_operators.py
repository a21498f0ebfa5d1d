"""Tests for the generic operators against brute-force results, with and without skew handling."""

from collections import Counter, namedtuple
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from paystrata.errors import SchemaError
from paystrata.functions.times import END_OF_TIME
from paystrata.operators.components import connected_components
from paystrata.operators.latest import latest_per_key
from paystrata.operators.quarantine import split_on_null_keys
from paystrata.operators.reconcile import reconcile
from paystrata.operators.schema import enforce_schema, require_columns, merge_schemas
from paystrata.operators.skew import (
    UNSLICED,
    Salt,
    compute_salt,
    compute_time_slices,
    salted_lookup_join,
)
from paystrata.operators.temporal import (
    join_parent_windows,
    point_in_time_join,
    count_overlaps,
    find_overlapping_pairs,
    build_validity_windows,
)
from tests.support import (
    to_multiset,
    create_dataframe,
    march_timestamp,
    get_executed_plan,
    values,
)

HISTORY_FIELDS = {
    "key": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "version": "int",
}
EVENT_FIELDS = {"event": "int", "key": "string", "at": "timestamp_ntz"}
SKEWED_KEYS = ["busy"] * 8 + ["a", "b", "", None]
Span = namedtuple("Span", "start label key end")

pytestmark = pytest.mark.usefixtures("small_keys_are_busy")


@pytest.fixture(params=["whole", "sliced"])
def slicing(request):
    def get_slices(df, key, timestamp_col):
        slices = compute_time_slices(df, key, timestamp_col)
        assert slices
        return slices if request.param == "sliced" else UNSLICED

    return get_slices


def generate_edge_case_history() -> list[tuple]:
    """Generate overlapping, adjacent, same-start, zero-length, inverted and open-ended validity windows."""
    rng, rows = Random(1), []
    for version in range(60):
        start = rng.randrange(1, 30)
        length = rng.choice([None, -1, 0, 1, 1, 2, 9])
        rows.append(
            (
                rng.choice(SKEWED_KEYS),
                march_timestamp(start),
                None if length is None else march_timestamp(start + length),
                version,
            )
        )
    return rows


def generate_random_events() -> list[tuple]:
    rng = Random(2)
    timestamps = [
        None,
        march_timestamp(-9000),
        march_timestamp(9000),
        *(march_timestamp(half_days / 2) for half_days in range(70)),
    ]
    return [
        (event_id, rng.choice([*SKEWED_KEYS, "unknown"]), rng.choice(timestamps))
        for event_id in range(300)
    ]


def test_latest_per_key_breaks_ties_deterministically(spark):
    rng = Random(3)
    rows = [tuple(rng.choice([None, 1, 2]) for _ in range(4)) for _ in range(40)]
    df = create_dataframe(spark, rows, dict.fromkeys(["key", "a", "b", "seen"], "int"))

    def get_latest_row(key):
        return max(
            (row for row in rows if row[0] == key),
            key=lambda row: [row[index] or 0 for index in (3, 1, 2)],
        )

    expected = Counter(map(get_latest_row, (None, 1, 2)))
    assert (
        to_multiset(latest_per_key(df.union(df).repartition(5), ["key"], ["seen"]))
        == expected
    )
    assert to_multiset(latest_per_key(df, ["key"], ["seen"], ["a", "key"])) == Counter(
        (row[1], row[0]) for row in expected
    )


def test_latest_per_key_reduces_before_shuffle_and_prunes_unused_columns(
    spark, tmp_path
):
    df = create_dataframe(
        spark, [(1, 2, 3, 4)], dict.fromkeys(["key", "wanted", "unused", "seen"], "int")
    )
    df.write.parquet(f"{tmp_path}/t")
    plan = get_executed_plan(
        latest_per_key(
            spark.read.parquet(f"{tmp_path}/t"), ["key"], ["seen"], ["wanted"]
        )
    )
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.split("Exchange")[1]
    assert "unused" not in plan


def test_point_in_time_join_matches_windows_valid_at_event_time(spark, slicing):
    history = generate_edge_case_history()
    events = generate_random_events()
    expected = Counter()
    for event_id, key, event_time in events:
        key_history = [row for row in history if key is not None and row[0] == key]
        matched_versions = [
            version
            for _, start, end, version in key_history
            if event_time and start <= event_time < (end or END_OF_TIME)
        ]
        expected.update((event_id, version) for version in matched_versions or [None])
    events_df = create_dataframe(spark, events, EVENT_FIELDS)
    windows_df = build_validity_windows(
        create_dataframe(spark, history, HISTORY_FIELDS), "key", "version"
    )
    assert (
        to_multiset(
            point_in_time_join(
                events_df, windows_df, "key", "at", slicing(events_df, "key", "at")
            ),
            "event",
            "version",
        )
        == expected
    )


def test_backdating_affects_only_first_version_and_never_delays_start(spark):
    rows = [
        ("a", march_timestamp(5), march_timestamp(7), 1, march_timestamp(2)),
        ("a", march_timestamp(7), None, 2, march_timestamp(1)),
        ("b", march_timestamp(5), None, 3, march_timestamp(6)),
        ("c", march_timestamp(5), None, 4, None),
    ]
    windows_df = build_validity_windows(
        create_dataframe(spark, rows, HISTORY_FIELDS | {"born": "timestamp_ntz"}),
        "key",
        "version",
        born_at="born",
    )
    assert dict(windows_df.select("version", "starts").collect()) == {
        1: march_timestamp(2),
        2: march_timestamp(7),
        3: march_timestamp(5),
        4: march_timestamp(5),
    }


@pytest.mark.parametrize(
    "salt", [Salt(), Salt({"p": 7, None: 3})], ids=["plain", "salted"]
)
def test_join_parent_windows_matches_two_point_in_time_joins(spark, salt):
    intervals = [
        ("busy", 1, 9, "p"),
        ("busy", 9, 14, None),
        ("busy", 16, 20, "gone"),
        ("busy", 20, None, "p"),
    ]
    intervals += [("a", 2, 33, "q")]
    rows = [
        (key, march_timestamp(start), end and march_timestamp(end), start, owner)
        for key, start, end, owner in intervals
    ]
    child_df = build_validity_windows(
        create_dataframe(spark, rows, HISTORY_FIELDS | {"owner": "string"}),
        "key",
        "version",
        "owner",
    )
    intervals = [("p", 3, 5), ("p", 5, 6), ("p", 8, 25), ("q", 1, None)]
    owners_df = create_dataframe(
        spark,
        [
            (key, march_timestamp(start), end and march_timestamp(end), start)
            for key, start, end in intervals
        ],
        HISTORY_FIELDS,
    )
    parent_df = build_validity_windows(
        owners_df.toDF("owner", "valid_from", "valid_to", "owner_version"),
        "owner",
        "owner_version",
    )

    events_df = create_dataframe(spark, generate_random_events(), EVENT_FIELDS)
    columns = ("event", "version", "owner", "owner_version")
    expected_df = point_in_time_join(
        point_in_time_join(events_df, child_df, "key", "at"), parent_df, "owner", "at"
    )
    actual_df = point_in_time_join(
        events_df,
        join_parent_windows(child_df, parent_df, "owner", "key", salt),
        "key",
        "at",
    )
    assert to_multiset(actual_df, *columns) == to_multiset(expected_df, *columns)


def test_overlaps_are_counted_and_listed(spark, slicing):
    windows = sorted(
        Span(start, version, key, end or END_OF_TIME)
        for key, start, end, version in generate_edge_case_history()
    )
    pairs = [(a, b) for a, b in combinations(windows, 2) if a.key == b.key is not None]
    history_df = create_dataframe(spark, generate_edge_case_history(), HISTORY_FIELDS)
    slices = slicing(history_df, "key", "valid_from")
    expected_counts = Counter(a.key for a, b in pairs if b.start < min(a.end, b.end))
    assert dict(count_overlaps(history_df, "key", slices).collect()) == expected_counts
    expected_pairs = Counter(
        (a.key, a.label, a.start, a.end, b.start, b.end, a.start == b.start)
        for a, b in pairs
        if a.end > b.start or a.start == b.start
    )
    assert (
        to_multiset(find_overlapping_pairs(history_df, "key", "version", slices))
        == expected_pairs
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    events_df = create_dataframe(spark, generate_random_events(), EVENT_FIELDS)
    lookup_df = create_dataframe(
        spark,
        [("busy", 1), ("a", 2), ("a", 3), (None, 4)],
        {"key": "string", "label": "int"},
    )
    salted_df = salted_lookup_join(events_df, lookup_df, ["key"], "event", how)
    assert to_multiset(salted_df) == to_multiset(
        events_df.join(lookup_df, "key", how), *salted_df.columns
    )


def test_time_slicing_and_salting_split_hot_key_into_small_buckets(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "case id % 3 when 0 then 'busy' when 1 then string(id) end as key",
        "timestamp_ntz'2024-03-01' + make_dt_interval(0, 0, 0, id / 1000) as at",
    )
    for bucket in (
        compute_time_slices(df, "key", "at").of("key", "at"),
        compute_salt(df, "key").of("key", "id"),
    ):
        assert df.groupBy("key", bucket).count().agg(F.max("count")).first()[0] < 100


def test_connected_components_handles_large_chain_and_star_graphs(spark):
    chain = Random(5).sample(range(100), 100)
    edges = [*pairwise(chain), *((299, leaf) for leaf in range(200, 299))]
    edges += [(300, 300), (301, 302), (302, 301), (303, None)]
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys(range(201, 300), 200)
        | {302: 301}
    )
    assert to_multiset(
        connected_components(create_dataframe(spark, edges, {"a": "int", "b": "int"}))
    ) == Counter(expected.items())


@pytest.mark.parametrize(
    ("keys", "rejected"), [(["a"], [2]), (["a", "b"], [2, 3]), (["a", "absent"], [])]
)
def test_row_is_rejected_when_any_key_is_null(spark, keys, rejected):
    df = create_dataframe(
        spark,
        [(1, "", " "), (2, None, "x"), (3, "x", None)],
        {"row": "int", "a": "string", "b": "string"},
    )
    valid_ids, quarantined_ids = (
        values(split_df, "row") for split_df in split_on_null_keys(df, keys)
    )
    assert (quarantined_ids, sorted(valid_ids + quarantined_ids)) == (
        rejected,
        [1, 2, 3],
    )


def test_reconcile_reports_missing_and_duplicate_rows(spark):
    def create_counts_df(count_col, **counts):
        return create_dataframe(
            spark, list(counts.items()), {"run": "string", count_col: "bigint"}
        )

    quarantined_df = create_dataframe(
        spark, [("even",)] * 3 + [("lost",)] * 5, {"run": "string"}
    )
    extracted_df = create_counts_df("extracted_count", even=100, lost=500)
    written_df = create_counts_df("written_count", even=97, lost=480, extra=2)
    gaps = to_multiset(
        reconcile(extracted_df, written_df, quarantined_df, ["run"]),
        "run",
        "unexplained_gap",
        "matched",
    )
    assert set(gaps) == {("even", 0, True), ("lost", 15, False), ("extra", -2, False)}


def test_schema_errors_identify_invalid_columns(spark):
    df = create_dataframe(spark, [], {"a": "int", "b": "string"})
    assert enforce_schema(df, {"b": "string", "a": "int"}, "model").columns == [
        "b",
        "a",
    ]
    error_pattern = "a is int but should be bigint; c is missing .*; b is string but should be absent"
    with pytest.raises(SchemaError, match=error_pattern):
        enforce_schema(df, {"a": "bigint", "c": "date"}, "model")
    require_columns(df.columns, ["a"], "extract")
    with pytest.raises(SchemaError, match="x, y$"):
        require_columns(df.columns, ["x", "a", "y"], "extract")
    with pytest.raises(SchemaError):
        merge_schemas({"a": "int"}, {"A": "int"})
