import pytest
from paystrata.errors import QualityError
from paystrata.operators.snapshot import SnapshotRule, take_snapshot
from paystrata.storage.table import Table
from tests.support import (
    to_multiset,
    patch_to_raise,
    create_dataframe,
    march_timestamp,
    values,
)

FIELDS = {"id": "string", "colour": "string", "changed": "timestamp_ntz"}
TIMESTAMP_RULE = SnapshotRule("id", changed_at="changed")


@pytest.fixture
def history(warehouse):
    return warehouse.table("history", "things", ["is_current"])


@pytest.fixture
def run(spark, history):
    def run_snapshot(rule, day, *source_rows):
        current_df = create_dataframe(
            spark,
            [
                (key, colour, changed_day and march_timestamp(changed_day))
                for key, colour, changed_day in source_rows
            ],
            FIELDS,
        )
        take_snapshot(history, current_df, rule, march_timestamp(day))
        versions = to_multiset(
            history.read(), "id", "valid_from", "valid_to", "colour"
        ).elements()
        return sorted(
            (key, start.day, end and end.day, colour)
            for key, start, end, colour in versions
        )

    return run_snapshot


def test_creates_new_version_only_when_timestamp_advances(run, history):
    run(
        TIMESTAMP_RULE,
        5,
        ("same", "red", 2),
        ("stale", "red", 2),
        ("touched", "red", 2),
        ("gone", "red", 2),
    )
    initial_scd_ids = set(to_multiset(history.read(), "scd_id"))
    second_batch = [
        ("same", "blue", 2),
        ("stale", "blue", 1),
        ("touched", "red", 6),
        ("undated", "red", None),
    ]
    expected = [(key, 2, None, "red") for key in ("gone", "same", "stale")]
    expected += [("touched", 2, 6, "red"), ("touched", 6, None, "red")]
    assert run(TIMESTAMP_RULE, 8, *second_batch) == expected
    closed_version_folders = history.folders(
        lambda folder: folder.partition == ("false",)
    )
    assert run(TIMESTAMP_RULE, 8, *second_batch) == expected
    assert initial_scd_ids < set(to_multiset(history.read(), "scd_id"))
    assert closed_version_folders and set(closed_version_folders) < set(
        history.folders()
    )


def test_change_detection_is_null_safe_and_missing_keys_leave_validity_gaps(run):
    rule = SnapshotRule("id", tracked=("colour",), closes_missing=True)
    run(rule, 1, ("a", None, 1), ("b", None, 1), ("c", "red", 1))
    run(rule, 2, ("a", None, 2), ("b", "", 1))
    for _ in range(2):
        assert run(rule, 3, ("a", None, 2), ("b", "", 1), ("c", "red", 1)) == [
            ("a", 1, None, None),
            ("b", 1, 2, None),
            ("b", 2, None, ""),
            ("c", 1, 2, "red"),
            ("c", 3, None, "red"),
        ]


def test_reinserted_key_does_not_overlap_its_closed_version(run):
    rule = SnapshotRule("id", changed_at="changed", closes_missing=True)
    run(rule, 2, ("a", "red", 1), ("b", "red", 1))
    run(rule, 5)
    assert run(rule, 9, ("a", "blue", 3), ("b", "blue", 7)) == [
        ("a", 1, 5, "red"),
        ("a", 5, None, "blue"),
        ("b", 1, 5, "red"),
        ("b", 7, None, "blue"),
    ]


def test_invalid_or_interrupted_snapshot_leaves_history_unchanged(run, history):
    run(TIMESTAMP_RULE, 2, ("a", "red", 1))
    initial_version = history.version()
    with pytest.raises(QualityError, match="without a key"):
        run(TIMESTAMP_RULE, 4, (None, "red", 3))
    with pytest.raises(QualityError, match="overlapping"):
        run(TIMESTAMP_RULE, 4, ("b", "red", 2), ("b", "blue", 3))
    with patch_to_raise(Table, "publish"), pytest.raises(OSError):
        run(TIMESTAMP_RULE, 4, ("a", "blue", 3))
    assert history.version() == initial_version
    assert history.read().count() == 1


def test_rule_requires_exactly_one_change_detection_strategy():
    for kwargs in ({}, {"changed_at": "changed", "tracked": ("colour",)}):
        with pytest.raises(ValueError):
            SnapshotRule("id", **kwargs)
