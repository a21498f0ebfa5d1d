from datetime import timedelta

import pytest

from paystrata.entities import TRANSACTIONS
from paystrata.observability.runs import INVOCATION_FIELDS, roll_up_results
from paystrata.quality.landed import compute_freshness
from paystrata.quality.star import (
    find_multiple_current_versions,
    find_fanout_transactions,
)
from tests.support import (
    to_multiset,
    make_landed_row,
    create_dataframe,
    create_landed_df,
    march_timestamp,
    values,
)


@pytest.fixture
def models(spark):
    versions = [
        (1, "a", "red", march_timestamp(1), None),
        (2, "a", "Red", march_timestamp(2), None),
        (3, "a", None, march_timestamp(3), march_timestamp(4)),
        (4, "b", "red", march_timestamp(1), march_timestamp(2)),
        (5, "b", "red", march_timestamp(2), None),
        (6, None, "red", march_timestamp(1), None),
        (7, None, "red", march_timestamp(1), None),
    ]
    validity_fields = {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"}
    fields = {"row": "int", "id": "string", "colour": "string", **validity_fields}
    history_df = create_dataframe(spark, versions, fields).selectExpr(
        "*", "valid_to is null as is_current"
    )
    return {
        "things": history_df,
        "known": create_dataframe(spark, [("a",), ("a",), (None,)], {"id": "string"}),
    }


def test_age_equal_to_freshness_threshold_is_not_a_breach(spark):
    landed_df = create_landed_df(
        spark, TRANSACTIONS, [make_landed_row(TRANSACTIONS, None, loaded=2)]
    )
    report = compute_freshness(
        landed_df,
        [march_timestamp(day) for day in (1, 2, 3, 3.5, 4, 4.5)],
        warn_hours=24,
        error_hours=48,
    )
    statuses = [row.status for row in report.orderBy("checked_at").collect()]
    assert statuses == ["error", "pass", "pass", "warn", "warn", "error"]


def test_reports_join_fanout_and_multiple_current_versions(spark, models):
    history_df = models["things"].withColumnRenamed("id", "wallet_id")
    payments = [
        make_landed_row(
            TRANSACTIONS,
            f"{wallet}{day}",
            wallet_id=wallet,
            transaction_timestamp=march_timestamp(day),
        )
        for wallet in ("a", "b", None)
        for day in (1, 2, 3)
    ]
    fanout_df = find_fanout_transactions(
        create_landed_df(spark, TRANSACTIONS, payments), history_df, "wallet_id"
    )
    assert set(to_multiset(fanout_df)) == {
        ("a2", "a", 2, march_timestamp(1), march_timestamp(2)),
        ("a3", "a", 3, march_timestamp(1), march_timestamp(3)),
    }
    duplicated_df = history_df.union(history_df.filter("row in (1, 5)")).dropna(
        subset="wallet_id"
    )
    assert set(
        to_multiset(find_multiple_current_versions(duplicated_df, "wallet_id"))
    ) == {("b", 2, 3, march_timestamp(2))}


def test_ended_at_is_null_when_execution_time_overflows_or_is_nan(spark):
    durations = [1.5, 2e11, 9.223e12, 1e300, float("nan")]
    invocation = {
        "started_at": march_timestamp(1),
        "results": [
            {"status": "fail", "execution_time": duration} for duration in durations
        ],
    }
    details_df = roll_up_results(
        create_dataframe(spark, [invocation], INVOCATION_FIELDS)
    ).filter("result_number > 0")
    assert values(details_df, "ended_at") == [None] * 3 + [
        march_timestamp(1) + timedelta(seconds=duration) for duration in durations[:2]
    ]
