from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystrata.functions.conversions import cast_value, parse_json_object
from paystrata.functions.times import (
    HOUR,
    Period,
    micros_between,
    is_in_days,
    time_literal,
)
from tests.support import create_dataframe, march_timestamp, values

CONVERSION_CASES = {
    ("string", "timestamp_ntz"): {
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        " 03/10/2024 02:30 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-07": datetime(2024, 3, 7),
        "2024-03-07 09:05:31": datetime(2024, 3, 7, 9, 5, 31),
        "2024-03-07T09:05Z": datetime(2024, 3, 7, 9, 5),
        "2024-03-07T09:05:31.123Z": datetime(2024, 3, 7, 9, 5, 31, 123000),
        "2024-03-07T09:05:31.1234567": datetime(2024, 3, 7, 9, 5, 31, 123456),
        "2024-03-07T01:00:00+05:30": datetime(2024, 3, 6, 19, 30),
        "2024-03-07T23:45-0030": datetime(2024, 3, 8, 0, 15),
        "2024-03-07 09:00:00.5-08": datetime(2024, 3, 7, 17, 0, 0, 500000),
        **dict.fromkeys(
            [
                None,
                "",
                "now",
                "2024",
                "2024-03",
                "9:05",
                "3/7/2024",
                "25/3/2024 9:05",
                "2/30/2024 9:05",
            ]
            + [
                "3/7/24 9:05",
                "3/7/2024 24:00",
                "0000-00-00 00:00:00",
                "0000-01-01",
                "2024-03-07\n",
                "2024-03-07 x",
            ]
        ),
    },
    ("string", "date"): {
        "2/29/2024": date(2024, 2, 29),
        " 2024-03-07 ": date(2024, 3, 7),
        **dict.fromkeys(
            [
                None,
                "",
                "unknown",
                "2/29/2023",
                "31/12/2023",
                "2024-3-7",
                "2024-03-07 09:05",
                "0000-00-00",
            ]
        ),
    },
    ("string", "boolean"): {
        **dict.fromkeys(["true", " T ", "Yes", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", " no", "N", "0"], False),
        **dict.fromkeys([None, "", "2", "maybe", "on"]),
    },
    ("double", "decimal(18,2)"): {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        9999999999999998.0: Decimal("9999999999999998.00"),
        **dict.fromkeys([None, 1e16, float("nan"), float("-inf")]),
    },
    ("double", "decimal(3,2)"): {9.994: Decimal("9.99"), 9.995: None},
    ("timestamp", "timestamp_ntz"): {
        datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc): datetime(2024, 3, 10, 2, 30)
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("types", CONVERSION_CASES, ids=" to ".join)
def test_cast_value_converts_or_returns_null(spark, settings, types, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    df = create_dataframe(
        spark,
        list(enumerate(CONVERSION_CASES[types])),
        {"place": "int", "value": types[0]},
    ).orderBy("place")
    converted = [
        value for (value,) in df.select(cast_value(F.col("value"), *types)).collect()
    ]
    assert dict(zip(CONVERSION_CASES[types], converted)) == CONVERSION_CASES[types]


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]} ']
    invalid = [
        None,
        "",
        "[]",
        "1",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        "null",
        '""',
        "[{}]",
        "{},{}",
        '{},"b":1',
        '{"a": 1,}',
        '{"b": [1 2]}',
        '{"b": "\n"}',
    ]
    valid += ['{"a": 1, "a": 2}', '{"b": {"c": 1, "c": 2}, "a": "word"}']
    invalid += [
        '{"a": 1}],"x":[1',
        '{"a": 1}]}',
        '{"b": 1, "b": 2, "a": "word",}',
        '{"b": 1, "b": 2, "a": []} x',
    ]
    df = create_dataframe(
        spark, [(text,) for text in valid + invalid], {"text": "string"}
    )
    assert values(
        df.filter(parse_json_object(F.col("text"), "a double").isNotNull()), "text"
    ) == sorted(valid)


def test_durations_ignore_session_time_zone(spark):
    elapsed = micros_between(
        time_literal(datetime(2024, 3, 10, 1)),
        time_literal(datetime(2024, 3, 10, 2, 30)),
    )
    assert spark.range(1).select(elapsed / HOUR).first()[0] == 1.5


@pytest.mark.parametrize(
    ("period", "days"),
    [
        (Period(), [None, 1, 1.5, 2, 3]),
        (Period.after(None), [None, 1, 1.5, 2, 3]),
        (Period.after(march_timestamp(1.5)), [2, 3]),
        (Period(march_timestamp(1), march_timestamp(2)), [1, 1.5]),
        (Period(march_timestamp(2), march_timestamp(2)), []),
        (Period.days(date(2024, 3, 1)), [1, 1.5]),
        (Period.days(date(2024, 3, 1), date(2024, 3, 2)), [1, 1.5, 2]),
    ],
)
def test_periods_are_half_open(spark, period, days):
    rows = [(day, day and march_timestamp(day)) for day in (None, 1, 1.5, 2, 3)]
    df = create_dataframe(spark, rows, {"day": "double", "at": "timestamp_ntz"})
    assert values(df.filter(period.holds(F.col("at"))), "day") == days


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(march_timestamp(2), march_timestamp(1))


@pytest.mark.parametrize(
    "days", [set(), {None}, {date(2024, 3, 1)}, {None, date(2024, 3, 2)}]
)
def test_is_in_days_is_null_safe(spark, days):
    df = create_dataframe(
        spark, [(None,), (date(2024, 3, 1),), (date(2024, 3, 2),)], {"day": "date"}
    )
    assert all(
        is_match == (day in days)
        for day, is_match in df.select("day", is_in_days(F.col("day"), days)).collect()
    )
