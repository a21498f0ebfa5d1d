"""Tests for CSV, paginated JSON and database sources. All file contents, including malformed ones, are synthetic."""

import json
from dataclasses import replace

import pytest

from paystrata.entities import TRANSACTIONS
from paystrata.sources.api_pages import (
    PAGE_FIELDS,
    summarise_pages,
    unpack_records,
    resolve_pagination,
)
from tests.support import to_multiset, create_dataframe, march_timestamp, values

HEADER = "device_id,device_type,operating_system\n"


def pages(spark, *responses):
    rows = [
        (
            request,
            page,
            2,
            f"fetch-{day}",
            march_timestamp(day),
            body if isinstance(body, str | None) else json.dumps(body),
        )
        for request, page, day, body in responses
    ]
    return create_dataframe(spark, rows, PAGE_FIELDS)


def make_transaction_record(transaction_id, day):
    return dict.fromkeys(TRANSACTIONS.fields) | {
        "transaction_id": transaction_id,
        "transaction_timestamp": str(march_timestamp(day)),
    }


def test_pagination_checks_next_link_then_total_pages_then_page_size(spark):
    full_page = {"data": [{}, {}]}
    partial_page = {"data": [{}]}
    pages_df = pages(
        spark,
        (
            1,
            1,
            1,
            {"data": [], "links": {"next": "/2"}, "pagination": {"total_pages": 1}},
        ),
        (1, 2, 1, partial_page),
        (1, 3, 1, "<html>"),
        (2, 1, 1, full_page | {"pagination": {"page": 1, "total_pages": 1}}),
        (3, 1, 1, full_page),
        (3, 3, 1, partial_page),
        (4, 1, 1, partial_page),
        (4, 1, 2, '{"data": ['),
        (5, 1, 1, {"error": "busy"}),
        (6, 2, 1, partial_page),
        (7, 1, 1, '{"data":[{"transaction_id":"x"}]}],"x":[1'),
        (8, 1, 1, '{"data":[{"a":1,"a":2}],"links":"x"}'),
    )
    assert sorted(to_multiset(resolve_pagination(summarise_pages(pages_df)))) == [
        (1, "complete", 2, 1),
        (2, "complete", 1, 2),
        (3, "missing_page", 2, 2),
        (4, "bad_json", 1, 0),
        (5, "no_data", 1, 0),
        (6, "missing_page", 1, 0),
        (7, "bad_json", 1, 0),
        (8, "complete", 1, 1),
    ]


def test_malformed_record_does_not_invalidate_page(spark):
    data = [7, None, {"transaction_id": "a", "amount": "much", "cashback": 2}]
    records_df = unpack_records(pages(spark, (1, 1, 1, {"data": data})))
    assert set(
        to_multiset(records_df, "record_number", "transaction_id", "amount", "cashback")
    ) == {
        (1, None, None, None),
        (2, None, None, None),
        (3, "a", None, 2.0),
    }
