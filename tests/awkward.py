"""Generate a small dataset dense in edge cases: ties, nulls, duplicates and boundary timestamps.

All values, including the names, addresses and malformed JSON, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from paystrata.entities import (
    CUSTOMERS,
    DEVICES,
    MERCHANTS,
    PAYMENT_METHODS,
    TRANSACTIONS,
    WALLETS,
    Entity,
)

_DAYS = [
    "02-03",
    "02-10",
    "02-15",
    "02-20",
    "02-27",
    "03-01",
    "03-09",
    "03-11",
    "03-12",
    "03-15",
    "03-25",
    "03-28",
]
TIMESTAMPS = sorted(
    [datetime.fromisoformat(f"2024-{day}") for day in _DAYS]
    + [
        datetime(2024, 2, 24, 12),
        datetime(2024, 2, 29, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
    ]
)
LOAD_TIMES = [*TIMESTAMPS[::2], datetime(2024, 3, 1), datetime(2024, 4, 1)]

_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -0.005,
    1.005,
    2.675,
    4.125,
    9.995,
    12.5,
    -40.0,
    1e16,
    1e-7,
]
_UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "13/13/2024 9:05",
    "2024-02-30",
    "2024-03",
    "2024-03-07 25:00:00",
]
_TEXTS = [
    None,
    "",
    "NA",
    "Avel",
    "avel",
    " Avel",
    "Åvel",
    'a, "b" \\ c\r\nd',
    "\U0001d4d0",
    "Ａ",
]
_CHOICES = {
    "status": ["Success", "Success", "Failed", "Reversed", "success", None],
    "currency": ["QAA", "QAA", "QBB", None],
    "fraud_flag": ["true", " No ", "0", "Y", "maybe", "", None],
    "risk_level": ["Low", "High", "high", None],
    "kyc_status": ["Verified", "Pending", "", None],
    "wallet_status": ["Active", "Active", "Closed", "closed", None],
    "wallet_type": ["Basic", "Basic", "Basic", None],
    "email": [
        " Ann@Example.test",
        "ann@example.test",
        "ÉVA@example.test",
        "",
        " ",
        None,
        None,
        None,
    ],
    "phone": ["+999 1", "+999 2", "ann@example.test", "", None, None, None],
}
_ID_COUNTS = {
    "transaction_id": 150,
    "wallet_id": 14,
    "customer_id": 10,
    "merchant_id": 7,
    "device_id": 3,
    "payment_method_id": 3,
}


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    return rng.choice(
        [
            f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:{timestamp:%M}",
            f" {timestamp} ",
            timestamp.isoformat(),
            f"{timestamp.isoformat(timespec='milliseconds')}Z",
            f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
            timestamp.date().isoformat(),
            rng.choice(_UNPARSEABLE_TIMESTAMPS),
        ]
    )


def _random_value(rng: Random, entity: Entity, column: str):
    staged_type = entity.staged_fields[column]
    if column in _ID_COUNTS:
        id_number = rng.randrange(-1, _ID_COUNTS[column] + (column != entity.key))
        return (
            None
            if id_number < 0 or rng.random() < 0.03
            else f"{column[0]}{id_number}" if id_number else ""
        )
    if column in _CHOICES:
        return rng.choice(_CHOICES[column])
    if entity.fields[column] == "timestamp_ntz":
        return rng.choice([*TIMESTAMPS, None])
    if staged_type == "timestamp_ntz":
        return _random_timestamp_string(rng, rng.choice(TIMESTAMPS))
    if staged_type == "date":
        return rng.choice(
            ["3/7/2020", " 2020-03-07", "12/31/1999", *_UNPARSEABLE_TIMESTAMPS]
        )
    return rng.choice(
        {"double": _NUMBERS, "int": [None, 0, 7], "string": _TEXTS}[
            entity.fields[column]
        ]
    )


def _random_record(rng: Random, entity: Entity) -> dict:
    return {column: _random_value(rng, entity, column) for column in entity.fields}


def _random_deliveries(rng: Random, entity: Entity, count: int) -> list[dict]:
    """Generate landing rows for an entity.

    Most rows copy the previous row for their key with at most two changes, so that ties span many columns.
    """
    rows, previous_by_key = [], {}
    for _ in range(count):
        record = _random_record(rng, entity)
        if record[entity.key] in previous_by_key:
            changed_columns = rng.sample(list(entity.fields), rng.choice([0, 0, 1]))
            changed_columns += (
                [entity.mark_column]
                if entity.mark_column and rng.random() < 0.6
                else []
            )
            record = previous_by_key[record[entity.key]] | {
                column: record[column] for column in changed_columns
            }
        previous_by_key[record[entity.key]] = record
        load_index = rng.randrange(len(LOAD_TIMES))
        source = (
            rng.choice(["postgres", "postgres", "api", "API"])
            if entity is TRANSACTIONS
            else None
        )
        metadata = {
            "ingested_at": LOAD_TIMES[load_index],
            "source_system": source or entity.source_system,
            "batch_id": _batch_id(load_index),
        }
        rows += [record | metadata] * rng.choice([1, 1, 1, 2])
    return rows


def _batch_id(load_index: int) -> str:
    return (
        ["007", "run 2024/03=1%", "Run:é*"][load_index]
        if load_index < 3
        else f"run-{load_index}"
    )


def _random_json_record(rng: Random) -> dict:
    record = _random_record(rng, TRANSACTIONS) | {
        "transaction_timestamp": _random_timestamp_string(rng, rng.choice(TIMESTAMPS))
    }
    record |= rng.choice(
        [{}, {}, {"channel": None}, {"Amount": 1, "extra": {"nested": [1]}}]
    )
    json_safe_record = {
        column: value
        for column, value in record.items()
        if str(value) not in ("nan", "inf")
    }
    return rng.choice([json_safe_record] * 9 + [{}])


def _random_response_body(rng: Random, page: int, last_page: int) -> str | None:
    has_next_page = page < last_page
    data = [
        _random_json_record(rng)
        for _ in range(3 if has_next_page else rng.randrange(3))
    ]
    pagination = rng.choice(
        [
            {},
            {
                "links": {
                    "next": (
                        f"/page/{page + 1}"
                        if has_next_page
                        else rng.choice(["", None, 2])
                    )
                }
            },
            {"pagination": {"total_pages": last_page}, "links": None},
            {
                "pagination": {"page": page + 10, "total_pages": last_page + 10},
                "links": {},
            },
            {"pagination": {"page": page, "total_pages": None}},
        ]
    )
    valid_body = json.dumps({"data": data, **pagination})
    malformed_bodies = [
        None,
        "",
        "<html></html>",
        "[]",
        '{"error": 1}',
        '{"data": {}}',
        valid_body[:-1],
        valid_body + "}",
        valid_body * 2,
    ]
    return (
        rng.choice(malformed_bodies)
        if rng.random() < 0.12
        else rng.choice(["", " \n"]) + valid_body
    )


def _random_pages(rng: Random) -> list[dict]:
    rows = []
    for request_id in range(40):
        last_page = rng.randint(1, 3)
        for page in range(rng.choice([0, 1, 1, 1]), last_page + 2):
            for load_index in rng.sample(
                range(len(LOAD_TIMES)), rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 2])
            ):
                response = {
                    "request_id": request_id,
                    "page": page,
                    "page_size": 3,
                    "body": _random_response_body(rng, page, last_page),
                }
                rows += [
                    response
                    | {
                        "batch_id": _batch_id(load_index),
                        "fetched_at": LOAD_TIMES[load_index],
                    }
                ] * rng.choice([1, 1, 2])
    return rows


def _random_quarantine_records(rng: Random, transactions: list[dict]) -> list[dict]:
    rows = []
    for payment in rng.sample(transactions, 60):
        timestamp = payment["transaction_timestamp"]
        amount = payment["amount"]
        row_data = {
            column: payment[column] for column in ("wallet_id", "merchant_id")
        } | {
            "transaction_timestamp": timestamp
            and _random_timestamp_string(rng, timestamp),
            "amount": None if str(amount) in ("nan", "inf") else amount,
        }
        record = _random_load_log_entry(rng) | {
            "quarantined_at": rng.choice(LOAD_TIMES),
            "reason": "no id",
        }
        rows += [
            record | {"row_data": rng.choice([json.dumps(row_data)] * 8 + ["{", "[]"])}
        ] * rng.choice([1, 2])
    return rows


def _random_load_log_entry(rng: Random) -> dict:
    table = rng.choice(["transactions", "transactions", "devices"])
    source = rng.choice(["api", "postgres"])
    return {
        "run_id": _batch_id(rng.randrange(len(LOAD_TIMES) + 12)),
        "table_name": table,
        "source_system": source,
    }


def _attempt(rng: Random) -> dict:
    return _random_load_log_entry(rng) | {
        "stage": rng.choice(["ingestion", "ingestion", "transform"]),
        "job_name": rng.choice(["csv", "postgres"]),
        "status": rng.choice(["success", "success", "failed", "fail"]),
        "started_at": rng.choice(TIMESTAMPS),
        "ended_at": rng.choice(TIMESTAMPS[7:10]),
        "rows_processed": rng.choice([None, 5]),
        "error_message": rng.choice(_TEXTS),
        **rng.choice([{}, {}, {}, {"table_name": None}]),
    }


def _random_invocation(rng: Random, invocation_id: int) -> dict:
    results = [
        {
            "unique_id": rng.choice(_TEXTS),
            "status": rng.choice(
                ["pass", "success", "fail", "error", "warn", "skipped", "Pass", None]
            ),
            "execution_time": rng.choice(
                [None, float("nan"), float("inf"), 0.0000014, -1.5, 5400.25]
            ),
            "failures": rng.choice([None, 3]),
            "message": rng.choice(_TEXTS),
        }
        for _ in range(rng.randrange(4))
    ]
    results = rng.choice([results, results, results + [None], None])
    started_at = rng.choice(TIMESTAMPS)
    return {
        "invocation_id": invocation_id,
        "run_id": "run",
        "job_name": "build",
        "started_at": started_at,
        "results": results,
    }


def _random_watermark_entry(rng: Random, entry_id: int) -> dict:
    feeds = [
        "postgres.customers",
        "postgres.wallet_accounts",
        "postgres.transactions",
        "api.transactions",
    ]
    return {
        "entry_id": entry_id,
        "mark_key": rng.choice(
            [*feeds, "api.customers", *(f"other.{i}" for i in range(12))]
        ),
        "action": rng.choice(
            [
                "begin",
                "begin",
                "begin",
                "commit",
                "commit",
                "commit",
                "discard",
                "set",
                "Begin",
            ]
        ),
        "batch_id": rng.choice([_batch_id(0), _batch_id(1), _batch_id(1), None]),
        "mark_value": rng.choice([f"value {entry_id}"] * 4 + [None]),
        "logged_at": rng.choice(TIMESTAMPS),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    record_counts = {
        TRANSACTIONS: 450,
        WALLETS: 110,
        CUSTOMERS: 80,
        MERCHANTS: 90,
        DEVICES: 25,
        PAYMENT_METHODS: 25,
    }
    tables = {
        entity.landing: _random_deliveries(rng, entity, count)
        for entity, count in record_counts.items()
    }
    count_columns = ("extracted_count", "written_count", "quarantined_count")
    return tables | {
        "api_pages": _random_pages(rng),
        "quarantine_records": _random_quarantine_records(
            rng, tables[TRANSACTIONS.landing]
        ),
        "check_runs": [
            _random_invocation(rng, invocation_id) for invocation_id in range(30)
        ],
        "run_log": [
            row for _ in range(70) for row in [_attempt(rng)] * rng.choice([1, 2])
        ],
        "reconciliation_log": [
            _random_load_log_entry(rng)
            | {"checked_at": rng.choice(LOAD_TIMES[:2])}
            | {column: rng.randrange(2) for column in count_columns}
            for _ in range(50)
        ],
        "mark_log": [
            _random_watermark_entry(rng, entry_id)
            for entry_id in rng.sample(range(-50, 900), 160)
        ],
    }
