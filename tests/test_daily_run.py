"""Tests for successive daily loads into a small, clean warehouse. All customers and merchants are synthetic."""

import json
from datetime import date

import pytest
from paystrata.entities import (
    CUSTOMERS,
    DEVICES,
    MERCHANTS,
    PAYMENT_METHODS,
    TRANSACTIONS,
    WALLETS,
)
from paystrata.ingestion.landing import write_to_landing, roll_back_batch
from paystrata.plans.staging import refresh_staging
from tests.support import make_landed_row, create_landed_df, march_timestamp, values


def make_payment_row(key, load_day, transaction_day, amount):
    foreign_keys = {
        "wallet_id": "w",
        "merchant_id": "m",
        "device_id": "d",
        "payment_method_id": "p",
    }
    attributes = {
        "transaction_timestamp": march_timestamp(transaction_day),
        "amount": amount,
        "status": "Success",
        "fraud_flag": "no",
    }
    return make_landed_row(TRANSACTIONS, key, load_day, **foreign_keys, **attributes)


def make_load(load_day, customer_id, category, payments):
    audit_columns = {
        "created_at": "2024-01-01",
        "updated_at": str(march_timestamp(load_day - 1)),
    }
    return {
        "raw_customers": [
            make_landed_row(CUSTOMERS, customer_id, load_day, **audit_columns)
        ],
        "raw_wallets": [
            make_landed_row(
                WALLETS, "w", load_day, customer_id=customer_id, **audit_columns
            )
        ],
        "raw_merchants": [
            make_landed_row(
                MERCHANTS,
                "m",
                load_day,
                merchant_name="Shop",
                merchant_category=category,
            ),
            make_landed_row(
                MERCHANTS, f"only in {load_day}", load_day, merchant_name="Stall"
            ),
        ],
        "raw_devices": [make_landed_row(DEVICES, "d", load_day, device_type="Phone")],
        "raw_payment_methods": [
            make_landed_row(PAYMENT_METHODS, "p", load_day, payment_method="Card")
        ],
        "raw_transactions": [
            make_payment_row(key, load_day, day, amount)
            for key, day, amount in payments
        ],
    }


FIRST_LOAD = make_load(
    10,
    "ann",
    "Food",
    [("old", 2, 1.0), ("moved", 8, 2.0), ("kept", 9, 4.0), (None, 9, 0.0)],
)
SECOND_LOAD = make_load(
    13, "bob", "Toys", [("moved", 11, 20.0), ("late", 7, 100.0), ("new", 13, 200.0)]
)


def test_staging_restores_previous_record_after_batch_rollback(spark, warehouse):
    for load_day, amount in ((1, 1.0), (2, 2.0)):
        write_to_landing(
            warehouse,
            TRANSACTIONS,
            create_landed_df(
                spark, TRANSACTIONS, [make_payment_row("a", load_day, 1, amount)]
            ),
            str(load_day),
        )
        refresh_staging(warehouse, TRANSACTIONS)
        assert values(warehouse.staging(TRANSACTIONS).read(), "amount") == [amount]
    roll_back_batch(warehouse, TRANSACTIONS, "postgres", "load-2")
    refresh_staging(warehouse, TRANSACTIONS)
    assert values(warehouse.staging(TRANSACTIONS).read(), "amount") == [1]
