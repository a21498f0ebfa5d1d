"""The six source entities ingested by the warehouse: their source schemas and staging type conversions."""

from __future__ import annotations

from dataclasses import dataclass, field

# Source system names, as used in `source_system` and in watermark keys.
POSTGRES, API, CSV = "postgres", "api", "csv"

# Audit columns added to every landed row: ingestion time, source system and batch id.
LOAD_METADATA_FIELDS = {
    "ingested_at": "timestamp_ntz",
    "source_system": "string",
    "batch_id": "string",
}


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and load configuration for a source entity.

    ``name`` is used in logs and watermark keys; ``landing`` and ``staging`` are its table names. ``fields`` maps
    source columns to their types, natural key first. ``conversions`` lists the columns that staging casts and
    ``folded`` those that it trims and lowercases. ``mark_column`` is the watermark column for incremental loads;
    an entity without one is reloaded in full. ``recency`` lists the ordering columns used to pick the latest row
    per key. ``optional`` columns may be absent from an extract.
    """

    name: str
    landing: str
    staging: str
    source_system: str
    fields: dict[str, str]
    conversions: dict[str, str] = field(default_factory=dict)
    folded: tuple[str, ...] = ()
    mark_column: str | None = None
    recency: tuple[str, ...] = ("ingested_at",)
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def required(self) -> list[str]:
        return [name for name in self.fields if name not in self.optional]

    @property
    def landed_fields(self) -> dict[str, str]:
        return self.fields | LOAD_METADATA_FIELDS

    @property
    def staged_fields(self) -> dict[str, str]:
        return self.landed_fields | self.conversions


def string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TRANSACTIONS = Entity(
    name="transactions",
    landing="raw_transactions",
    staging="stage_transactions",
    source_system=POSTGRES,
    fields={
        **string_fields(
            "transaction_id",
            "wallet_id",
            "merchant_id",
            "payment_method_id",
            "device_id",
        ),
        "transaction_timestamp": "timestamp_ntz",
        "amount": "double",
        "transaction_fee": "double",
        "cashback": "double",
        "loyalty_points": "int",
        **string_fields(
            "status", "transaction_type", "location_city", "currency", "fraud_flag"
        ),
    },
    conversions={
        "amount": "decimal(18,2)",
        "transaction_fee": "decimal(18,4)",
        "cashback": "decimal(18,4)",
        "fraud_flag": "boolean",
    },
    mark_column="transaction_timestamp",
)

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "gender",
    "date_of_birth",
    "email",
    "phone",
    "occupation",
    "income_level",
    "risk_level",
    "kyc_status",
    "city",
    "country",
    "registration_date",
)

CUSTOMERS = Entity(
    name="customers",
    landing="raw_customers",
    staging="stage_customers",
    source_system=POSTGRES,
    fields=string_fields(
        "customer_id", *CUSTOMER_ATTRIBUTES, "created_at", "updated_at"
    ),
    conversions={
        "date_of_birth": "date",
        "registration_date": "date",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    folded=("email",),
    mark_column="updated_at",
    recency=("updated_at", "ingested_at"),
    optional=(*CUSTOMER_ATTRIBUTES, "created_at"),
)

WALLET_ATTRIBUTES = (
    "customer_id",
    "wallet_type",
    "wallet_status",
    "currency",
    "current_balance",
)

WALLETS = Entity(
    name="wallet_accounts",
    landing="raw_wallets",
    staging="stage_wallets",
    source_system=POSTGRES,
    fields={
        **string_fields(
            "wallet_id", "customer_id", "wallet_type", "wallet_status", "currency"
        ),
        "current_balance": "double",
        **string_fields("created_at", "updated_at"),
    },
    conversions={
        "current_balance": "decimal(18,2)",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    mark_column="updated_at",
    recency=("updated_at", "ingested_at"),
)

MERCHANT_ATTRIBUTES = (
    "merchant_name",
    "merchant_category",
    "city",
    "country",
    "merchant_rating",
)

MERCHANTS = Entity(
    name="merchants",
    landing="raw_merchants",
    staging="stage_merchants",
    source_system=CSV,
    fields={
        **string_fields(
            "merchant_id", "merchant_name", "merchant_category", "city", "country"
        ),
        "merchant_rating": "double",
        "joined_date": "string",
    },
    conversions={"merchant_rating": "decimal(3,2)", "joined_date": "date"},
)

DEVICES = Entity(
    name="devices",
    landing="raw_devices",
    staging="stage_devices",
    source_system=CSV,
    fields=string_fields("device_id", "device_type", "operating_system"),
)

PAYMENT_METHODS = Entity(
    name="payment_methods",
    landing="raw_payment_methods",
    staging="stage_payment_methods",
    source_system=CSV,
    fields=string_fields("payment_method_id", "payment_method", "provider"),
)

ENTITIES = (MERCHANTS, DEVICES, PAYMENT_METHODS, CUSTOMERS, WALLETS, TRANSACTIONS)
