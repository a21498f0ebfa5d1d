"""DuckDB reference queries for the expected results of the data quality checks and reports. Used only by tests.

The check definitions are intentionally duplicated here so that a mistake in ``suites`` causes a mismatch.
"""

from paystrata.entities import CUSTOMERS, TRANSACTIONS, WALLETS
from paystrata.functions.expected import date_sql, decimal_sql, flag_sql, time_sql
from paystrata.plans import expected as plans

_MODELS = f"""
    WITH stage_transactions AS ({plans.STAGED_TRANSACTIONS}), stage_customers AS ({plans.STAGED_CUSTOMERS}),
         stage_wallets AS ({plans.STAGED_WALLETS}), stage_merchants AS ({plans.STAGED_MERCHANTS}),
         dim_customers AS ({plans.CUSTOMER_DIMENSION}), dim_wallet AS ({plans.WALLET_DIMENSION}),
         dim_merchant AS ({plans.MERCHANT_DIMENSION}), dim_device AS ({plans.DEVICE_DIMENSION}),
         dim_payment_method AS ({plans.PAYMENT_METHOD_DIMENSION}), fact_transactions AS ({plans.FACT}),
         mart_daily_transaction_summary AS ({plans.DAILY_SUMMARY}), mart_customer_summary AS ({plans.CUSTOMER_SUMMARY})
"""

# Accepted values and violation severity for each categorical column.
_ACCEPTED_VALUES = {
    "risk_level": ("'Low', 'Medium', 'High'", "warn"),
    "kyc_status": ("'Verified', 'Failed', 'Pending', 'Expired'", "error"),
    "wallet_status": ("'Active', 'Inactive', 'Suspended', 'Closed'", "warn"),
    "status": ("'Success', 'Failed', 'Pending', 'Reversed'", "error"),
}
_STAGED_CATEGORY_COLUMNS = (
    ("stage_customers", "risk_level"),
    ("stage_customers", "kyc_status"),
    ("stage_wallets", "wallet_status"),
    ("stage_transactions", "status"),
)
_STAGED_FOREIGN_KEYS = (
    ("stage_wallets", "customer_id", "stage_customers"),
    ("stage_transactions", "wallet_id", "stage_wallets"),
    ("stage_transactions", "merchant_id", "stage_merchants"),
    ("stage_transactions", "device_id", "dim_device"),
    ("stage_transactions", "payment_method_id", "dim_payment_method"),
)
_STAGED_IDS = {
    "stage_customers": "customer_id",
    "stage_wallets": "wallet_id",
    "stage_transactions": "transaction_id",
    "stage_merchants": "merchant_id",
    "dim_device": "device_id",
    "dim_payment_method": "payment_method_id",
}
_HISTORIES = {
    "dim_customers": "customer",
    "dim_wallet": "wallet",
    "dim_merchant": "merchant",
}
_DIMENSIONS = _HISTORIES | {
    "dim_device": "device",
    "dim_payment_method": "payment_method",
}


def _union_all(*queries: str) -> str:
    return " UNION ALL ".join(queries)


def _check_result(
    model: str, column: str, check_name: str, count_sql: str, severity: str = "error"
) -> str:
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{check_name}' AS check_name, '{severity}' AS severity,
               failures, if(failures = 0, 'pass', '{"warn" if severity == "warn" else "fail"}') AS status
        FROM (SELECT ({count_sql}) AS failures)"""


def _not_null(model: str, column: str, severity: str = "error") -> str:
    return _check_result(
        model,
        column,
        "not_null",
        f"SELECT count(*) FROM {model} WHERE {column} IS NULL",
        severity,
    )


def _duplicate_count(relation: str, column: str) -> str:
    return f"SELECT count({column}) FROM (SELECT {column} FROM {relation} GROUP BY ALL HAVING count(*) > 1)"


def _unique(model: str, column: str) -> str:
    return _check_result(model, column, "unique", _duplicate_count(model, column))


def _accepted_values(model: str, column: str) -> str:
    values, severity = _ACCEPTED_VALUES[column]
    count_sql = f"SELECT count(*) FROM {model} m WHERE m.{column} NOT IN ({values})"
    return _check_result(model, column, "accepted_values", count_sql, severity)


def _foreign_key_checks(
    model: str, column: str, parent: str, severity: str = "error"
) -> str:
    count_sql = (
        f"SELECT count({column}) FROM {model} ANTI JOIN {parent} USING ({column})"
    )
    return _union_all(
        _not_null(model, column, severity),
        _check_result(model, column, "relationships", count_sql, severity),
    )


def _history_checks(model: str, key: str) -> str:
    overlap_count_sql = f"""
        WITH v AS (SELECT *, row_number() OVER () AS n, coalesce(valid_to, '9999-12-31') AS ends FROM {model})
        SELECT count(*) FROM v a JOIN v b USING ({key})
        WHERE a.n < b.n AND greatest(a.valid_from, b.valid_from) < least(a.ends, b.ends)"""
    return _union_all(
        _not_null(model, "is_current"),
        _check_result(
            model,
            "is_current",
            "one_current",
            _duplicate_count(f"{model} WHERE is_current", key),
        ),
        _check_result(model, "valid_from", "no_overlap", overlap_count_sql),
    )


LANDING_RESULTS = _union_all(
    *(
        _not_null(f"raw_{entity}s", f"{entity}_id")
        for entity in (
            "transaction",
            "wallet",
            "customer",
            "merchant",
            "device",
            "payment_method",
        )
    ),
    *(
        _unique(f"raw_{entity}s", f"{entity}_id")
        for entity in ("transaction", "wallet", "customer")
    ),
    _not_null("raw_customers", "updated_at"),
    _not_null("raw_wallets", "customer_id"),
    _not_null("raw_wallets", "updated_at"),
    _not_null("raw_transactions", "transaction_timestamp"),
)

STAGING_RESULTS = _MODELS + _union_all(
    *(
        check(model, key)
        for model, key in _STAGED_IDS.items()
        for check in (_unique, _not_null)
    ),
    *(_foreign_key_checks(*foreign_key) for foreign_key in _STAGED_FOREIGN_KEYS),
    *(_accepted_values(*category) for category in _STAGED_CATEGORY_COLUMNS),
    _not_null("stage_merchants", "merchant_name"),
    _not_null("dim_device", "device_type"),
    _not_null("dim_payment_method", "payment_method"),
    _not_null("stage_transactions", "fraud_flag"),
    _not_null("stage_transactions", "transaction_timestamp"),
)

DIMENSION_RESULTS = _MODELS + _union_all(
    *(
        check(model, f"{entity}_sk")
        for model, entity in _DIMENSIONS.items()
        for check in (_unique, _not_null)
    ),
    *(_not_null(model, f"{entity}_id") for model, entity in _DIMENSIONS.items()),
    *(_history_checks(model, f"{entity}_id") for model, entity in _HISTORIES.items()),
    _not_null("dim_wallet", "customer_id"),
    _unique("dim_device", "device_id"),
    _unique("dim_payment_method", "payment_method_id"),
    _accepted_values("dim_customers", "kyc_status"),
    _accepted_values("dim_wallet", "wallet_status"),
)

_ROW_COUNT_DIFF = "abs((SELECT count(*) FROM fact_transactions) - (SELECT count(*) FROM stage_transactions))"
FACT_AND_MART_RESULTS = _MODELS + _union_all(
    _unique("fact_transactions", "transaction_id"),
    _check_result("fact_transactions", "transaction_id", "row_parity", _ROW_COUNT_DIFF),
    *(
        _not_null("fact_transactions", f"transaction_{suffix}")
        for suffix in ("id", "timestamp", "date")
    ),
    *(
        _foreign_key_checks(
            "fact_transactions",
            f"{entity}_sk",
            model,
            "warn" if model in _HISTORIES else "error",
        )
        for model, entity in _DIMENSIONS.items()
    ),
    _accepted_values("fact_transactions", "status"),
    *(
        _not_null("mart_daily_transaction_summary", f"transaction_{suffix}")
        for suffix in ("date", "count")
    ),
    _unique("mart_customer_summary", "customer_id"),
    *(
        _not_null("mart_customer_summary", column)
        for column in ("customer_id", "lifetime_transaction_count", "lifetime_spend")
    ),
)

FRESHNESS = _union_all(
    *(
        f"""SELECT '{table}' AS table_name, checked_at, last_loaded_at,
                   (epoch_us(checked_at) - epoch_us(last_loaded_at)) / 3600e6 AS age_hours,
                   CASE WHEN age_hours IS NULL OR age_hours > {error_hours} THEN 'error'
                        WHEN age_hours > {warn_hours} THEN 'warn' ELSE 'pass' END AS status
            FROM (SELECT *, (SELECT max(ingested_at) FROM {table} WHERE ingested_at <= checked_at) AS last_loaded_at
                  FROM (SELECT unnest(['2024-03-04 00:00', '2024-04-01 06:00', '2024-04-01 12:00',
                                       '2024-04-02 12:00', '2024-04-04 00:00'])::TIMESTAMP AS checked_at))"""
        for table, warn_hours, error_hours in (
            ("raw_customers", 24, 48),
            ("raw_wallets", 24, 48),
            ("raw_transactions", 6, 24),
        )
    )
)

DUPLICATE_IDS = _union_all(
    *(
        f"""SELECT '{entity.landing}' AS table_name, {entity.key} AS natural_id, count(*) AS row_count,
                   count(DISTINCT batch_id) AS batch_count,
                   count(DISTINCT ({", ".join(entity.fields)})) AS content_count,
                   min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
            FROM {entity.landing} WHERE {entity.key} IS NOT NULL GROUP BY {entity.key} HAVING count(*) > 1"""
        for entity in (TRANSACTIONS, CUSTOMERS, WALLETS)
    )
)

UNPARSEABLE_VALUES = _union_all(
    *(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count({column}) AS null_count, count(*) FILTER (lost) AS unreadable_count,
                   count(DISTINCT batch_id) FILTER (lost) AS affected_batches
            FROM (SELECT *, {column} IS NOT NULL AND {cast_sql(column, *cast_args)} IS NULL AS lost FROM {table})"""
        for table, column, cast_sql, *cast_args in (
            ("raw_transactions", "amount", decimal_sql),
            ("raw_transactions", "transaction_fee", decimal_sql, 18, 4),
            ("raw_transactions", "cashback", decimal_sql, 18, 4),
            ("raw_transactions", "fraud_flag", flag_sql),
            ("raw_customers", "date_of_birth", date_sql),
            ("raw_customers", "registration_date", date_sql),
            ("raw_customers", "created_at", time_sql),
            ("raw_customers", "updated_at", time_sql),
            ("raw_wallets", "current_balance", decimal_sql),
            ("raw_wallets", "created_at", time_sql),
            ("raw_wallets", "updated_at", time_sql),
            ("raw_merchants", "merchant_rating", decimal_sql, 3, 2),
            ("raw_merchants", "joined_date", date_sql),
        )
    )
)

ORPHAN_IDS = _MODELS + _union_all(
    *(
        f"""SELECT '{model}' AS model, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count,
                   min({_STAGED_IDS[model]}) AS first_child_id
            FROM {model} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
        for model, column, parent in _STAGED_FOREIGN_KEYS
    )
)

UNEXPECTED_VALUES = _MODELS + _union_all(
    *(
        f"""SELECT '{model}' AS model, '{column}' AS column_name, {column} AS stray_value,
                   '{_ACCEPTED_VALUES[column][1]}' AS severity, count(*) AS row_count, max(ingested_at) AS last_ingested_at
            FROM {model} WHERE {column} NOT IN ({_ACCEPTED_VALUES[column][0]}) GROUP BY {column}"""
        for model, column in _STAGED_CATEGORY_COLUMNS
    )
)

FACT_ROW_PARITY = f"""
    WITH s AS ({plans.STAGED_TRANSACTIONS}), stored AS ({plans.staged_transactions(plans.ingested_before("2024-03-15"))}),
         merged AS (FROM s WHERE {plans.lookback_predicate("stored")}),
         f AS (FROM merged UNION ALL FROM stored ANTI JOIN merged USING (transaction_id))
    SELECT count(f.transaction_id) AS fact_row_count, count(*) AS staging_row_count,
           count(f.transaction_id) = count(*) AS matched, count(*) - count(f.transaction_id) AS missing_count,
           count(f.transaction_id) FILTER (f.transaction_timestamp IS DISTINCT FROM s.transaction_timestamp
               OR f.amount IS DISTINCT FROM s.amount OR f.status IS DISTINCT FROM s.status) AS stale_count
    FROM s LEFT JOIN f ON f.transaction_id = s.transaction_id"""

UNRESOLVED_KEYS = f"WITH t AS ({plans.enriched_payments()}) " + _union_all(
    *(
        f"""SELECT '{dimension}' AS dimension, reason, count(*) AS transaction_count,
                   count(DISTINCT id) FILTER (reason <> 'no_timestamp') AS id_count
            FROM (SELECT {lookup_key} AS id, CASE
                      WHEN transaction_timestamp IS NULL THEN 'no_timestamp'
                      WHEN '{dimension}' = 'customer' AND wallet_sk IS NULL THEN 'no_wallet'
                      WHEN {lookup_key} IS NULL THEN 'no_id'
                      WHEN known IS NULL THEN 'unknown_id'
                      WHEN transaction_timestamp < first_start THEN 'too_early' ELSE 'not_listed' END AS reason
                  FROM t LEFT JOIN (SELECT {dimension}_id AS known, min(starts) AS first_start
                                    FROM ({history_sql}) GROUP BY ALL) ON known = {lookup_key}
                  WHERE {dimension}_sk IS NULL)
            GROUP BY reason"""
        for dimension, lookup_key, history_sql in (
            ("wallet", "wallet_id", plans.wallet_history()),
            ("customer", "owner_id", plans.customer_history()),
            ("merchant", "merchant_id", plans.merchant_history()),
        )
    )
)
