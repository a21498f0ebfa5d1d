"""Expected results for the warehouse models, as DuckDB SQL over the landing tables. Used only by tests."""

from paystrata.entities import (
    CUSTOMER_ATTRIBUTES,
    DEVICES,
    ENTITIES,
    MERCHANT_ATTRIBUTES,
    MERCHANTS,
    PAYMENT_METHODS,
    TRANSACTIONS,
    WALLET_ATTRIBUTES,
)
from paystrata.functions.expected import (
    date_sql,
    decimal_sql,
    flag_sql,
    time_sql,
    latest_record_sql,
)

_CUSTOMER, _WALLET, _MERCHANT = map(
    ", ".join, (CUSTOMER_ATTRIBUTES, WALLET_ATTRIBUTES, MERCHANT_ATTRIBUTES)
)


def ingested_before(day: str) -> str:
    return f"ingested_at < TIMESTAMP '{day}'"


def typed_transactions(where: str = "true") -> str:
    return f"""
        SELECT * REPLACE ({decimal_sql("amount")} AS amount,
                          {decimal_sql("transaction_fee", 18, 4)} AS transaction_fee,
                          {decimal_sql("cashback", 18, 4)} AS cashback,
                          {flag_sql("fraud_flag")} AS fraud_flag)
        FROM raw_transactions WHERE transaction_id IS NOT NULL AND {where}"""


def typed_customers(where: str = "true") -> str:
    return f"""
        SELECT * REPLACE ({date_sql("date_of_birth")} AS date_of_birth,
                          lower(trim(email, ' ')) AS email,
                          {date_sql("registration_date")} AS registration_date,
                          {time_sql("created_at")} AS created_at,
                          {time_sql("updated_at")} AS updated_at)
        FROM raw_customers WHERE customer_id IS NOT NULL AND {where}"""


def typed_wallets(where: str = "true") -> str:
    return f"""
        SELECT * REPLACE ({decimal_sql("current_balance")} AS current_balance,
                          {time_sql("created_at")} AS created_at,
                          {time_sql("updated_at")} AS updated_at)
        FROM raw_wallets WHERE wallet_id IS NOT NULL AND {where}"""


def typed_merchants(where: str = "true") -> str:
    return f"""
        SELECT * REPLACE ({decimal_sql("merchant_rating", 3, 2)} AS merchant_rating,
                          {date_sql("joined_date")} AS joined_date)
        FROM raw_merchants WHERE merchant_id IS NOT NULL AND {where}"""


def staged_transactions(where: str = "true") -> str:
    return latest_record_sql(typed_transactions(where), "transaction_id", "ingested_at")


def staged_customers(where: str = "true") -> str:
    return latest_record_sql(
        typed_customers(where), "customer_id", "updated_at, ingested_at"
    )


def staged_wallets(where: str = "true") -> str:
    return latest_record_sql(
        typed_wallets(where), "wallet_id", "updated_at, ingested_at"
    )


STAGED_TRANSACTIONS = staged_transactions()
STAGED_CUSTOMERS = staged_customers()
STAGED_WALLETS = staged_wallets()
STAGED_MERCHANTS = latest_record_sql(typed_merchants(), "merchant_id", "ingested_at")
STAGED_DEVICES = latest_record_sql(
    "FROM raw_devices WHERE device_id IS NOT NULL", "device_id", "ingested_at"
)
STAGED_PAYMENT_METHODS = latest_record_sql(
    "FROM raw_payment_methods WHERE payment_method_id IS NOT NULL",
    "payment_method_id",
    "ingested_at",
)

PRIMARY_ELSE_FALLBACK = f"""
    WITH p AS ({staged_transactions("source_system = 'postgres'")}),
         f AS ({staged_transactions("source_system = 'api'")})
    SELECT transaction_id, p.wallet_id, p.transaction_timestamp, p.amount, p.status, p.source_system,
           f.source_system IS NOT NULL AS in_both,
           f.source_system IS NOT NULL AND (p.transaction_timestamp IS DISTINCT FROM f.transaction_timestamp
               OR p.amount IS DISTINCT FROM f.amount OR p.status IS DISTINCT FROM f.status) AS differs
    FROM p LEFT JOIN f USING (transaction_id)
    UNION ALL
    SELECT transaction_id, wallet_id, transaction_timestamp, amount, status, source_system, false, false
    FROM f ANTI JOIN p USING (transaction_id)"""


def versions_from_states(states_sql: str, key: str) -> str:
    """Return SQL for SCD2 versions, each valid from its ``updated_at`` until the key's next update."""
    return f"""
        SELECT *, md5({key} || '|' || epoch_us(updated_at)) AS scd_id, updated_at AS valid_from,
               lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
               (row_number() OVER w)::INT AS version_number
        FROM ({states_sql}) WHERE updated_at IS NOT NULL WINDOW w AS (PARTITION BY {key} ORDER BY updated_at)"""


def _history_by_load(feed_sql: str, key: str) -> str:
    in_order_updates_sql = f"""
        FROM ({latest_record_sql(feed_sql, f"{key}, ingested_at", "updated_at")})
        QUALIFY updated_at > coalesce(max(updated_at) OVER (
            PARTITION BY {key} ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity')"""
    return f"""
        SELECT *, CASE WHEN version_number = 1 THEN least(created_at, valid_from) ELSE valid_from END AS starts
        FROM ({versions_from_states(in_order_updates_sql, key)})"""


def customer_history(where: str = "true") -> str:
    return _history_by_load(typed_customers(where), "customer_id")


def wallet_history(where: str = "true") -> str:
    return _history_by_load(typed_wallets(where), "wallet_id")


def _history_from_snapshots(snapshots_sql: str, times_sql: str) -> str:
    """Return SQL for merchant SCD2 history from full snapshots taken at the ``seen_at`` times in ``times_sql``."""
    unchanged = " AND ".join(
        f"o.{name} IS NOT DISTINCT FROM d.{name}"
        for name in ("merchant_id", *MERCHANT_ATTRIBUTES)
    )
    return f"""
        WITH d AS ({snapshots_sql}), times AS ({times_sql}),
        ended AS (
            SELECT d.*, min(t.seen_at) FILTER (o.merchant_id IS NULL) AS valid_to
            FROM d LEFT JOIN times t ON t.seen_at > d.seen_at LEFT JOIN d o ON o.seen_at = t.seen_at AND {unchanged}
            GROUP BY ALL)
        SELECT *, md5(merchant_id || '|' || epoch_us(seen_at)) AS scd_id, seen_at AS valid_from, seen_at AS starts,
               valid_to IS NULL AS is_current
        FROM ended QUALIFY row_number() OVER (PARTITION BY merchant_id, valid_to ORDER BY seen_at) = 1"""


def merchant_history(where: str = "true") -> str:
    loads_sql = latest_record_sql(
        typed_merchants(where), "merchant_id, ingested_at", "ingested_at"
    )
    return _history_from_snapshots(
        f"SELECT *, ingested_at AS seen_at FROM ({loads_sql})",
        "SELECT DISTINCT seen_at FROM d",
    )


CUSTOMER_DIMENSION = f"""
    SELECT scd_id AS customer_sk, customer_id, {_CUSTOMER}, valid_from, valid_to, is_current
    FROM ({customer_history()})"""
WALLET_DIMENSION = f"""
    SELECT scd_id AS wallet_sk, wallet_id, {_WALLET}, valid_from, valid_to, is_current FROM ({wallet_history()})"""
MERCHANT_DIMENSION = f"""
    SELECT scd_id AS merchant_sk, merchant_id, {_MERCHANT}, valid_from, valid_to, is_current
    FROM ({merchant_history()})"""
DEVICE_DIMENSION = f"SELECT device_id AS device_sk, device_id, device_type, operating_system FROM ({STAGED_DEVICES})"
PAYMENT_METHOD_DIMENSION = f"""
    SELECT payment_method_id AS payment_method_sk, payment_method_id, payment_method, provider
    FROM ({STAGED_PAYMENT_METHODS})"""

_CUSTOMERS_FIRST_SEEN = f"""
    SELECT DISTINCT ON (customer_id, updated_at) * FROM (
        SELECT 1 AS run, * FROM ({staged_customers(ingested_before("2024-02-15"))})
        UNION ALL SELECT 2, * FROM ({staged_customers(ingested_before("2024-03-15"))})
        UNION ALL SELECT 3, * FROM ({STAGED_CUSTOMERS}))
    ORDER BY run"""
CUSTOMER_SNAPSHOTS = f"""
    SELECT scd_id, customer_id, {_CUSTOMER}, created_at, updated_at, valid_from, valid_to
    FROM ({versions_from_states(_CUSTOMERS_FIRST_SEEN, "customer_id")})"""

_WALLET_STATES_AFTER_A_DAY = f"""
    WITH h AS ({wallet_history(ingested_before("2024-04-01"))})
    SELECT wallet_id, {_WALLET}, updated_at, is_current AS was_open FROM h
    UNION ALL
    SELECT wallet_id, {_WALLET}, updated_at, NULL FROM ({STAGED_WALLETS}) s
    WHERE NOT EXISTS (FROM h WHERE h.wallet_id = s.wallet_id AND h.valid_from >= s.updated_at)"""
WALLET_SNAPSHOT = f"""
    SELECT scd_id, wallet_id, {_WALLET}, valid_from, valid_to,
           CASE WHEN was_open IS NULL THEN 'opened' WHEN was_open <> is_current THEN 'closed' ELSE 'kept' END AS effect
    FROM ({versions_from_states(_WALLET_STATES_AFTER_A_DAY, "wallet_id")})"""

_MERCHANT_RUNS = (
    "SELECT unnest(['2024-02-15', '2024-03-10', '2024-04-02'])::TIMESTAMP AS seen_at"
)
_DIRECTORY_AT_RUNS = f"""
    WITH m AS ({latest_record_sql(typed_merchants(), "merchant_id, ingested_at", "ingested_at")})
    SELECT m.*, seen_at FROM m JOIN (
        SELECT seen_at, (SELECT max(ingested_at) FROM m WHERE ingested_at < seen_at) AS ingested_at
        FROM ({_MERCHANT_RUNS})) USING (ingested_at)"""
MERCHANT_SNAPSHOTS = f"""
    SELECT scd_id, merchant_id, {_MERCHANT}, joined_date::TIMESTAMP AS joined_date, valid_from, valid_to
    FROM ({_history_from_snapshots(_DIRECTORY_AT_RUNS, _MERCHANT_RUNS)})"""

CUSTOMER_FEED_HISTORY = f"""
    SELECT customer_id, {_CUSTOMER}, valid_from, valid_to, version_number
    FROM ({versions_from_states(latest_record_sql(typed_customers(), "customer_id, updated_at", "ingested_at"), "customer_id")})"""
WALLET_FEED_HISTORY = f"""
    SELECT wallet_id, {_WALLET}, valid_from, valid_to, is_current
    FROM ({versions_from_states(latest_record_sql(typed_wallets(), "wallet_id, updated_at", "ingested_at"), "wallet_id")})"""

WALLET_STATUS_PERIODS = f"""
    SELECT wallet_id, customer_id, wallet_type, wallet_status, min(valid_from) AS valid_from,
           last(valid_to ORDER BY valid_from) AS valid_to, count(*) AS state_count,
           last(current_balance ORDER BY valid_from) AS closing_balance
    FROM (SELECT *, row_number() OVER (PARTITION BY wallet_id ORDER BY valid_from) - row_number() OVER (
                     PARTITION BY wallet_id, customer_id, wallet_type, wallet_status ORDER BY valid_from) AS island
          FROM ({WALLET_FEED_HISTORY}))
    GROUP BY wallet_id, customer_id, wallet_type, wallet_status, island"""


def _valid_at_transaction_time(dim_alias: str) -> str:
    return f"""t.transaction_timestamp >= {dim_alias}.starts
        AND t.transaction_timestamp < coalesce({dim_alias}.valid_to, '9999-12-31')"""


def enriched_payments(where: str = "true", dimensions_where: str | None = None) -> str:
    """Return SQL for staged transactions with their point-in-time surrogate keys and reporting attributes."""
    dim_filter = dimensions_where or where
    return f"""
        SELECT t.*, t.transaction_timestamp::DATE AS transaction_date,
               w.scd_id AS wallet_sk, w.valid_from AS wallet_from, w.customer_id AS owner_id,
               c.scd_id AS customer_sk, c.valid_from AS customer_from, c.customer_id, c.risk_level,
               m.scd_id AS merchant_sk, m.valid_from AS merchant_from, m.merchant_category,
               d.id AS device_sk, p.id AS payment_method_sk
        FROM ({staged_transactions(where)}) t
        LEFT JOIN ({wallet_history(dim_filter)}) w ON w.wallet_id = t.wallet_id AND {_valid_at_transaction_time("w")}
        LEFT JOIN ({customer_history(dim_filter)}) c ON c.customer_id = w.customer_id AND {_valid_at_transaction_time("c")}
        LEFT JOIN ({merchant_history(dim_filter)}) m ON m.merchant_id = t.merchant_id AND {_valid_at_transaction_time("m")}
        LEFT JOIN (SELECT DISTINCT device_id AS id FROM raw_devices WHERE {dim_filter}) d ON d.id = t.device_id
        LEFT JOIN (SELECT DISTINCT payment_method_id AS id FROM raw_payment_methods WHERE {dim_filter}) p
            ON p.id = t.payment_method_id"""


def _fact(where: str = "true") -> str:
    return f"""
        SELECT transaction_id, wallet_sk, customer_sk, merchant_sk, device_sk, payment_method_sk,
               transaction_timestamp, transaction_date, status, transaction_type, location_city, currency, fraud_flag,
               amount, transaction_fee, cashback, loyalty_points, wallet_from, customer_id, customer_from, merchant_from
        FROM ({enriched_payments(where)})"""


def lookback_predicate(target_table: str) -> str:
    watermark_sql = (
        f"SELECT coalesce(max(transaction_timestamp), '1900-01-01') FROM {target_table}"
    )
    return f"transaction_timestamp >= ({watermark_sql}) - INTERVAL 3 DAY"


def _after_lookback(first_run_sql: str, second_run_sql: str) -> str:
    return f"""
        WITH stored AS ({first_run_sql}), rebuilt AS (FROM ({second_run_sql}) WHERE {lookback_predicate("stored")})
        FROM rebuilt UNION ALL FROM stored ANTI JOIN rebuilt USING (transaction_id)"""


FACT = _fact()
FACT_AFTER_LOOKBACK = _after_lookback(_fact(ingested_before("2024-03-15")), FACT)

REPAIRED_OWNERS = f"""
    SELECT transaction_id, n.transaction_timestamp, o.wallet_from AS old_wallet_from, n.wallet_from AS new_wallet_from,
           o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
           o.customer_from AS old_customer_from, n.customer_from AS new_customer_from
    FROM ({enriched_payments(dimensions_where=ingested_before("2024-03-25"))}) o
    JOIN ({enriched_payments()}) n USING (transaction_id)
    WHERE o.wallet_from IS DISTINCT FROM n.wallet_from OR o.customer_id IS DISTINCT FROM n.customer_id
       OR o.customer_from IS DISTINCT FROM n.customer_from"""

UPSERTED_TRANSACTIONS = f"""
    SELECT {", ".join(TRANSACTIONS.fields)}, transaction_timestamp::DATE AS transaction_date, effect
    FROM ({STAGED_TRANSACTIONS}) JOIN (
        SELECT transaction_id, CASE WHEN bool_and({ingested_before("2024-03-15")}) THEN 'kept'
                                    WHEN bool_or({ingested_before("2024-03-15")}) THEN 'updated' ELSE 'inserted' END AS effect
        FROM raw_transactions GROUP BY transaction_id) USING (transaction_id)"""


def _replayed_run(run: int) -> str:
    ingestion_filter = (
        f"ingested_at < TIMESTAMP '2024-02-05' + INTERVAL {7 * (run - 1)} DAY"
        if run < 10
        else "true"
    )
    columns = "transaction_id, transaction_timestamp, amount, status, ingested_at"
    staged_sql = f"SELECT {columns} FROM ({staged_transactions(ingestion_filter)})"
    if run == 1:
        return (
            f"after_1 AS (SELECT *, 1 AS first_run, 1 AS last_run FROM ({staged_sql}))"
        )
    previous_cte = f"after_{run - 1}"
    return f"""
        taken_{run} AS MATERIALIZED ({staged_sql} WHERE {lookback_predicate(previous_cte)}),
        after_{run} AS MATERIALIZED (
            SELECT t.*, coalesce(first_run, {run}) AS first_run, {run} AS last_run
            FROM taken_{run} t LEFT JOIN {previous_cte} USING (transaction_id)
            UNION ALL FROM {previous_cte} ANTI JOIN taken_{run} USING (transaction_id))"""


REPLAYED_FACT = (
    f"WITH {', '.join(map(_replayed_run, range(1, 11)))} SELECT * FROM after_10"
)


def _daily_summary(payments_sql: str) -> str:
    return f"""
        SELECT *, (20000 * successful_count + transaction_count) // (2 * transaction_count) / 10000 AS success_rate
        FROM (SELECT transaction_date, merchant_category, location_city, currency, count(*) AS transaction_count,
                     sum(amount)::DECIMAL(28, 2) AS total_amount, sum(transaction_fee)::DECIMAL(28, 4) AS total_fees,
                     sum(cashback)::DECIMAL(28, 4) AS total_cashback,
                     sum(loyalty_points)::BIGINT AS total_loyalty_points,
                     count(*) FILTER (fraud_flag) AS fraud_count,
                     count(*) FILTER (status = 'Success') AS successful_count
              FROM ({payments_sql}) GROUP BY ALL)"""


DAILY_SUMMARY = _daily_summary(enriched_payments())

REFRESHED_DAILY_SUMMARY = f"""
    WITH days AS (
        SELECT transaction_timestamp::DATE AS day
        FROM (({STAGED_TRANSACTIONS}) UNION ALL ({staged_transactions(ingested_before("2024-03-28"))}))
        WHERE transaction_id IN (SELECT transaction_id FROM raw_transactions WHERE NOT {ingested_before("2024-03-28")}))
    SELECT *, true AS refreshed FROM ({DAILY_SUMMARY}) SEMI JOIN days ON day IS NOT DISTINCT FROM transaction_date
    UNION ALL
    SELECT *, false FROM ({_daily_summary(enriched_payments(ingested_before("2024-03-28")))})
    ANTI JOIN days ON day IS NOT DISTINCT FROM transaction_date"""


def _customer_summary(customers_sql: str, payments_sql: str) -> str:
    return f"""
        SELECT customer_id, first_name, last_name, c.risk_level, kyc_status, country,
               count(transaction_id) AS lifetime_transaction_count,
               coalesce(sum(amount), 0)::DECIMAL(28, 2) AS lifetime_spend,
               ((sign(sum(amount)) * (((abs(sum(amount)) * 2000000)::HUGEINT + count(amount)) // (2 * count(amount))))
                   ::DECIMAL(30, 0) * 0.000001)::DECIMAL(22, 6) AS avg_transaction_amount,
               min(transaction_timestamp) AS first_transaction_at, max(transaction_timestamp) AS last_transaction_at,
               count(*) FILTER (fraud_flag) AS fraud_transaction_count,
               count(*) FILTER (status = 'Success') AS successful_transaction_count
        FROM ({customers_sql}) c LEFT JOIN ({payments_sql}) USING (customer_id)
        WHERE is_current GROUP BY ALL"""


CUSTOMER_SUMMARY = _customer_summary(CUSTOMER_DIMENSION, enriched_payments())


def warehouse_totals(where: str = "true", fact: str | None = None) -> str:
    """Return SQL for control totals over rows matching ``where``. ``fact`` overrides the default full fact build."""
    null_keys_sql = " UNION ALL ".join(
        f"SELECT 1 FROM {e.landing} WHERE {e.key} IS NULL AND {where}" for e in ENTITIES
    )
    current = "count(*) FILTER (is_current)"
    successful = "count(*) FILTER (status = 'Success')"

    def build_totals(
        name: str,
        query: str,
        amount: str = "NULL",
        current: str = "NULL",
        successful: str = "NULL",
    ) -> str:
        return f"""
            SELECT '{name}' AS table_name, count(*) AS row_count, sum({amount})::DECIMAL(38, 2) AS amount_total,
                   ({current})::BIGINT AS current_count, ({successful})::BIGINT AS successful_count FROM ({query})"""

    full_load_tables = {
        "stage_merchants": MERCHANTS,
        "dim_device": DEVICES,
        "dim_payment_method": PAYMENT_METHODS,
    }
    totals_queries = (
        *(
            build_totals(
                e.landing, f"FROM {e.landing} WHERE {e.key} IS NOT NULL AND {where}"
            )
            for e in ENTITIES
        ),
        build_totals("quarantine", null_keys_sql),
        build_totals(
            "stage_transactions",
            staged_transactions(where),
            "amount",
            successful=successful,
        ),
        build_totals("stage_customers", staged_customers(where)),
        build_totals("stage_wallets", staged_wallets(where)),
        *(
            build_totals(
                name,
                f"SELECT DISTINCT {e.key} FROM {e.landing} WHERE {e.key} IS NOT NULL AND {where}",
            )
            for name, e in full_load_tables.items()
        ),
        build_totals("dim_customers", "FROM customers", current=current),
        build_totals("dim_wallet", "FROM wallets", current=current),
        build_totals("dim_merchant", merchant_history(where), current=current),
        build_totals(
            "fact_transactions",
            "FROM fact LEFT JOIN wallets ON wallet_sk = scd_id",
            "amount",
            current,
            successful,
        ),
        build_totals(
            "mart_daily_transaction_summary",
            _daily_summary("FROM fact"),
            "total_amount",
            successful="coalesce(sum(successful_count), 0)",
        ),
        build_totals(
            "mart_customer_summary",
            _customer_summary("FROM customers", "FROM fact"),
            "lifetime_spend",
            successful="coalesce(sum(successful_transaction_count), 0)",
        ),
    )
    return f"""
        WITH fact AS MATERIALIZED ({fact or enriched_payments(where)}),
             customers AS MATERIALIZED ({customer_history(where)}), wallets AS MATERIALIZED ({wallet_history(where)})
        {" UNION ALL ".join(totals_queries)}"""


CONTROL_TOTALS = (
    f"SELECT table_name, row_count, amount_total FROM ({warehouse_totals()})"
)


def _incremental_payments(first_run: str) -> str:
    return _after_lookback(
        enriched_payments(ingested_before(first_run)), enriched_payments()
    )


TOTALS_OF_TWO_RUNS = f"""
    SELECT 1 AS run_number, * FROM ({warehouse_totals(ingested_before("2024-03-31"))})
    UNION ALL SELECT 2, * FROM ({warehouse_totals(fact=_incremental_payments("2024-03-31"))})"""

PAYMENTS_ACROSS_LAYERS = f"""
    SELECT transaction_id, transaction_date, f.status, f.amount, wallet_status, risk_level, merchant_category,
           device_type, payment_method, s.status AS staged_status,
           (SELECT count(*) FROM raw_transactions r WHERE r.transaction_id = f.transaction_id) AS landed_count
    FROM ({_incremental_payments("2024-03-15")}) f
    LEFT JOIN ({WALLET_DIMENSION}) USING (wallet_sk)
    LEFT JOIN ({DEVICE_DIMENSION}) USING (device_sk)
    LEFT JOIN ({PAYMENT_METHOD_DIMENSION}) USING (payment_method_sk)
    LEFT JOIN ({STAGED_TRANSACTIONS}) s USING (transaction_id)"""
