"""DuckDB reference queries over the landing tables for the exact reports. Used only by tests."""

from paystrata.plans import expected as plans

CHANNEL_SUMMARY = f"""
    SELECT date_trunc('month', transaction_timestamp)::DATE AS month_start, device_type, payment_method, currency,
           count(*) AS transaction_count, count(*) FILTER (status = 'Failed') AS failed_count,
           count(DISTINCT wallet_id) AS wallet_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
           sum(transaction_fee)::DECIMAL(28, 4) AS total_fees
    FROM ({plans.STAGED_TRANSACTIONS})
    LEFT JOIN ({plans.DEVICE_DIMENSION}) USING (device_id)
    LEFT JOIN ({plans.PAYMENT_METHOD_DIMENSION}) USING (payment_method_id)
    GROUP BY ALL"""

TOP_MERCHANTS = f"""
    SELECT merchant_category, currency,
           (row_number() OVER (PARTITION BY merchant_category, currency ORDER BY total_amount DESC, merchant_id))::INT
               AS merchant_rank,
           merchant_id, merchant_name, total_amount, transaction_count
    FROM (SELECT merchant_category, currency, merchant_id, sum(amount)::DECIMAL(28, 2) AS total_amount,
                 count(*) AS transaction_count
          FROM ({plans.enriched_payments()})
          WHERE status = 'Success' AND amount IS NOT NULL AND merchant_sk IS NOT NULL GROUP BY ALL)
    JOIN (SELECT merchant_id, last(merchant_name ORDER BY valid_from) AS merchant_name
          FROM ({plans.MERCHANT_DIMENSION}) GROUP BY ALL) USING (merchant_id)
    QUALIFY merchant_rank <= 10"""

SPEND_BY_RISK = f"""
    SELECT t.risk_level AS risk_then, c.risk_level AS risk_now, currency, count(*) AS transaction_count,
           count(DISTINCT customer_id) AS customer_count, count(*) FILTER (fraud_flag) AS fraud_count,
           sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM ({plans.enriched_payments()}) t JOIN ({plans.CUSTOMER_DIMENSION}) c USING (customer_id)
    WHERE is_current GROUP BY ALL"""

_AS_OF_PREDICATE = (
    "valid_from <= '2024-03-01' AND (valid_to IS NULL OR valid_to > '2024-03-01')"
)
WALLETS_AS_OF = f"""
    SELECT wallet_id, customer_id, wallet_type, wallet_status, currency, current_balance, w.valid_from AS wallet_from,
           risk_level, kyc_status, country, c.valid_from AS customer_from, NOT w.is_current AS changed_since
    FROM (FROM ({plans.WALLET_DIMENSION}) WHERE {_AS_OF_PREDICATE}) w
    LEFT JOIN (FROM ({plans.CUSTOMER_DIMENSION}) WHERE {_AS_OF_PREDICATE}) c USING (customer_id)"""

DAILY_BALANCES = f"""
    SELECT (midnight - INTERVAL 1 DAY)::DATE AS balance_date, currency, wallet_status, count(*) AS wallet_count,
           count(*) FILTER (current_balance < 0) AS overdrawn_count,
           sum(current_balance)::DECIMAL(28, 2) AS total_balance
    FROM generate_series(TIMESTAMP '2024-02-02', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) days (midnight)
    JOIN ({plans.WALLET_DIMENSION}) ON valid_from < midnight AND coalesce(valid_to, 'infinity') >= midnight
    GROUP BY ALL"""

KYC_TRANSITIONS = f"""
    WITH stays AS (
        SELECT customer_id, kyc_status, min(valid_from) AS since, last(valid_to ORDER BY valid_from) AS till
        FROM (SELECT *, version_number - row_number() OVER (PARTITION BY customer_id, kyc_status ORDER BY valid_from)
                        AS island
              FROM ({plans.customer_history()}))
        GROUP BY customer_id, kyc_status, island)
    SELECT a.kyc_status AS from_status, b.kyc_status AS to_status, count(*) AS transition_count,
           count(DISTINCT a.customer_id) AS customer_count,
           avg((epoch_us(a.till) - epoch_us(a.since)) / 86400e6) AS mean_stay_days
    FROM stays a JOIN stays b ON a.customer_id = b.customer_id AND a.till = b.since GROUP BY ALL"""
