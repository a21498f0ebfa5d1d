"""Reference DuckDB SQL over the exported tables, defining each ingestion job's expected output. Used only by tests."""

from paystrata.entities import CUSTOMERS, TRANSACTIONS, WALLETS, Entity
from paystrata.functions.expected import decimal_sql, time_sql
from paystrata.plans.expected import STAGED_TRANSACTIONS, warehouse_totals

PARSED_PAGES = """
    SELECT *, CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_array_length(doc, '$.data')::BIGINT END AS records
    FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{') THEN body END AS doc
          FROM api_pages)"""

_PAGINATION_SQL = f"""
    WITH RECURSIVE fetched AS (
        SELECT DISTINCT ON (request_id, page) *, CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN records IS NULL THEN 'no_data'
            WHEN json_type(doc, '$.links.next') = 'VARCHAR' AND (doc ->> '$.links.next') <> '' THEN 'more'
            WHEN (doc ->> '$.pagination.total_pages') IS NOT NULL THEN if(
                coalesce((doc ->> '$.pagination.page')::INT, page) < (doc ->> '$.pagination.total_pages')::INT,
                'more', 'complete')
            ELSE if(records > 0 AND records = page_size, 'more', 'complete') END AS outcome
        FROM ({PARSED_PAGES}) ORDER BY fetched_at DESC),
    walk AS (
        SELECT DISTINCT request_id, 0 AS page, 'more' AS outcome FROM api_pages
        UNION ALL
        SELECT w.request_id, w.page + 1, coalesce(f.outcome, 'missing_page')
        FROM walk w LEFT JOIN fetched f ON f.request_id = w.request_id AND f.page = w.page + 1
        WHERE w.outcome = 'more')
    SELECT request_id, page, batch_id, doc, records,
           arg_max(walk.outcome, page) OVER (PARTITION BY request_id) AS outcome
    FROM walk LEFT JOIN fetched USING (request_id, page) WHERE page > 0"""

REQUEST_COMPLETENESS = f"""
    SELECT request_id, outcome, max(page) AS stop_page, coalesce(sum(records), 0)::BIGINT AS record_count
    FROM ({_PAGINATION_SQL}) GROUP BY ALL"""

RECORD_COLUMNS = ", ".join(
    (
        time_sql(f"record ->> '{name}'")
        if dtype == "timestamp_ntz"
        else f"(record ->> '{name}')::{dtype}"
    )
    + f" AS {name}"
    for name, dtype in TRANSACTIONS.fields.items()
)
SERVED_RECORDS = f"""
    SELECT {RECORD_COLUMNS}, 'api' AS source_system, batch_id
    FROM (SELECT batch_id, unnest(json_extract(doc, '$.data[*]')) AS record
          FROM ({_PAGINATION_SQL}) WHERE outcome = 'complete')"""

RECORDS_AFTER_WATERMARK = f"""
    SELECT * FROM ({SERVED_RECORDS})
    WHERE transaction_id IS NOT NULL AND transaction_timestamp > '2024-02-24 12:00:00'"""
BACKFILLED_RECORDS = f"""
    SELECT * REPLACE ('fill' AS batch_id) FROM ({SERVED_RECORDS})
    WHERE transaction_id IS NOT NULL AND transaction_timestamp::DATE BETWEEN '2024-03-09' AND '2024-03-10'"""


def _requested_records_sql(
    batch_id: str, fetched_before: str, previous_runs_sql: str
) -> str:
    """Return a CTE of the records a run requests, with an ``is_new`` flag and the run's starting watermark."""
    return f"""{batch_id} AS (
        WITH api_pages AS (FROM main.api_pages WHERE fetched_at < '{fetched_before}'),
             found AS (SELECT max(transaction_timestamp) AS mark FROM ({previous_runs_sql}))
        SELECT *, count(*) OVER () AS requested_count, mark IS NULL OR transaction_timestamp > mark AS is_new
        FROM (SELECT {RECORD_COLUMNS}, record ->> 'channel' AS channel, 'api' AS source_system, '{batch_id}' AS batch_id
              FROM (SELECT unnest(json_extract(doc, '$.data[*]')) AS record FROM ({_PAGINATION_SQL}) WHERE outcome = 'complete')),
             found
        WHERE mark IS NULL OR transaction_timestamp >= mark::DATE)"""


RECORDS_OF_THREE_RUNS = f"""
    WITH {_requested_records_sql("b1", "2024-03-01", "SELECT NULL::TIMESTAMP AS transaction_timestamp")},
         {_requested_records_sql("b2", "2024-03-11", "FROM b1")}, {_requested_records_sql("b3", "infinity", "FROM b1 UNION ALL FROM b2")}
    SELECT * EXCLUDE (mark, is_new) FROM (FROM b1 UNION ALL FROM b2 UNION ALL FROM b3)
    WHERE is_new AND transaction_id IS NOT NULL"""

SCHEMA_DRIFT = f"""
    SELECT request_id, array_to_string(missing, ', ') AS missing_columns,
           array_to_string(list_sort([f FOR f IN present IF f NOT IN {TRANSACTIONS.required}]), ', ') AS extra_columns,
           len(missing) = 0 AS is_valid
    FROM (SELECT *, [f FOR f IN {TRANSACTIONS.required} IF f NOT IN present] AS missing
          FROM (SELECT request_id, list_distinct(flatten(list(json_keys(record)))) AS present
                FROM (SELECT request_id, unnest(json_extract(doc, '$.data[*]')) AS record FROM ({PARSED_PAGES}))
                WHERE json_type(record) = 'OBJECT' GROUP BY request_id))"""

API_RECONCILIATION = f"""
    SELECT *, extracted_count - written_count - quarantined_count AS unexplained_gap, unexplained_gap = 0 AS matched
    FROM (SELECT run_id, count(*) FILTER (side = 1) AS extracted_count, count(*) FILTER (side = 2) AS written_count,
                 count(*) FILTER (side = 3) AS quarantined_count
          FROM (SELECT batch_id AS run_id, 1 AS side FROM ({SERVED_RECORDS})
                UNION ALL SELECT batch_id, 2 FROM raw_transactions WHERE source_system = 'api'
                UNION ALL SELECT run_id, 3 FROM quarantine_records
                          WHERE source_system = 'api' AND table_name = 'transactions')
          GROUP BY run_id)"""

WATERMARK_STATES = """
    WITH RECURSIVE entries AS (
        SELECT *, row_number() OVER (PARTITION BY mark_key ORDER BY entry_id) AS n FROM mark_log),
    state (mark_key, n, committed_value, pending_batch_id, pending_value, ignored_commits) AS (
        SELECT DISTINCT mark_key, 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, 0::BIGINT FROM mark_log
        UNION ALL
        SELECT s.mark_key, e.n,
               CASE WHEN action = 'set' THEN mark_value
                    WHEN action = 'commit' AND batch_id = pending_batch_id THEN pending_value ELSE committed_value END,
               CASE WHEN action = 'begin' THEN batch_id
                    WHEN action = 'discard' OR action = 'commit' AND batch_id = pending_batch_id THEN NULL
                    ELSE pending_batch_id END,
               CASE WHEN action = 'begin' THEN mark_value
                    WHEN action = 'discard' OR action = 'commit' AND batch_id = pending_batch_id THEN NULL
                    ELSE pending_value END,
               ignored_commits + (action = 'commit' AND (batch_id = pending_batch_id) IS NOT TRUE)::INT
        FROM state s JOIN entries e ON e.mark_key = s.mark_key AND e.n = s.n + 1)
    SELECT * EXCLUDE (n) FROM state QUALIFY n = max(n) OVER (PARTITION BY mark_key)"""

RECOVERED_BATCHES = f"""
    SELECT table_name, source_system, batch_id, count(*) AS rows_before, count(*) - count(mark_key) AS rows_after
    FROM (SELECT 'customers' AS table_name, source_system, batch_id FROM raw_customers
          UNION ALL SELECT 'wallet_accounts', source_system, batch_id FROM raw_wallets
          UNION ALL SELECT 'transactions', source_system, batch_id FROM raw_transactions)
    LEFT JOIN ({WATERMARK_STATES}) ON mark_key = source_system || '.' || table_name AND pending_batch_id = batch_id
        AND mark_key IN ('postgres.customers', 'postgres.wallet_accounts', 'postgres.transactions', 'api.transactions')
    GROUP BY ALL"""


def _committed_rows_sql(entity: Entity, *sources: str) -> str:
    return f"""{entity.landing} AS (
        FROM main.{entity.landing} ANTI JOIN marks
        ON mark_key = source_system || '.{entity.name}' AND pending_batch_id = batch_id
            AND source_system IN {list(sources)})"""


TOTALS_AROUND_ROLLBACK = f"""
    SELECT 'before' AS phase, * FROM ({warehouse_totals()})
    UNION ALL (
        WITH marks AS ({WATERMARK_STATES}), {_committed_rows_sql(TRANSACTIONS, "postgres", "api")},
             {_committed_rows_sql(WALLETS, "postgres")}, {_committed_rows_sql(CUSTOMERS, "postgres")}
        SELECT 'after', * FROM ({warehouse_totals()}))"""

RELANDED_ROWS = f"""
    WITH parked AS (
        SELECT run_id, row_data, times_parked, doc ->> 'wallet_id' AS wallet_id, doc ->> 'merchant_id' AS merchant_id,
               {time_sql("doc ->> 'transaction_timestamp'")} AS transaction_timestamp,
               {decimal_sql("TRY_CAST(doc ->> 'amount' AS DOUBLE)")} AS amount
        FROM (SELECT run_id, row_data, count(*) AS times_parked, if(json_valid(row_data), row_data, NULL) AS doc
              FROM quarantine_records WHERE table_name = 'transactions' GROUP BY run_id, row_data))
    SELECT parked.*, count(transaction_id) AS match_count, min(transaction_id) AS matched_id
    FROM parked LEFT JOIN ({STAGED_TRANSACTIONS}) USING (wallet_id, merchant_id, transaction_timestamp, amount)
    GROUP BY ALL"""

WATERMARK_LATENESS = """
    WITH loads AS (
        SELECT source_system, ingested_at, max(transaction_timestamp) AS top FROM raw_transactions GROUP BY ALL),
    marks AS (
        SELECT *, (SELECT max(top) FROM loads e
                   WHERE e.source_system = l.source_system AND e.ingested_at < l.ingested_at) AS mark_before
        FROM loads l)
    SELECT source_system, ingested_at, mark_before, max(transaction_timestamp) FILTER (fate = 1) AS target_mark,
           count(*) FILTER (fate = 1) AS after_mark, count(*) FILTER (fate = 2) AS within_allowance,
           count(*) FILTER (fate = 3) AS missed
    FROM (SELECT *, CASE WHEN mark_before IS NULL OR transaction_timestamp > mark_before THEN 1
                         WHEN transaction_timestamp > mark_before - INTERVAL 3 DAY THEN 2 ELSE 3 END AS fate
          FROM raw_transactions JOIN marks USING (source_system, ingested_at))
    GROUP BY ALL"""

ARRIVAL_PROFILE = f"""
    SELECT *, CASE WHEN days_late IS NOT NULL THEN
                  sum(transaction_count) OVER (ORDER BY days_late NULLS LAST)
                  / sum(transaction_count) OVER (PARTITION BY days_late IS NULL) END AS cumulative_share
    FROM (SELECT floor((epoch_us(arrival) - epoch_us(transaction_timestamp)) / 86400e6)::BIGINT AS days_late,
                 count(*) AS transaction_count, count(*) FILTER (loads > 1) AS redelivered_count
          FROM ({STAGED_TRANSACTIONS}) JOIN (
              SELECT transaction_id, min(ingested_at) AS arrival, count(DISTINCT ingested_at) AS loads
              FROM raw_transactions GROUP BY ALL) USING (transaction_id)
          GROUP BY ALL)"""
