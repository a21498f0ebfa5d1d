"""Reference DuckDB queries over the exported logs that define each report's expected output. Used only by tests."""

from paystrata.functions.expected import latest_record_sql

_DURATION_SECONDS_SQL = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6"
_FROM_INGESTION_RUNS = (
    "FROM run_log WHERE stage = 'ingestion' AND table_name IS NOT NULL"
)

BATCH_HEALTH = f"""
    SELECT run_id, table_name, job_name, status AS run_status, started_at, ended_at, {_DURATION_SECONDS_SQL} AS duration_seconds,
           error_message, source_system, extracted_count, written_count,
           extracted_count - written_count - quarantined_count AS unexplained_gap, unexplained_gap = 0 AS matched,
           checked_at, coalesce(parked, quarantined_count, 0) AS quarantined_row_count, last_quarantined_at,
           CASE WHEN status = 'failed' THEN 'pipeline_failed'
                WHEN unexplained_gap <> 0 THEN 'reconciliation_mismatch'
                WHEN parked > 0 THEN 'quarantined_rows_present'
                WHEN status = 'success' AND unexplained_gap = 0 THEN 'clean'
                ELSE 'incomplete_data' END AS batch_health_status
    FROM ({latest_record_sql(_FROM_INGESTION_RUNS, "run_id, table_name", "ended_at")})
    FULL JOIN ({latest_record_sql("FROM reconciliation_log", "run_id, table_name", "checked_at")}) USING (run_id, table_name)
    FULL JOIN (SELECT run_id, table_name, count(*) AS parked, max(quarantined_at) AS last_quarantined_at
               FROM quarantine_records GROUP BY ALL) USING (run_id, table_name)"""

RESULT_ROLLUP = """
    SELECT invocation_id, 0 AS result_number, run_id, job_name, NULL::VARCHAR AS table_name,
           if(failed > 0, 'failed', 'success') AS status, started_at, NULL::TIMESTAMP AS ended_at,
           NULL::BIGINT AS rows_processed, coalesce(passed, 0) AS tests_passed, coalesce(failed, 0) AS tests_failed,
           coalesce(warned, 0) AS tests_warned, NULL::VARCHAR AS error_message
    FROM (SELECT *, len([r FOR r IN results IF r.status IN ('pass', 'success')]) AS passed,
                 len([r FOR r IN results IF r.status IN ('fail', 'error')]) AS failed,
                 len([r FOR r IN results IF r.status = 'warn']) AS warned
          FROM check_runs)
    UNION ALL
    SELECT invocation_id, n::INT, run_id, job_name, r.unique_id, r.status, started_at,
           started_at + to_microseconds(TRY_CAST(r.execution_time * 1e6 AS BIGINT)), r.failures, NULL, NULL, NULL,
           r.message
    FROM (SELECT *, unnest(results) AS r, generate_subscripts(results, 1) AS n FROM check_runs)
    WHERE coalesce(r.status, '') NOT IN ('pass', 'success')"""

RUN_STATISTICS = f"""
    SELECT stage, job_name, table_name, count(*) AS attempt_count, count(DISTINCT run_id) AS run_count,
           count(*) FILTER (status = 'failed') AS failed_count, sum(rows_processed)::BIGINT AS total_rows,
           avg({_DURATION_SECONDS_SQL}) AS mean_seconds, max({_DURATION_SECONDS_SQL}) AS max_seconds,
           max(ended_at) FILTER (status = 'success') AS last_success_at
    FROM (SELECT DISTINCT * FROM run_log) GROUP BY ALL"""
