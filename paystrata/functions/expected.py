"""DuckDB equivalents of the conversions, used by the reference SQL in each package's ``expected`` module.

The reference SQL defines a job's expected output as directly as possible, without regard for scale. Jobs never
run it; the tests compare job output against it.
"""


def time_sql(value: str) -> str:
    trimmed = f"trim({value}, ' ')"
    offset_re = r"'(:\d\d(?:\.\d+)?)(?:\+|(-))(\d\d:\d\d)$'"
    return rf"""CASE
        WHEN regexp_matches({trimmed}, {offset_re}) THEN TRY_CAST(regexp_replace({trimmed}, {offset_re}, '\1') AS TIMESTAMP)
            - TRY_CAST(regexp_extract({trimmed}, {offset_re}, 2) || regexp_extract({trimmed}, {offset_re}, 3) AS INTERVAL)
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d') THEN try_strptime({trimmed}, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):.*)?') THEN TRY_CAST({trimmed} AS TIMESTAMP)
    END"""


def date_sql(value: str) -> str:
    trimmed = f"trim({value}, ' ')"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({trimmed} AS DATE)
    END"""


def decimal_sql(value: str, precision: int = 18, scale: int = 2) -> str:
    return f"TRY_CAST(({value})::VARCHAR AS DECIMAL({precision}, {scale}))"


def flag_sql(value: str) -> str:
    return f"""CASE
        WHEN lower(trim({value}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim({value}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END"""


def latest_record_sql(query: str, keys: str, order_columns: str) -> str:
    """Return SQL for the latest row per key by ``order_columns``, breaking ties on all columns. Nulls rank lowest."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in [*order_columns.split(", "), "COLUMNS(*)"]
    )
    return f"SELECT DISTINCT ON ({keys}) * FROM ({query}) ORDER BY {order_by}"
