"""Reference SQL (DuckDB) for the detail projections and constraint checks."""

PAYIN_DETAIL_SQL = """
SELECT busi_date, trade_no, out_trade_no, merchant_no, merchant_name, app_id,
       CAST(NULL AS VARCHAR) AS app_name, method, channel, order_currency, order_amount,
       pay_currency, pay_amount, CAST(NULL AS VARCHAR) AS settle_currency,
       CAST(NULL AS DECIMAL(18,8)) AS settle_amount, channel_order_status,
       CAST(NULL AS VARCHAR) AS trade_status, create_time, update_time, user_unique_identification,
       region, CAST(NULL AS BIGINT) AS order_duration, CAST(NULL AS BIGINT) AS initial2progress_order_duraion,
       CAST(NULL AS BIGINT) AS progress2final_order_duraion, CAST(NULL AS BIGINT) AS initial2final_order_duraion
FROM payin_orders
"""

PAYOUT_DETAIL_SQL = """
SELECT busi_date, CAST(NULL AS VARCHAR) AS id, merchant_no AS merchant_id, CAST(NULL AS VARCHAR) AS app_id,
       transaction_id, reference_id, CAST(NULL AS VARCHAR) AS beneficiary_id, username, phone, email,
       country, amount, payout_currency, arrival_amount, CAST(NULL AS VARCHAR) AS arrival_account,
       transaction_status, CAST(NULL AS VARCHAR) AS method, thirdparty_channel, user_unique_identification,
       CAST(NULL AS VARCHAR) AS arrival_unique_identification, create_time, update_time,
       CAST(NULL AS TIMESTAMP) AS initial_time, CAST(NULL AS TIMESTAMP) AS progress_time, final_time,
       CAST(NULL AS BIGINT) AS order_final_duration, CAST(NULL AS BIGINT) AS order_final_duration_exclude_weekend
FROM payout_orders
"""


def _dup(table: str, key_sql: str, columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'duplicate_key' AS check_name, '{columns}' AS columns,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violating_rows,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key_sql})"""


def _nulls(table: str, column: str) -> str:
    return f"""
SELECT '{table}', 'not_null', '{column}', count(*) FILTER (WHERE {column} IS NULL), CAST(0 AS BIGINT)
FROM {table}"""


CHECK_RAW_CONSTRAINTS_SQL = " UNION ALL ".join(
    [
        _dup("payin_orders", "trade_no", "trade_no"),
        *[_nulls("payin_orders", c) for c in ("busi_date", "trade_no", "merchant_no", "create_time")],
        _dup("payout_orders", "transaction_id", "transaction_id"),
        *[_nulls("payout_orders", c) for c in ("busi_date", "transaction_id", "merchant_no", "create_time")],
        _dup("fx_rates", "upper(currency_code), rate_date", "currency_code,rate_date"),
        *[_nulls("fx_rates", c) for c in ("currency_code", "to_usd_rate", "rate_date")],
    ]
)

LOAD_RAW_FEEDS_SQL = """
SELECT 'payin_orders' AS feed, 'ods_payin_orders' AS target, 'replace' AS mode, count(*) AS rows_written FROM payin_orders
UNION ALL
SELECT 'payout_orders', 'ods_payout_orders', 'replace', count(*) FROM payout_orders
"""

# Feed lines split on commas outside double quotes; quoted fields unquoted
# with doubled quotes collapsed; empty fields NULL; the first line of each
# file loses a leading byte-order mark.
_FIELDS = ["busi_date", "trade_no", "merchant_no", "merchant_name", "user_unique_identification", "channel",
           "create_time", "channel_order_status", "payrespinfo_code", "pay_currency", "pay_amount"]
_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _field(i: int) -> str:
    f = f"f[{i + 1}]"
    return (
        f"CASE WHEN len(f) < {i + 1} OR {f} = '' THEN NULL "
        f"WHEN starts_with({f}, '\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
    )


def _time(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_TIME_RE}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


_PARSED = f"""
WITH clean AS (
    SELECT file_name, line_no, CASE WHEN line_no = 1 THEN ltrim(line, chr(65279)) ELSE line END AS line
    FROM feed_lines
),
split AS (
    SELECT file_name, line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f FROM clean
),
raw AS (
    SELECT file_name, line_no, len(f) AS field_count,
           {", ".join(f"{_field(i)} AS {name}" for i, name in enumerate(_FIELDS))}
    FROM split
),
typed AS (
    SELECT *, {_time("busi_date")} AS busi_ts, {_time("create_time")} AS create_ts,
           TRY_CAST(pay_amount AS DECIMAL(18,8)) AS amount
    FROM raw
),
checked AS (
    SELECT *,
           CASE WHEN field_count <> 11 THEN 'expected 11 fields, found ' || field_count
                WHEN (busi_date IS NOT NULL AND busi_ts IS NULL) OR (create_time IS NOT NULL AND create_ts IS NULL)
                     THEN 'unparseable time'
                WHEN pay_amount IS NOT NULL AND amount IS NULL THEN 'unparseable amount'
                WHEN busi_date IS NULL OR trade_no IS NULL OR merchant_no IS NULL OR create_time IS NULL
                     THEN 'missing required value' END AS problem,
           field_count <> 11 OR busi_ts IS NULL OR create_ts IS NULL AS summary_bad
    FROM typed
)"""

FEED_LOAD_SUMMARY_SQL = (
    _PARSED
    + """
SELECT file_name, 'ods_payin_orders' AS target, count(*) AS rows, CAST(arg_min(field_count, line_no) AS BIGINT) AS columns,
       count(*) FILTER (WHERE summary_bad) AS bad_lines, count(*) FILTER (WHERE summary_bad) = 0 AS loadable
FROM checked GROUP BY file_name
"""
)

REJECTED_FEED_FILES_SQL = (
    _PARSED
    + """
SELECT file_name, min(line_no) AS first_bad_line, arg_min(problem, line_no) AS problem, count(*) AS bad_lines
FROM checked WHERE problem IS NOT NULL GROUP BY file_name
"""
)

LOAD_PAYIN_FEED_FILES_SQL = (
    _PARSED
    + """
SELECT busi_ts AS busi_date, trade_no, merchant_no, merchant_name, user_unique_identification, channel,
       create_ts AS create_time, channel_order_status, payrespinfo_code, pay_currency, amount AS pay_amount,
       file_name, line_no
FROM checked
WHERE file_name NOT IN (SELECT file_name FROM checked WHERE problem IS NOT NULL)
"""
)
