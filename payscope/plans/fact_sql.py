"""Reference SQL (DuckDB dialect) for the fact table, shared by report SQL.

These statements restate what each report returns in plain SQL over the
stored tables, registered as views under their table names. Tests run them
next to the Spark jobs and compare results.
"""

# Status and amount rules of the canonical transaction table. The raw
# amount is widened before multiplying so the exact product fits.
TRANSACTIONS_CTE = """
rates AS (
    SELECT upper(currency_code) AS cur, rate_date AS day, to_usd_rate AS rate FROM fx_rates
),
payin_rows AS (
    SELECT p.*, upper(coalesce(p.channel_order_status, p.payrespinfo_code)) AS st
    FROM payin_orders p
),
payout_rows AS (
    SELECT p.*, upper(p.transaction_status) AS st FROM payout_orders p
),
transactions AS (
    SELECT p.trade_no AS transaction_id, 'payin' AS transaction_type,
           CAST(p.busi_date AS DATE) AS transaction_date, p.merchant_no AS merchant_id,
           p.merchant_name, p.user_unique_identification AS user_id, p.channel,
           p.create_time AS transaction_time, p.st AS status,
           CAST(CASE WHEN coalesce(p.st IN ('SUCCESS','SUCCEEDED','APPROVAL','AUTORIZADO','PAID'), false) = false THEN 0
                     WHEN upper(p.pay_currency) = 'USD' THEN p.pay_amount
                     ELSE CAST(p.pay_amount AS DECIMAL(28,8)) * r.rate END AS DECIMAL(37,16)) AS amount_usd
    FROM payin_rows p
    LEFT JOIN rates r ON r.cur = upper(p.pay_currency) AND r.day = CAST(p.busi_date AS DATE)
    UNION ALL
    SELECT p.transaction_id, 'payout', CAST(p.busi_date AS DATE), p.merchant_no,
           p.merchant_name, p.user_unique_identification, p.thirdparty_channel,
           p.create_time, p.st,
           CAST(CASE WHEN coalesce(p.st IN ('SUCCESS','PAID'), false) = false THEN 0
                     WHEN upper(p.payout_currency) = 'USD' THEN p.amount
                     ELSE CAST(p.amount AS DECIMAL(28,8)) * r.rate END AS DECIMAL(37,16))
    FROM payout_rows p
    LEFT JOIN rates r ON r.cur = upper(p.payout_currency) AND r.day = CAST(p.create_time AS DATE)
)"""

BROAD_SQL = "coalesce(status IN ('SUCCESS','SUCCEEDED','APPROVAL','AUTORIZADO','PAID'), false)"
STRICT_SQL = "coalesce(status = 'SUCCESS', false)"

BUILD_TRANSACTIONS_SQL = (
    "WITH "
    + TRANSACTIONS_CTE
    + """
SELECT transaction_id, transaction_type, transaction_date, merchant_id, user_id, channel,
       transaction_time, status, amount_usd
FROM transactions"""
)

DERIVE_MERCHANTS_SQL = """
WITH rows AS (
    SELECT merchant_no, merchant_name, create_time FROM payin_orders
    UNION ALL SELECT merchant_no, merchant_name, create_time FROM payout_orders
)
SELECT r.merchant_no AS merchant_id, max(r.merchant_name) AS merchant_name,
       CAST(min(r.create_time) AS DATE) AS join_date, 'active' AS status,
       any_value(a.industry) AS industry, any_value(lower(trim(a.risk_level))) AS risk_level,
       any_value(a.business_type) AS business_type,
       any_value(a.registered_country) AS registered_country
FROM rows r LEFT JOIN merchant_attributes a ON a.merchant_no = r.merchant_no
GROUP BY r.merchant_no
"""

DERIVE_USERS_SQL = """
WITH rows AS (
    SELECT user_unique_identification AS u, create_time FROM payin_orders
    UNION ALL SELECT user_unique_identification, create_time FROM payout_orders
)
SELECT u AS user_id, CAST(min(create_time) AS DATE) AS registration_date, 'active' AS status,
       CAST(NULL AS VARCHAR) AS user_name, CAST(NULL AS VARCHAR) AS risk_status
FROM rows GROUP BY u
"""

RESOLVE_REPORT_PERIOD_SQL = """
WITH newest AS (
    SELECT id, first_day, last_day FROM report_periods
    ORDER BY updated_at DESC, id DESC LIMIT 1
)
SELECT n.id, coalesce(n.first_day, DATE '2025-11-01') AS first_day,
       coalesce(n.last_day, DATE '2025-11-30') AS last_day
FROM (SELECT 1 AS one) o LEFT JOIN newest n ON true
"""
