"""Reference SQL (DuckDB) for missing exports and missing rates."""

RECONCILE_FLAT_EXPORT_SQL = """
WITH rows AS (
    SELECT merchant_no AS m, merchant_name, coalesce(channel_order_status, payrespinfo_code) AS st, pay_currency, pay_amount,
           create_time AS t, channel, user_unique_identification AS u, 1 AS r, 0 AS e
    FROM payin_orders
    UNION ALL
    SELECT merchant_id, merchant_name, status, pay_currency, pay_amount, pay_time, pay_channel, user_id, 0, 1 FROM payin_export
),
copies AS (
    SELECT * EXCLUDE (r, e), sum(r) AS n, sum(e) AS k FROM rows
    WHERE CAST(t AS DATE) BETWEEN DATE '2025-11-30' - 59 AND DATE '2025-11-30' GROUP BY ALL
)
SELECT m AS merchant_id, CAST(t AS DATE) AS day, sum(n) AS raw_rows, sum(k) AS export_rows,
       sum(greatest(n - k, 0)) AS missing_rows, sum(greatest(k - n, 0)) AS unexpected_rows
FROM copies GROUP BY ALL
"""

UNCONVERTED_VOLUME_SQL = """
WITH rates AS (SELECT upper(currency_code) AS cur, rate_date AS day, avg(CAST(to_usd_rate AS DOUBLE)) AS rate FROM fx_rates GROUP BY ALL),
paid AS (
    SELECT 'payin' AS kind, upper(pay_currency) AS cur, CAST(busi_date AS DATE) AS day, pay_amount AS amount FROM payin_orders
    WHERE upper(coalesce(channel_order_status, payrespinfo_code)) IN ('SUCCESS', 'SUCCEEDED', 'APPROVAL', 'AUTORIZADO', 'PAID')
    UNION ALL
    SELECT 'payout', upper(payout_currency), CAST(create_time AS DATE), amount FROM payout_orders WHERE upper(transaction_status) IN ('SUCCESS', 'PAID')
),
missing AS (
    SELECT kind, cur, day, count(*) AS n, sum(amount) AS amount FROM paid
    WHERE amount IS NOT NULL AND cur IS DISTINCT FROM 'USD' AND NOT EXISTS (SELECT 1 FROM rates r WHERE r.cur = paid.cur AND r.day = paid.day)
    GROUP BY ALL
)
SELECT kind AS transaction_type, m.cur AS currency, m.day AS rate_day, n AS transaction_count, amount AS native_amount,
       r.day AS last_rate_date, CAST(amount AS DOUBLE) * r.rate AS estimated_usd
FROM missing m LEFT JOIN rates r ON r.cur = m.cur AND r.day = (SELECT max(day) FROM rates x WHERE x.cur = m.cur AND x.day < m.day)
"""
