"""Reference SQL (DuckDB) for the tables that are kept current."""

from payscope.plans.fact_sql import BROAD_SQL, STRICT_SQL, TRANSACTIONS_CTE

# Holds where no order has two different deliveries with the same latest time.
CURRENT_PAYIN_ORDERS_SQL = """
SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_no ORDER BY update_time DESC NULLS LAST,
        busi_date DESC NULLS LAST, merchant_no DESC NULLS LAST, merchant_name DESC NULLS LAST,
        user_unique_identification DESC NULLS LAST, channel DESC NULLS LAST, create_time DESC NULLS LAST,
        channel_order_status DESC NULLS LAST, payrespinfo_code DESC NULLS LAST, pay_currency DESC NULLS LAST,
        pay_amount DESC NULLS LAST) AS n
    FROM payin_orders
) WHERE n = 1
"""

PAYMENT_ROLLUP_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT transaction_date, transaction_type, merchant_id, user_id, count(*) AS transaction_count,
       count(*) FILTER ({STRICT_SQL}) AS success_count,
       CAST(sum(amount_usd) FILTER ({STRICT_SQL}) AS DOUBLE) AS volume_usd,
       count(*) FILTER ({STRICT_SQL} AND hour(transaction_time) <= 6) AS off_hours_count,
       count(*) FILTER ({BROAD_SQL}) AS paid_count,
       CAST(sum(amount_usd) FILTER ({BROAD_SQL}) AS DOUBLE) AS paid_volume_usd,
       CAST(max(amount_usd) FILTER ({BROAD_SQL}) AS DOUBLE) AS max_amount_usd
FROM transactions GROUP BY ALL
"""

DAILY_KPIS_SQL = """
WITH rates AS (SELECT upper(currency_code) AS cur, rate_date AS day, to_usd_rate AS rate FROM fx_rates),
raw AS (
    SELECT CAST(busi_date AS DATE) AS transaction_date, 'payin' AS transaction_type, create_time, update_time AS end_time,
           upper(coalesce(channel_order_status, payrespinfo_code)) AS status, upper(pay_currency) AS cur,
           CAST(busi_date AS DATE) AS day, pay_amount AS amount, true AS is_payin
    FROM payin_orders
    UNION ALL
    SELECT CAST(busi_date AS DATE), 'payout', create_time, final_time, upper(transaction_status), upper(payout_currency),
           CAST(create_time AS DATE), amount, false
    FROM payout_orders
),
rows AS (
    SELECT raw.*, coalesce(status IN ('SUCCESS', 'SUCCEEDED', 'APPROVAL', 'AUTORIZADO', 'PAID'), false) AS ok, rate
    FROM raw LEFT JOIN rates USING (cur, day)
)
SELECT transaction_date, transaction_type, count(*) AS transaction_count, count(*) FILTER (ok) AS success_count,
       100.0 * count(*) FILTER (ok) / count(*) AS success_rate,
       sum(CASE WHEN NOT ok OR (NOT is_payin AND status NOT IN ('SUCCESS', 'PAID')) THEN 0
                WHEN cur = 'USD' THEN CAST(amount AS DOUBLE) ELSE CAST(amount AS DOUBLE) * rate END) AS volume_usd,
       avg(epoch_us(end_time) - epoch_us(create_time)) FILTER (ok AND end_time IS NOT NULL) / 1e6 AS avg_duration_seconds
FROM rows GROUP BY ALL
"""
