"""Reference SQL (DuckDB) for the per-merchant features at 2025-11-30 / 2025-11."""

from payscope.plans.fact_sql import STRICT_SQL, TRANSACTIONS_CTE


def _strict_between(start: str, end: str) -> str:
    return (
        f"ok AS (SELECT * FROM transactions WHERE {STRICT_SQL} "
        f"AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}')"
    )


LARGE_PAYMENT_COUNTS_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_strict_between('2025-11-23', '2025-11-30')},
per AS (
    SELECT merchant_id, count(*) AS success_count, sum(amount_usd) AS vol,
           CAST(sum(amount_usd) AS DOUBLE) / count(*) AS ticket_usd
    FROM ok GROUP BY merchant_id
)
SELECT p.merchant_id, p.success_count, CAST(p.vol AS DOUBLE) AS volume_usd, p.ticket_usd,
       count(o.amount_usd) FILTER (WHERE CAST(o.amount_usd AS DOUBLE) > 3 * p.ticket_usd) AS large_count,
       100.0 * count(o.amount_usd) FILTER (WHERE CAST(o.amount_usd AS DOUBLE) > 3 * p.ticket_usd)
           / p.success_count AS large_ratio
FROM per p JOIN ok o ON o.merchant_id = p.merchant_id
GROUP BY p.merchant_id, p.success_count, p.vol, p.ticket_usd
"""

MEDIAN_AMOUNT_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_strict_between('2025-11-23', '2025-11-30')},
pos AS (
    SELECT merchant_id, CAST(amount_usd AS DOUBLE) AS a,
           row_number() OVER (PARTITION BY merchant_id ORDER BY amount_usd ASC NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY merchant_id) AS n
    FROM ok
)
SELECT merchant_id, any_value(n) AS rows,
       CASE WHEN any_value(n) % 2 = 1 THEN max(a) FILTER (WHERE rn = (n + 1) // 2)
            ELSE avg(a) FILTER (WHERE rn IN (n // 2, n // 2 + 1)) END AS median_amount_usd
FROM pos GROUP BY merchant_id
"""

MERCHANT_FLOW_BALANCE_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_strict_between('2025-10-31', '2025-11-30')},
per AS (
    SELECT merchant_id,
           count(*) FILTER (WHERE transaction_type = 'payin') AS payin_count,
           count(*) FILTER (WHERE transaction_type = 'payout') AS payout_count,
           CAST(coalesce(sum(amount_usd) FILTER (WHERE transaction_type = 'payin'), 0) AS DOUBLE) AS i,
           CAST(coalesce(sum(amount_usd) FILTER (WHERE transaction_type = 'payout'), 0) AS DOUBLE) AS o
    FROM ok GROUP BY merchant_id
)
SELECT merchant_id, payin_count, payout_count, i AS payin_volume_usd, o AS payout_volume_usd,
       i - o AS net_flow_usd,
       abs(i - o) / nullif(greatest(i, o), 0) AS imbalance_max,
       CASE WHEN i + o > 0 THEN 100 * abs(i - o) / (i + o) ELSE 0 END AS imbalance_pct
FROM per
"""

MERCHANT_LOOKBACK_METRICS_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_strict_between('2025-06-03', '2025-11-30')},
per AS (
    SELECT merchant_id,
           count(*) FILTER (WHERE transaction_date >= DATE '2025-10-31') AS count_30d,
           CAST(sum(amount_usd) FILTER (WHERE transaction_date >= DATE '2025-10-31') AS DOUBLE) AS v30,
           count(*) AS count_180d, CAST(sum(amount_usd) AS DOUBLE) AS v180
    FROM ok GROUP BY merchant_id
)
SELECT merchant_id, count_30d, v30 AS volume_30d, count_180d, v180 AS volume_180d,
       CASE WHEN v180 > 0 THEN (coalesce(v30, 0) - v180 / 6) * 100 / (v180 / 6) END AS growth_pct,
       count_180d / 6.0 AS baseline_count,
       CASE WHEN v180 IS NULL THEN 0 ELSE v180 / (count_180d / 6.0) END AS baseline_volume_usd
FROM per
"""

TOP_USER_CONCENTRATION_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_strict_between('2025-10-31', '2025-11-30')},
pairs AS (SELECT merchant_id, user_id, sum(amount_usd) AS v FROM ok GROUP BY merchant_id, user_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id
                                 ORDER BY v DESC NULLS LAST, user_id ASC NULLS FIRST) AS r
    FROM pairs
)
SELECT merchant_id, count(*) AS users,
       CASE WHEN CAST(sum(v) AS DOUBLE) <> 0
            THEN 100 * CAST(sum(v) FILTER (WHERE r <= 10) AS DOUBLE) / CAST(sum(v) AS DOUBLE) END AS top_share
FROM ranked GROUP BY merchant_id
"""

MERCHANT_MONTHLY_STABILITY_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_strict_between('2025-05-01', '2025-10-31')},
monthly AS (
    SELECT merchant_id, date_trunc('month', transaction_date) AS m,
           CAST(sum(amount_usd) AS DOUBLE) AS vol, count(*) AS n
    FROM ok GROUP BY merchant_id, date_trunc('month', transaction_date)
),
moves AS (
    SELECT *, lag(vol) OVER (PARTITION BY merchant_id ORDER BY m) AS prev FROM monthly
)
SELECT merchant_id, count(*) AS months, avg(vol) AS mean_volume_usd,
       stddev_pop(vol) AS stddev_volume_usd,
       CASE WHEN avg(vol) > 0 THEN 100 * stddev_pop(vol) / avg(vol) END AS cv_volume,
       avg(n) AS mean_count,
       CASE WHEN avg(n) > 0 THEN 100 * stddev_pop(n) / avg(n) END AS cv_count,
       count(*) FILTER (WHERE vol > prev) AS up_months,
       count(*) FILTER (WHERE vol < prev) AS down_months
FROM moves GROUP BY merchant_id
"""

MERCHANT_TENURE_SQL = """
WITH rows AS (
    SELECT merchant_no, create_time FROM payin_orders
    UNION ALL SELECT merchant_no, create_time FROM payout_orders
),
m AS (SELECT merchant_no, CAST(min(create_time) AS DATE) AS join_date FROM rows GROUP BY merchant_no)
SELECT m.merchant_no AS merchant_id, m.join_date,
       CAST(DATE '2025-11-30' - m.join_date AS BIGINT) AS age_days,
       (DATE '2025-11-30' - m.join_date) / 30.0 AS age_months,
       CASE WHEN DATE '2025-11-30' - m.join_date < 30 THEN 'NEW_USER' ELSE 'EXISTING_USER' END AS category,
       CASE lower(trim(a.risk_level)) WHEN 'high' THEN 'HIGH_RISK' WHEN 'medium' THEN 'MEDIUM_RISK'
            WHEN 'low' THEN 'LOW_RISK' ELSE 'UNKNOWN_RISK' END AS risk_class
FROM m LEFT JOIN merchant_attributes a ON a.merchant_no = m.merchant_no
"""
