"""Reference SQL (DuckDB) for the weekly merchant rankings at 2025-11-30."""

from payscope.plans.fact_sql import STRICT_SQL, TRANSACTIONS_CTE

MERCHANT_NAMES_CTE = """
names AS (
    SELECT merchant_no AS merchant_id, max(merchant_name) AS merchant_name
    FROM (SELECT merchant_no, merchant_name FROM payin_orders
          UNION ALL SELECT merchant_no, merchant_name FROM payout_orders)
    GROUP BY merchant_no
)"""

_DAILY = f"""
WITH {TRANSACTIONS_CTE},
{MERCHANT_NAMES_CTE},
daily AS (
    SELECT transaction_date, merchant_id,
           sum(CASE WHEN {STRICT_SQL} THEN amount_usd ELSE 0 END) AS vol,
           count(CASE WHEN {STRICT_SQL} THEN 1 END) AS success_count,
           count(*) AS transaction_count
    FROM transactions
    WHERE transaction_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
    GROUP BY transaction_date, merchant_id
),
ranked AS (
    SELECT *, CAST(vol AS DOUBLE) AS volume_usd,
           rank() OVER (PARTITION BY transaction_date ORDER BY vol DESC NULLS LAST) AS vr,
           rank() OVER (PARTITION BY transaction_date ORDER BY success_count DESC) AS cr,
           CASE WHEN CAST(sum(vol) OVER (PARTITION BY transaction_date) AS DOUBLE) <> 0
                THEN CAST(vol AS DOUBLE) * 100 / CAST(sum(vol) OVER (PARTITION BY transaction_date) AS DOUBLE)
           END AS market_share
    FROM daily
),
trend AS (
    SELECT merchant_id, CASE WHEN e > 0 THEN (r - e) * 100 / e END AS trend_pct
    FROM (SELECT merchant_id,
                 avg(CASE WHEN transaction_date >= DATE '2025-11-27' THEN volume_usd END) AS r,
                 avg(CASE WHEN transaction_date < DATE '2025-11-27' THEN volume_usd END) AS e
          FROM ranked GROUP BY merchant_id)
),
labelled AS (
    SELECT merchant_id, trend_pct,
           CASE WHEN trend_pct > 20 THEN 'RISING' WHEN trend_pct < -20 THEN 'DECLINING'
                WHEN trend_pct IS NULL THEN 'NEW_OR_DATA_INSUFFICIENT' ELSE 'STABLE' END AS trend
    FROM trend
)"""

TOP_MERCHANTS_BY_VOLUME_SQL = (
    _DAILY
    + """,
mean_rank AS (SELECT merchant_id, avg(vr) AS mean_rank FROM ranked WHERE vr <= 20 GROUP BY merchant_id),
today AS (SELECT merchant_id, vr AS rank_today FROM ranked WHERE transaction_date = DATE '2025-11-30')
SELECT k.transaction_date AS report_date, k.merchant_id, n.merchant_name, k.vr AS rank,
       k.volume_usd, k.success_count, k.transaction_count, k.market_share, l.trend, l.trend_pct,
       CASE WHEN t.rank_today < m.mean_rank THEN 'IMPROVING'
            WHEN t.rank_today > m.mean_rank THEN 'DECLINING' ELSE 'STABLE' END AS rank_trend,
       t.rank_today, m.mean_rank
FROM ranked k
LEFT JOIN labelled l ON l.merchant_id = k.merchant_id
LEFT JOIN mean_rank m ON m.merchant_id = k.merchant_id
LEFT JOIN today t ON t.merchant_id = k.merchant_id
LEFT JOIN names n ON n.merchant_id = k.merchant_id
WHERE k.vr <= 20
"""
)

TOP_MERCHANTS_BY_COUNT_SQL = (
    _DAILY
    + """
SELECT k.transaction_date AS report_date, k.merchant_id, n.merchant_name, k.cr AS rank,
       k.success_count, k.transaction_count, k.volume_usd,
       CASE WHEN k.success_count <> 0 THEN k.volume_usd / k.success_count END AS ticket_usd,
       l.trend, l.trend_pct
FROM ranked k
LEFT JOIN labelled l ON l.merchant_id = k.merchant_id
LEFT JOIN names n ON n.merchant_id = k.merchant_id
WHERE k.cr <= 20
"""
)

NEW_TOP_MERCHANTS_SQL = (
    _DAILY
    + """
SELECT k.merchant_id, n.merchant_name, k.vr AS rank, k.volume_usd, 'NEW_IN_TOP20' AS status
FROM ranked k LEFT JOIN names n ON n.merchant_id = k.merchant_id
WHERE k.transaction_date = DATE '2025-11-30' AND k.vr <= 20
  AND k.merchant_id NOT IN (SELECT merchant_id FROM ranked
                            WHERE transaction_date = DATE '2025-11-29' AND vr <= 20)
"""
)

CONSISTENT_TOP_MERCHANTS_SQL = (
    _DAILY
    + """
SELECT k.merchant_id, n.merchant_name, count(*) AS days_in_top, avg(k.volume_usd) AS avg_volume_usd,
       avg(k.vr) AS avg_rank,
       CASE WHEN count(*) = 7 THEN 'DOMINANT' ELSE 'CONSISTENT' END AS level
FROM ranked k LEFT JOIN names n ON n.merchant_id = k.merchant_id
WHERE k.vr <= 20
GROUP BY k.merchant_id, n.merchant_name
HAVING count(*) >= 5
"""
)
