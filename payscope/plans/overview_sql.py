"""Reference SQL (DuckDB) for the daily overview reports at 2025-11-30."""

from payscope.plans.fact_sql import BROAD_SQL, STRICT_SQL, TRANSACTIONS_CTE

DAILY_CHANNEL_BREAKDOWN_SQL = f"""
WITH {TRANSACTIONS_CTE},
per AS (
    SELECT channel, count(*) AS transaction_count,
           sum(CASE WHEN {BROAD_SQL} THEN amount_usd ELSE 0 END) AS vol,
           count(DISTINCT merchant_id) AS merchant_count, count(DISTINCT user_id) AS user_count
    FROM transactions WHERE CAST(transaction_time AS DATE) = DATE '2025-11-30'
    GROUP BY channel
)
SELECT channel, transaction_count, CAST(vol AS DOUBLE) AS volume_usd, merchant_count, user_count,
       CASE WHEN CAST(sum(vol) OVER () AS DOUBLE) <> 0
            THEN CAST(vol AS DOUBLE) * 100 / CAST(sum(vol) OVER () AS DOUBLE) END AS volume_share
FROM per
"""


def _daily(policy: str, start: str, end: str) -> str:
    """Per creation day KPIs over [start, end], with first-seen merchants."""
    return f"""
first_seen AS (
    SELECT merchant_id, CAST(min(transaction_time) AS DATE) AS first_day
    FROM transactions GROUP BY merchant_id
),
marked AS (
    SELECT t.*, CAST(t.transaction_time AS DATE) AS d,
           coalesce(f.first_day = CAST(t.transaction_time AS DATE), false) AS is_new,
           {policy} AS ok
    FROM transactions t LEFT JOIN first_seen f ON f.merchant_id = t.merchant_id
    WHERE CAST(t.transaction_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
),
daily AS (
    SELECT d,
           sum(CASE WHEN ok THEN amount_usd ELSE 0 END) AS vol,
           count(CASE WHEN ok THEN 1 END) AS ok_n,
           count(*) AS n,
           CAST(sum(CASE WHEN ok THEN amount_usd END) AS DOUBLE)
               / NULLIF(count(CASE WHEN ok THEN amount_usd END), 0) AS mean_amt,
           count(DISTINCT CASE WHEN is_new THEN merchant_id END) AS new_n,
           sum(CASE WHEN ok AND is_new THEN amount_usd ELSE 0 END) AS new_vol,
           count(CASE WHEN ok AND is_new THEN 1 END) AS new_ok,
           count(DISTINCT channel) AS ch_n, count(DISTINCT merchant_id) AS m_n,
           count(DISTINCT user_id) AS u_n
    FROM marked GROUP BY d
),
kpi AS (
    SELECT d, CAST(vol AS DOUBLE) AS volume_usd, ok_n, n, mean_amt,
           CASE WHEN ok_n > 0 THEN CAST(vol AS DOUBLE) / ok_n ELSE 0 END AS ticket,
           CAST(ok_n AS DOUBLE) * 100 / n AS rate,
           new_n, CAST(new_vol AS DOUBLE) AS new_volume,
           CASE WHEN new_ok > 0 THEN CAST(new_vol AS DOUBLE) / new_ok ELSE 0 END AS new_ticket,
           ch_n, m_n, u_n
    FROM daily
)"""


DAILY_OVERVIEW_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_daily(BROAD_SQL, '2025-11-23', '2025-11-30')},
today AS (SELECT * FROM kpi WHERE d = DATE '2025-11-30'),
base AS (SELECT avg(volume_usd) AS bv, avg(mean_amt) AS bt FROM kpi WHERE d < DATE '2025-11-30'),
one AS (
    SELECT t.volume_usd, coalesce(t.ok_n, 0) AS success_count, coalesce(t.ticket, 0) AS ticket_usd,
           t.rate AS success_rate, coalesce(t.new_n, 0) AS new_merchant_count,
           t.new_volume AS new_merchant_volume_usd, coalesce(t.new_ticket, 0) AS new_merchant_ticket_usd,
           coalesce(t.ch_n, 0) AS active_channels, coalesce(t.m_n, 0) AS active_merchants,
           coalesce(t.u_n, 0) AS active_users, b.bv, b.bt
    FROM (SELECT 1 AS o) o LEFT JOIN today t ON true LEFT JOIN base b ON true
)
SELECT DATE '2025-11-30' AS report_date, volume_usd, success_count, ticket_usd, success_rate,
       new_merchant_count, new_merchant_volume_usd, new_merchant_ticket_usd,
       active_channels, active_merchants, active_users,
       CASE WHEN bv > 0 THEN (volume_usd - bv) * 100 / bv ELSE 0 END AS volume_vs_7d,
       CASE WHEN bt > 0 THEN (ticket_usd - bt) * 100 / bt ELSE 0 END AS ticket_vs_7d,
       CASE WHEN bv > 0 AND abs((volume_usd - bv) * 100 / bv) > 15 THEN 'HIGH_VOLATILITY'
            WHEN success_rate < 95 THEN 'LOW_SUCCESS_RATE'
            WHEN new_merchant_ticket_usd > ticket_usd * 2 THEN 'HIGH_NEW_MERCHANT_ACTIVITY'
            ELSE 'NORMAL' END AS risk_flag
FROM one
"""

MONTH_DAILY_OVERVIEW_SQL = f"""
WITH {TRANSACTIONS_CTE},
{_daily(STRICT_SQL, '2025-11-01', '2025-11-30')},
days AS (SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2025-11-30', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT days.d AS report_date, coalesce(volume_usd, 0) AS volume_usd, coalesce(ok_n, 0) AS success_count,
       coalesce(n, 0) AS transaction_count, coalesce(ticket, 0) AS ticket_usd,
       coalesce(rate, 0) AS success_rate, coalesce(new_n, 0) AS new_merchant_count,
       coalesce(new_volume, 0) AS new_merchant_volume_usd, coalesce(new_ticket, 0) AS new_merchant_ticket_usd,
       coalesce(ch_n, 0) AS active_channels, coalesce(m_n, 0) AS active_merchants,
       coalesce(u_n, 0) AS active_users
FROM days LEFT JOIN kpi ON kpi.d = days.d
"""

NEW_MERCHANTS_BY_DAY_SQL = f"""
WITH {TRANSACTIONS_CTE},
first_seen AS (
    SELECT merchant_id, CAST(min(transaction_time) AS DATE) AS first_day
    FROM transactions GROUP BY merchant_id
)
SELECT f.first_day, count(DISTINCT f.merchant_id) AS new_merchants, count(*) AS transactions,
       CAST(sum(CASE WHEN {BROAD_SQL} THEN t.amount_usd ELSE 0 END) AS DOUBLE) AS success_volume_usd
FROM transactions t JOIN first_seen f
  ON f.merchant_id = t.merchant_id AND CAST(t.transaction_time AS DATE) = f.first_day
GROUP BY f.first_day
"""

OVERVIEW_BOARD_SQL = f"""
WITH {TRANSACTIONS_CTE},
period AS (
    SELECT first_day, last_day FROM report_periods ORDER BY updated_at DESC, id DESC LIMIT 1
),
bounds AS (
    SELECT coalesce(p.first_day, DATE '2025-11-01') AS first_day,
           coalesce(p.last_day, DATE '2025-11-30') AS last_day
    FROM (SELECT 1 AS o) o LEFT JOIN period p ON true
),
{_daily(BROAD_SQL, '1900-01-01', '2999-12-31')},
days AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
),
filled AS (
    SELECT days.d, coalesce(volume_usd, 0) AS volume_usd, coalesce(ok_n, 0) AS success_count,
           coalesce(n, 0) AS transaction_count, coalesce(ticket, 0) AS ticket_usd,
           coalesce(rate, 0) AS success_rate, coalesce(new_n, 0) AS new_merchant_count,
           coalesce(new_volume, 0) AS new_merchant_volume_usd,
           coalesce(new_ticket, 0) AS new_merchant_ticket_usd
    FROM days LEFT JOIN kpi ON kpi.d = days.d
),
base AS (
    SELECT days.d, avg(k.volume_usd) AS bv, avg(k.ok_n) AS bn, avg(k.mean_amt) AS bt
    FROM days LEFT JOIN kpi k ON k.d BETWEEN days.d - 7 AND days.d - 1
    GROUP BY days.d
),
scored AS (
    SELECT f.*, b.bv, b.bn, b.bt,
           CASE WHEN b.bv > 0 THEN (f.volume_usd - b.bv) * 100 / b.bv END AS vol_vs,
           CASE WHEN b.bt > 0 THEN (f.ticket_usd - b.bt) * 100 / b.bt END AS tick_vs
    FROM filled f JOIN base b ON b.d = f.d
),
flagged AS (
    SELECT *, list_filter([
        CASE WHEN new_merchant_ticket_usd > ticket_usd * 2 THEN 'HIGH_NEW_MERCHANT_ACTIVITY' END,
        CASE WHEN abs(vol_vs) > 15 THEN 'HIGH_VOLATILITY' END,
        CASE WHEN success_rate < 95 THEN 'LOW_SUCCESS_RATE' END], lambda x: x IS NOT NULL) AS fl
    FROM scored
)
SELECT d AS report_date, volume_usd, success_count, transaction_count, ticket_usd, success_rate,
       new_merchant_count, new_merchant_volume_usd, new_merchant_ticket_usd,
       bv AS avg_volume_7d, bn AS avg_success_count_7d, bt AS avg_ticket_7d,
       vol_vs AS volume_vs_7d, tick_vs AS ticket_vs_7d,
       CASE WHEN len(fl) > 0 THEN array_to_string(fl, ', ') END AS flags,
       CASE len(fl) WHEN 0 THEN 'NORMAL' WHEN 1 THEN 'CAUTION' ELSE 'ALERT' END AS status,
       TIMESTAMPTZ '2025-12-01 00:00:00+00' AS generated_at
FROM flagged
"""
