"""Reference SQL (DuckDB) for the user investigation at 2025-11-30."""

from payscope.plans.fact_sql import BROAD_SQL, TRANSACTIONS_CTE

_OK = BROAD_SQL
_WINDOW = "transaction_date BETWEEN DATE '2025-06-03' AND DATE '2025-11-30'"

_METRICS = f"""
    count(*) FILTER (WHERE {_OK}) AS success_count,
    count(*) AS transaction_count,
    sum(CASE WHEN {_OK} THEN amount_usd ELSE 0 END) AS vol,
    CAST(avg(CASE WHEN {_OK} THEN amount_usd END) AS DOUBLE) AS avg_amount_usd,
    CAST(max(CASE WHEN {_OK} THEN amount_usd END) AS DOUBLE) AS max_amount_usd,
    100.0 * count(*) FILTER (WHERE {_OK}) / count(*) AS success_rate,
    count(*) FILTER (WHERE {_OK} AND transaction_type = 'payin') AS payin_count,
    count(*) FILTER (WHERE {_OK} AND transaction_type = 'payout') AS payout_count,
    sum(CASE WHEN {_OK} AND transaction_type = 'payin' THEN amount_usd ELSE 0 END) AS pin,
    sum(CASE WHEN {_OK} AND transaction_type = 'payout' THEN amount_usd ELSE 0 END) AS pout"""

_FLOWS = """payin_count, payout_count, CAST(pin AS DOUBLE) AS payin_volume_usd,
       CAST(pout AS DOUBLE) AS payout_volume_usd, CAST(pin - pout AS DOUBLE) AS net_flow_usd"""

USER_PROFILE_SQL = f"""
WITH {TRANSACTIONS_CTE},
users AS (
    SELECT u AS user_id, CAST(min(create_time) AS DATE) AS registration_date
    FROM (SELECT user_unique_identification AS u, create_time FROM payin_orders
          UNION ALL SELECT user_unique_identification, create_time FROM payout_orders)
    GROUP BY u
),
daily AS (
    SELECT user_id, transaction_date, {_METRICS}
    FROM transactions WHERE {_OK} AND {_WINDOW}
    GROUP BY user_id, transaction_date
),
per AS (
    SELECT user_id, sum(success_count) AS n, sum(vol) AS vol, count(*) AS days,
           avg(avg_amount_usd) AS avg_daily_amount_usd, max(max_amount_usd) AS max_amount_usd,
           sum(pin) AS pin, sum(pout) AS pout
    FROM daily GROUP BY user_id
)
SELECT u.user_id, u.registration_date,
       CAST(DATE '2025-11-30' - u.registration_date AS BIGINT) AS age_days,
       CASE WHEN DATE '2025-11-30' - u.registration_date < 30 THEN 'NEW_USER' ELSE 'EXISTING_USER' END AS user_category,
       'UNKNOWN_RISK' AS risk_class,
       CAST(coalesce(p.n, 0) AS BIGINT) AS success_count, CAST(p.vol AS DOUBLE) AS volume_usd,
       coalesce(p.days, 0) AS active_days, p.avg_daily_amount_usd, p.max_amount_usd,
       CAST(p.pin AS DOUBLE) AS payin_volume_usd, CAST(p.pout AS DOUBLE) AS payout_volume_usd,
       CAST(p.pin - p.pout AS DOUBLE) AS net_flow_usd
FROM users u LEFT JOIN per p ON p.user_id IS NOT DISTINCT FROM u.user_id
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH {TRANSACTIONS_CTE},
daily AS (
    SELECT user_id, transaction_date, {_METRICS},
           count(DISTINCT channel) AS channels, count(DISTINCT merchant_id) AS merchants,
           count(*) FILTER (WHERE hour(transaction_time) BETWEEN 0 AND 6) AS off_hours_count,
           count(*) FILTER (WHERE hour(transaction_time) BETWEEN 9 AND 17) AS business_hours_count,
           count(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) AS weekend_count
    FROM transactions WHERE transaction_date BETWEEN DATE '2025-10-31' AND DATE '2025-11-30'
    GROUP BY user_id, transaction_date
)
SELECT user_id, transaction_date, success_count, transaction_count, CAST(vol AS DOUBLE) AS volume_usd,
       avg_amount_usd, max_amount_usd, success_rate, {_FLOWS}, channels, merchants,
       off_hours_count, business_hours_count, weekend_count,
       CASE WHEN off_hours_count > business_hours_count THEN 'MOSTLY_OFF_HOURS'
            WHEN off_hours_count > 0 THEN 'SOME_OFF_HOURS' ELSE 'NORMAL_HOURS' END AS time_pattern,
       CASE WHEN weekend_count > 0 THEN 'WEEKEND' ELSE 'WEEKDAY' END AS day_type
FROM daily
"""

USER_MERCHANT_CONCENTRATION_SQL = f"""
WITH {TRANSACTIONS_CTE},
pairs AS (
    SELECT user_id, merchant_id, {_METRICS},
           count(DISTINCT transaction_date) AS active_days,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM transactions WHERE {_OK} AND {_WINDOW}
    GROUP BY user_id, merchant_id
),
ranked AS (
    SELECT *,
           CASE WHEN sum(CAST(vol AS DOUBLE)) OVER (PARTITION BY user_id) <> 0
                THEN 100 * CAST(vol AS DOUBLE) / sum(CAST(vol AS DOUBLE)) OVER (PARTITION BY user_id) END AS share,
           rank() OVER (PARTITION BY user_id ORDER BY vol DESC NULLS LAST) AS merchant_rank
    FROM pairs
)
SELECT user_id, merchant_rank, merchant_id, success_count, CAST(vol AS DOUBLE) AS volume_usd,
       avg_amount_usd, max_amount_usd, share, active_days, first_date, last_date, {_FLOWS},
       CASE WHEN share > 50 THEN 'HIGH_CONCENTRATION' WHEN share > 30 THEN 'MODERATE_CONCENTRATION'
            WHEN share > 15 THEN 'LIGHT_CONCENTRATION' ELSE 'DISPERSED' END AS level
FROM ranked WHERE merchant_rank <= 10
"""

USER_MONTHLY_TRENDS_SQL = f"""
WITH {TRANSACTIONS_CTE},
monthly AS (
    SELECT user_id, strftime(transaction_date, '%Y-%m') AS month, {_METRICS},
           count(DISTINCT merchant_id) AS merchants,
           count(*) FILTER (WHERE amount_usd > 5000) AS over_5000_count,
           count(*) FILTER (WHERE amount_usd BETWEEN 4990 AND 5010) AS near_4999_count,
           count(*) FILTER (WHERE amount_usd BETWEEN 9990 AND 10010) AS near_9999_count
    FROM transactions WHERE {_OK} AND {_WINDOW}
    GROUP BY user_id, strftime(transaction_date, '%Y-%m')
),
moves AS (
    SELECT *, lag(CAST(vol AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY month) AS pv,
           lag(success_count) OVER (PARTITION BY user_id ORDER BY month) AS pc
    FROM monthly
)
SELECT user_id, month, success_count, CAST(vol AS DOUBLE) AS volume_usd, avg_amount_usd,
       max_amount_usd, {_FLOWS}, merchants, over_5000_count, near_4999_count, near_9999_count,
       CASE WHEN pv <> 0 THEN (CAST(vol AS DOUBLE) - pv) * 100 / pv END AS volume_change_pct,
       CASE WHEN pc <> 0 THEN (success_count - pc) * 100.0 / pc END AS count_change_pct,
       CASE WHEN pin - pout > 0 THEN 'NET_INFLOW' WHEN pin - pout < 0 THEN 'NET_OUTFLOW'
            ELSE 'BALANCED' END AS direction
FROM moves
"""

USER_RISK_ASSESSMENT_SQL = f"""
WITH {TRANSACTIONS_CTE},
win AS (SELECT * FROM transactions WHERE {_WINDOW}),
daily AS (
    SELECT user_id, transaction_date,
           count(*) FILTER (WHERE {_OK}) AS n,
           sum(CASE WHEN {_OK} THEN amount_usd ELSE 0 END) AS vol,
           CAST(avg(CASE WHEN {_OK} THEN amount_usd END) AS DOUBLE) AS a,
           CAST(max(CASE WHEN {_OK} THEN amount_usd END) AS DOUBLE) AS mx,
           count(*) FILTER (WHERE hour(transaction_time) BETWEEN 0 AND 6) AS off,
           sum(CASE WHEN {_OK} AND transaction_type = 'payin' THEN amount_usd ELSE 0 END) AS pin,
           sum(CASE WHEN {_OK} AND transaction_type = 'payout' THEN amount_usd ELSE 0 END) AS pout
    FROM win GROUP BY user_id, transaction_date
),
per AS (
    SELECT user_id, sum(n) AS success_count, max(mx) AS max_amount_usd, sum(off) AS off_hours_count,
           CAST(sum(pin) AS DOUBLE) AS i, CAST(sum(pout) AS DOUBLE) AS o,
           avg(a) FILTER (WHERE a > 0) AS baseline
    FROM daily GROUP BY user_id
),
counts AS (
    SELECT w.user_id,
           count(*) FILTER (WHERE CAST(w.amount_usd AS DOUBLE) > coalesce(p.baseline, 0) * 3) AS large_count,
           count(*) FILTER (WHERE w.amount_usd BETWEEN 4990 AND 5010 OR w.amount_usd BETWEEN 9990 AND 10010) AS sensitive_count
    FROM win w JOIN per p ON p.user_id IS NOT DISTINCT FROM w.user_id
    WHERE {_OK.replace('status', 'w.status')}
    GROUP BY w.user_id
),
attrs AS (SELECT merchant_no AS merchant_id, lower(trim(risk_level)) AS risk FROM merchant_attributes),
pairs AS (
    SELECT user_id, merchant_id, sum(amount_usd) AS v FROM win WHERE {_OK} GROUP BY user_id, merchant_id
),
shares AS (
    SELECT p.user_id, p.merchant_id, a.risk,
           CASE WHEN sum(CAST(p.v AS DOUBLE)) OVER (PARTITION BY p.user_id) <> 0
                THEN 100 * CAST(p.v AS DOUBLE) / sum(CAST(p.v AS DOUBLE)) OVER (PARTITION BY p.user_id) END AS share,
           rank() OVER (PARTITION BY p.user_id ORDER BY p.v DESC NULLS LAST) AS r
    FROM pairs p LEFT JOIN attrs a ON a.merchant_id = p.merchant_id
),
conc AS (
    SELECT user_id, sum(CASE WHEN r <= 3 THEN share ELSE 0 END) AS top3,
           count(*) FILTER (WHERE risk = 'high') AS hr
    FROM shares GROUP BY user_id
),
feat AS (
    SELECT p.*, coalesce(c.large_count, 0) AS large, coalesce(c.sensitive_count, 0) AS sens,
           coalesce(k.top3, 0) AS top3, coalesce(k.hr, 0) AS hr
    FROM per p
    LEFT JOIN counts c ON c.user_id IS NOT DISTINCT FROM p.user_id
    LEFT JOIN conc k ON k.user_id IS NOT DISTINCT FROM p.user_id
),
scored AS (
    SELECT *,
           CAST((CASE WHEN top3 > 70 THEN 4 ELSE 0 END) + (CASE WHEN hr > 2 THEN 3 ELSE 0 END)
                + (CASE WHEN large > 5 THEN 3 ELSE 0 END) + (CASE WHEN sens > 3 THEN 2 ELSE 0 END)
                + (CASE WHEN i > o * 3 THEN 2 ELSE 0 END)
                + (CASE WHEN off_hours_count > success_count * 0.3 THEN 2 ELSE 0 END)
                + (CASE WHEN max_amount_usd > coalesce(baseline, 0) * 10 THEN 2 ELSE 0 END) AS BIGINT) AS risk_score
    FROM feat
)
SELECT user_id, risk_score, 'UNKNOWN_RISK' AS risk_class, CAST(large AS BIGINT) AS large_count,
       CAST(sens AS BIGINT) AS sensitive_count, top3 AS top3_merchant_share,
       CAST(hr AS BIGINT) AS high_risk_merchants, off_hours_count, i AS payin_volume_usd,
       o AS payout_volume_usd, i - o AS net_flow_usd,
       CASE WHEN risk_score >= 12 THEN 'CRITICAL_RISK' WHEN risk_score >= 8 THEN 'HIGH_RISK'
            WHEN risk_score >= 4 THEN 'MEDIUM_RISK' WHEN risk_score >= 2 THEN 'LOW_RISK' ELSE 'MINIMAL_RISK' END AS risk_level,
       CASE WHEN risk_score >= 8 THEN concat_ws('; ',
                CASE WHEN large > 5 THEN 'large payments over the allowed count' END,
                CASE WHEN sens > 3 THEN 'more than 3 payments of a sensitive amount' END,
                CASE WHEN top3 > 80 THEN 'top 3 merchants above 80%' END,
                CASE WHEN hr > 2 THEN 'more than 2 payments to high-risk merchants' END,
                CASE WHEN off_hours_count > success_count * 0.3 THEN 'off-hours payments over the usual share' END,
                CASE WHEN i > o * 3 THEN 'more paid in than out' END)
            ELSE 'within acceptable range' END AS risk_factors,
       CASE WHEN risk_score >= 12 THEN '12 points or more: open a case today'
            WHEN risk_score >= 8 THEN '8 to 11 points: open a case this week'
            WHEN risk_score >= 4 THEN '4 to 7 points: check with the next report'
            WHEN risk_score >= 2 THEN '2 or 3 points: no case'
            ELSE 'Fewer than 2 points: no case' END AS action
FROM scored
"""

USER_FLAGGED_TRANSACTIONS_SQL = f"""
WITH {TRANSACTIONS_CTE},
win AS (SELECT * FROM transactions WHERE {_WINDOW}),
ok AS (SELECT * FROM win WHERE {_OK}),
baseline AS (
    SELECT user_id, avg(a) FILTER (WHERE a > 0) AS b
    FROM (SELECT user_id, transaction_date, CAST(avg(CASE WHEN {_OK} THEN amount_usd END) AS DOUBLE) AS a
          FROM win GROUP BY user_id, transaction_date)
    GROUP BY user_id
),
dim AS (
    SELECT r.merchant_no AS merchant_id, max(r.merchant_name) AS merchant_name,
           any_value(a.industry) AS industry, any_value(lower(trim(a.risk_level))) AS merchant_risk_level
    FROM (SELECT merchant_no, merchant_name FROM payin_orders
          UNION ALL SELECT merchant_no, merchant_name FROM payout_orders) r
    LEFT JOIN merchant_attributes a ON a.merchant_no = r.merchant_no
    GROUP BY r.merchant_no
),
ctx AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id, transaction_date, transaction_type ORDER BY transaction_time
                          RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS tx_last_hour,
           count(*) OVER (PARTITION BY user_id, merchant_id, transaction_date) AS same_merchant_count,
           CAST(floor((epoch_us(transaction_time) - epoch_us(lag(transaction_time) OVER (
               PARTITION BY user_id, transaction_date
               ORDER BY transaction_time, transaction_type, transaction_id, amount_usd ASC NULLS FIRST)))
               / 60000000) AS BIGINT) AS minutes_since_prev
    FROM ok
),
flagged AS (
    SELECT c.* EXCLUDE (merchant_name), d.merchant_name, d.industry, d.merchant_risk_level, CAST(c.amount_usd AS DOUBLE) AS amt,
           CASE WHEN CAST(c.amount_usd AS DOUBLE) > coalesce(bl.b, 0) * 5 THEN 'VERY_LARGE_TRANSACTION'
                WHEN CAST(c.amount_usd AS DOUBLE) > coalesce(bl.b, 0) * 3 THEN 'LARGE_TRANSACTION'
                ELSE 'NORMAL_TRANSACTION' END AS size_flag,
           CASE WHEN c.amount_usd BETWEEN 4990 AND 5010 THEN 'SENSITIVE_4999'
                WHEN c.amount_usd BETWEEN 9990 AND 10010 THEN 'SENSITIVE_9999'
                WHEN c.amount_usd BETWEEN 9900 AND 10100 THEN 'ROUND_NUMBER_10K'
                WHEN c.amount_usd BETWEEN 4900 AND 5100 THEN 'ROUND_NUMBER_5K'
                WHEN round(c.amount_usd, 0) % 1000 = 0 THEN 'ROUND_THOUSAND'
                WHEN round(c.amount_usd, 0) % 100 = 0 THEN 'ROUND_HUNDRED'
                ELSE 'NORMAL_AMOUNT' END AS pattern
    FROM ctx c
    LEFT JOIN baseline bl ON bl.user_id IS NOT DISTINCT FROM c.user_id
    LEFT JOIN dim d ON d.merchant_id = c.merchant_id
)
SELECT user_id, transaction_date, transaction_time, transaction_id, transaction_type, merchant_id, merchant_name,
       industry, merchant_risk_level, amt AS amount_usd, channel, size_flag, pattern, tx_last_hour,
       same_merchant_count, minutes_since_prev,
       CASE size_flag WHEN 'VERY_LARGE_TRANSACTION' THEN 'VERY_LARGE' WHEN 'LARGE_TRANSACTION' THEN 'LARGE'
            ELSE 'NORMAL' END AS size_risk,
       CASE WHEN pattern LIKE 'SENSITIVE%' THEN 'SENSITIVE_AMOUNT' WHEN pattern LIKE 'ROUND_NUMBER%' THEN 'NEAR_THRESHOLD'
            WHEN pattern IN ('ROUND_THOUSAND', 'ROUND_HUNDRED') THEN 'ROUND_AMOUNT' ELSE 'NORMAL' END AS pattern_risk,
       CASE merchant_risk_level WHEN 'high' THEN 'HIGH_RISK_MERCHANT' WHEN 'medium' THEN 'MEDIUM_RISK_MERCHANT'
            WHEN 'low' THEN 'LOW_RISK_MERCHANT' ELSE 'UNKNOWN_MERCHANT_RISK' END AS merchant_risk_alert
FROM flagged
WHERE size_flag <> 'NORMAL_TRANSACTION' OR pattern <> 'NORMAL_AMOUNT'
"""
