"""Reference SQL (DuckDB) for failure reasons and checkouts."""

_PAYINS = """
payins AS (
    SELECT *, coalesce(upper(coalesce(channel_order_status, payrespinfo_code)) IN ('SUCCESS', 'SUCCEEDED', 'APPROVAL', 'AUTORIZADO', 'PAID'), false) AS ok,
           CAST(busi_date AS DATE) BETWEEN DATE '2025-11-30' - 180 AND DATE '2025-11-30' AS in_range
    FROM payin_orders
)"""

MERCHANT_FAILURE_REASONS_SQL = f"""
WITH {_PAYINS},
failures AS (
    SELECT f.*,
           CASE WHEN payrespinfo_code IS NOT NULL
                     AND upper(payrespinfo_code) NOT IN ('SUCCESS', 'SUCCEEDED', 'APPROVAL', 'AUTORIZADO', 'PAID') THEN upper(payrespinfo_code)
                ELSE coalesce(upper(channel_order_status), 'UNKNOWN') END AS reason,
           EXISTS (SELECT 1 FROM payins s WHERE s.ok AND s.merchant_no = f.merchant_no
                   AND s.user_unique_identification = f.user_unique_identification
                   AND s.create_time > f.create_time AND s.create_time <= f.create_time + INTERVAL 24 HOUR) AS recovered,
           (SELECT sum(CASE WHEN upper(f.pay_currency) = 'USD' THEN 1 ELSE CAST(r.to_usd_rate AS DOUBLE) END) FROM fx_rates r
            WHERE upper(r.currency_code) = upper(f.pay_currency) AND r.rate_date = CAST(f.busi_date AS DATE)) AS rate
    FROM payins f WHERE in_range AND NOT ok
),
totals AS (SELECT merchant_no, count(*) AS attempts, count(*) FILTER (NOT ok) AS failures FROM payins WHERE in_range GROUP BY ALL)
SELECT merchant_no AS merchant_id, reason, count(*) AS failed_count, 100.0 * count(*) / any_value(t.failures) AS failure_share,
       100.0 * count(*) / any_value(t.attempts) AS attempt_share, count(DISTINCT user_unique_identification) AS users,
       count(*) FILTER (recovered) AS recovered_count,
       sum(CAST(pay_amount AS DOUBLE) * coalesce(rate, CASE WHEN upper(pay_currency) = 'USD' THEN 1 END)) FILTER (NOT recovered) AS lost_volume_usd
FROM failures JOIN totals t USING (merchant_no) GROUP BY ALL
"""

MERCHANT_CHECKOUT_FUNNEL_SQL = f"""
WITH {_PAYINS},
attempts AS (
    SELECT merchant_no AS m, user_unique_identification AS u, trade_no, min(create_time) AS t, bool_or(ok) AS paid
    FROM payins WHERE in_range AND user_unique_identification IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM attempts WINDOW w AS (PARTITION BY m, u ORDER BY t)
),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY m, u ORDER BY t RANGE UNBOUNDED PRECEDING) AS run FROM starts),
firsts AS (SELECT *, min(t) OVER (PARTITION BY m, u, run) AS first FROM runs),
checkouts AS (SELECT m, u, run, count(*) AS n, bool_or(paid) AS paid, bool_or(paid AND t = first) AS at_once FROM firsts GROUP BY ALL),
users AS (SELECT m, count(*) AS users, count(*) FILTER (NOT ever) AS lost FROM (SELECT m, u, bool_or(paid) AS ever FROM checkouts GROUP BY ALL) GROUP BY m)
SELECT m AS merchant_id, count(*) AS checkouts, count(*) FILTER (at_once) AS first_try_paid, count(*) FILTER (paid AND NOT at_once) AS retry_paid,
       count(*) FILTER (NOT paid) AS abandoned, 100.0 * count(*) FILTER (paid) / count(*) AS paid_rate, sum(n) / count(*) AS mean_attempts,
       any_value(users) AS users, any_value(lost) AS lost_users
FROM checkouts JOIN users USING (m) GROUP BY m
"""
