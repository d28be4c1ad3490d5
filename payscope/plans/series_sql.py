"""Reference SQL (DuckDB) for weekday patterns."""

from payscope.plans.fact_sql import STRICT_SQL, TRANSACTIONS_CTE

MERCHANT_SEASONALITY_SQL = f"""
WITH {TRANSACTIONS_CTE},
paid AS (
    SELECT merchant_id, transaction_date AS day, CAST(sum(amount_usd) AS DOUBLE) AS v FROM transactions
    WHERE {STRICT_SQL} AND transaction_date <= DATE '2025-11-30' GROUP BY ALL
),
days AS (
    SELECT merchant_id, CAST(unnest(generate_series(min(day), DATE '2025-11-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM paid GROUP BY merchant_id HAVING DATE '2025-11-30' - min(day) >= 27
),
trend AS (
    SELECT days.*, coalesce(v, 0) AS v, CASE WHEN count(*) OVER w = 7 THEN avg(coalesce(v, 0)) OVER w END AS trend
    FROM days LEFT JOIN paid USING (merchant_id, day)
    WINDOW w AS (PARTITION BY merchant_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
effects AS (SELECT merchant_id, dayofweek(day) AS wd, avg(v - trend) AS e FROM trend GROUP BY ALL),
centred AS (SELECT merchant_id, wd, e - avg(e) OVER (PARTITION BY merchant_id) AS e FROM effects),
rest AS (SELECT t.*, e, v - trend - e AS rest FROM trend t JOIN centred c ON c.merchant_id = t.merchant_id AND c.wd = dayofweek(t.day))
SELECT merchant_id, day, v AS volume_usd, trend AS trend_usd, e AS weekday_effect_usd, rest AS rest_usd,
       coalesce(abs(rest) > 0.01 AND abs(rest) > 3 * stddev_pop(rest) OVER (PARTITION BY merchant_id), false) AS is_outlier
FROM rest
"""
