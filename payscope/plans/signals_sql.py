"""Reference SQL (DuckDB) for the per-payment risk signals at 2025-11-30."""

from payscope.plans.fact_sql import BROAD_SQL, TRANSACTIONS_CTE

TIME_FLAGS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT transaction_id, transaction_type, transaction_time, transaction_date,
       hour(transaction_time) BETWEEN 0 AND 6 AS is_off_hours,
       hour(transaction_time) BETWEEN 9 AND 17 AS is_business_hours,
       dayofweek(transaction_date) IN (0, 6) AS is_weekend
FROM transactions
"""

AMOUNT_PATTERNS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT transaction_id, transaction_type, amount_usd,
       CASE WHEN amount_usd BETWEEN 4990 AND 5010 THEN 'SENSITIVE_4999'
            WHEN amount_usd BETWEEN 9990 AND 10010 THEN 'SENSITIVE_9999'
            WHEN amount_usd BETWEEN 9900 AND 10100 THEN 'ROUND_NUMBER_10K'
            WHEN amount_usd BETWEEN 4900 AND 5100 THEN 'ROUND_NUMBER_5K'
            WHEN round(amount_usd, 0) % 1000 = 0 THEN 'ROUND_THOUSAND'
            WHEN round(amount_usd, 0) % 100 = 0 THEN 'ROUND_HUNDRED'
            ELSE 'NORMAL_AMOUNT' END AS pattern
FROM transactions WHERE {BROAD_SQL}
"""

TRAILING_VELOCITY_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT transaction_id, transaction_type, user_id, transaction_time,
       count(*) OVER (PARTITION BY user_id, transaction_date, transaction_type
                      ORDER BY transaction_time
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS tx_last_hour
FROM transactions WHERE {BROAD_SQL}
"""

TRANSACTION_CADENCE_SQL = f"""
WITH {TRANSACTIONS_CTE},
ok AS (SELECT * FROM transactions WHERE {BROAD_SQL})
SELECT transaction_id, transaction_type, user_id, merchant_id, transaction_time,
       CAST(floor((epoch_us(transaction_time)
                   - epoch_us(lag(transaction_time) OVER (
                         PARTITION BY user_id, transaction_date
                         ORDER BY transaction_time, transaction_type, transaction_id)))
                  / 60000000) AS BIGINT) AS minutes_since_prev,
       count(*) OVER (PARTITION BY user_id, merchant_id, transaction_date) AS same_merchant_count
FROM ok
"""

HIGH_FREQUENCY_DAYS_SQL = f"""
WITH {TRANSACTIONS_CTE},
daily AS (
    SELECT user_id, CAST(transaction_time AS DATE) AS d, count(*) AS n
    FROM transactions
    WHERE {BROAD_SQL} AND transaction_date BETWEEN DATE '2025-10-31' AND DATE '2025-11-30'
    GROUP BY user_id, CAST(transaction_time AS DATE)
)
SELECT user_id, count(*) FILTER (WHERE n > 10) AS high_frequency_days, max(n) AS max_daily_count
FROM daily GROUP BY user_id
"""
