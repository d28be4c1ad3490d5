"""Reference SQL (DuckDB) for the monthly channel health of 2025-11."""

from payscope.plans.fact_sql import STRICT_SQL, TRANSACTIONS_CTE

MONTHLY_CHANNEL_HEALTH_SQL = f"""
WITH {TRANSACTIONS_CTE},
ok AS (SELECT * FROM transactions WHERE {STRICT_SQL}),
current AS (
    SELECT merchant_id, rank() OVER (ORDER BY sum(amount_usd) DESC NULLS LAST) AS r
    FROM ok WHERE transaction_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
    GROUP BY merchant_id
),
base AS (
    SELECT o.merchant_id, o.channel, strftime(o.transaction_date, '%Y-%m') AS month,
           CAST(sum(o.amount_usd) AS DOUBLE) AS v
    FROM ok o JOIN current c ON c.merchant_id = o.merchant_id AND c.r <= 20
    WHERE o.transaction_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'
    GROUP BY o.merchant_id, o.channel, strftime(o.transaction_date, '%Y-%m')
),
shares AS (
    SELECT *, CASE WHEN sum(v) OVER (PARTITION BY merchant_id, month) <> 0
                   THEN 100 * v / sum(v) OVER (PARTITION BY merchant_id, month) END AS s,
           rank() OVER (PARTITION BY merchant_id, month ORDER BY v DESC NULLS LAST) AS cr
    FROM base
),
per AS (
    SELECT merchant_id, month, sum(s * s) / 100 AS hhi,
           -sum(CASE WHEN s > 0 THEN s * ln(s / 100) ELSE 0 END) AS diversity,
           count(*) FILTER (WHERE s > 10) AS major_channels,
           count(*) FILTER (WHERE s > 50) AS dominant_channels,
           max(s) AS max_share,
           string_agg(CASE WHEN cr = 1 THEN channel END, ', ' ORDER BY channel) AS top_channels
    FROM shares GROUP BY merchant_id, month
)
SELECT merchant_id, month, hhi, diversity, major_channels, dominant_channels, max_share, top_channels,
       CAST(CASE WHEN hhi > 70 THEN 20 WHEN hhi > 50 THEN 40 WHEN hhi > 30 THEN 60
                 WHEN hhi > 15 THEN 80 ELSE 100 END AS BIGINT) AS health_score,
       CASE WHEN dominant_channels > 0 AND max_share > 80 THEN 'UNSTABLE'
            WHEN major_channels <= 2 THEN 'MODERATE_STABILITY'
            WHEN major_channels >= 4 THEN 'HIGH_STABILITY' ELSE 'STABLE' END AS stability,
       CASE WHEN diversity < 0.5 THEN 'LOW_DIVERSITY' WHEN diversity < 1 THEN 'MODERATE_DIVERSITY'
            WHEN diversity < 1.5 THEN 'HIGH_DIVERSITY' ELSE 'EXCELLENT_DIVERSITY' END AS diversity_level
FROM per
"""

_GROWTH_BASE = f"""
WITH {TRANSACTIONS_CTE},
ok AS (SELECT * FROM transactions WHERE {STRICT_SQL}),
raw_rows AS (
    SELECT merchant_no, merchant_name, create_time FROM payin_orders
    UNION ALL SELECT merchant_no, merchant_name, create_time FROM payout_orders
),
dim AS (
    SELECT r.merchant_no AS merchant_id, max(r.merchant_name) AS merchant_name,
           CAST(min(r.create_time) AS DATE) AS join_date,
           any_value(a.industry) AS industry, any_value(lower(trim(a.risk_level))) AS risk_level
    FROM raw_rows r LEFT JOIN merchant_attributes a ON a.merchant_no = r.merchant_no
    GROUP BY r.merchant_no
),
totals AS (
    SELECT merchant_id, CAST(sum(amount_usd) AS DOUBLE) AS current_volume_usd, count(*) AS current_count,
           rank() OVER (ORDER BY CAST(sum(amount_usd) AS DOUBLE) DESC NULLS LAST) AS volume_rank,
           rank() OVER (ORDER BY count(*) DESC) AS count_rank
    FROM ok WHERE transaction_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
    GROUP BY merchant_id
),
cohort AS (SELECT * FROM totals WHERE volume_rank <= 20 OR count_rank <= 20),
monthly AS (
    SELECT o.merchant_id, date_trunc('month', o.transaction_date) AS month,
           CAST(sum(o.amount_usd) AS DOUBLE) AS volume, count(*) AS cnt
    FROM ok o JOIN cohort c ON c.merchant_id = o.merchant_id
    WHERE o.transaction_date BETWEEN DATE '2025-05-01' AND DATE '2025-10-31'
    GROUP BY o.merchant_id, date_trunc('month', o.transaction_date)
),
hist AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY volume DESC NULLS LAST) AS month_rank,
           CASE WHEN lag(volume) OVER (PARTITION BY merchant_id ORDER BY month) > 0
                THEN (volume - lag(volume) OVER (PARTITION BY merchant_id ORDER BY month)) * 100
                     / lag(volume) OVER (PARTITION BY merchant_id ORDER BY month) END AS growth
    FROM monthly
),
summary AS (
    SELECT merchant_id, avg(volume) AS avg_volume_usd, avg(cnt) AS avg_count,
           CASE WHEN avg(volume) > 0 THEN stddev_pop(volume) * 100 / avg(volume) END AS volume_cv,
           CASE WHEN avg(cnt) > 0 THEN stddev_pop(cnt) * 100 / avg(cnt) END AS count_cv,
           stddev_pop(growth) AS growth_volatility,
           count(*) FILTER (WHERE growth > 0) AS growth_months,
           count(*) FILTER (WHERE growth < 0) AS decline_months
    FROM hist GROUP BY merchant_id
),
base AS (
    SELECT c.*, s.*, d.merchant_name, d.industry, d.risk_level,
           (DATE '2025-11-30' - d.join_date) / 30.0 AS age_months,
           CASE WHEN s.avg_volume_usd > 0 THEN (c.current_volume_usd - s.avg_volume_usd) * 100 / s.avg_volume_usd END AS g
    FROM cohort c LEFT JOIN summary s USING (merchant_id) LEFT JOIN dim d USING (merchant_id)
),
labelled AS (
    SELECT *,
           CASE WHEN avg_count IS NULL THEN 'NO_HISTORY'
                WHEN volume_cv < 20 THEN 'VERY_STABLE' WHEN volume_cv < 40 THEN 'STABLE'
                WHEN volume_cv < 60 THEN 'MODERATE_VOLATILITY' WHEN volume_cv < 80 THEN 'HIGH_VOLATILITY'
                ELSE 'EXTREME_VOLATILITY' END AS stability,
           CASE WHEN avg_count IS NULL THEN 'NO_HISTORY'
                WHEN g > 200 AND volume_cv > 80 THEN 'EXPLOSIVE_GROWTH_HIGH_RISK'
                WHEN g > 100 AND volume_cv > 60 THEN 'RAPID_GROWTH_MEDIUM_RISK'
                WHEN g > 50 AND volume_cv < 40 THEN 'STEADY_GROWTH_LOW_RISK'
                WHEN g BETWEEN -20 AND 20 AND volume_cv < 30 THEN 'STABLE_BUSINESS'
                WHEN g < -50 THEN 'SHARP_DECLINE' ELSE 'NORMAL_VARIATION' END AS growth_pattern,
           CASE WHEN avg_count IS NULL THEN 'NO_HISTORY'
                WHEN (g > 200 OR volume_cv > 100) AND age_months < 6 THEN 'CRITICAL_RISK'
                WHEN (g > 100 OR volume_cv > 80) AND risk_level = 'high' THEN 'HIGH_RISK'
                WHEN g > 50 OR volume_cv > 60 THEN 'MEDIUM_RISK'
                WHEN g < -30 OR volume_cv > 40 THEN 'LOW_MEDIUM_RISK' ELSE 'LOW_RISK' END AS monthly_risk_level
    FROM base
)"""

MONTHLY_TOP_MERCHANTS_SQL = (
    _GROWTH_BASE
    + """
SELECT volume_rank, count_rank, merchant_id, merchant_name, industry, risk_level, current_volume_usd,
       current_count, avg_volume_usd, avg_count, g AS growth_pct, volume_cv, age_months, stability,
       growth_pattern, monthly_risk_level,
       CASE monthly_risk_level WHEN 'NO_HISTORY' THEN 'No successful payments in the months before'
            WHEN 'CRITICAL_RISK' THEN 'Growth over 200% or variation over 100 at an age under 6 months'
            WHEN 'HIGH_RISK' THEN 'Growth over 100% or variation over 80 with a high prior risk'
            WHEN 'MEDIUM_RISK' THEN 'Growth over 50% or variation over 60'
            WHEN 'LOW_MEDIUM_RISK' THEN 'Growth under -30% or variation over 40' ELSE 'Growth from -30% to 50% and variation up to 40' END AS note
FROM labelled
"""
)

VOLATILE_MERCHANTS_SQL = (
    _GROWTH_BASE
    + """
SELECT merchant_id, merchant_name, industry, risk_level, volume_cv, count_cv, growth_volatility, stability,
       avg_volume_usd, age_months, growth_months, decline_months,
       CASE WHEN volume_cv > 100 THEN 'Monthly volume varies by more than its mean'
            WHEN volume_cv > 80 THEN 'Monthly volume varies by over 80% of its mean'
            WHEN volume_cv > 60 THEN 'Monthly volume varies by over 60% of its mean'
            WHEN volume_cv > 40 THEN 'Monthly volume varies by over 40% of its mean'
            WHEN volume_cv > 20 THEN 'Monthly volume varies by over 20% of its mean' ELSE 'Monthly volume varies by 20% of its mean at most' END AS stability_note,
       CASE WHEN volume_cv > 80 THEN 'Compare with the same months of last year'
            WHEN volume_cv > 60 THEN 'Compare with the next two months'
            ELSE 'No follow-up for this variation' END AS action
FROM labelled WHERE volume_cv > 60
"""
)

ABNORMAL_MERCHANT_GROWTH_SQL = (
    _GROWTH_BASE
    + """
SELECT merchant_id, merchant_name, industry, risk_level, current_volume_usd, avg_volume_usd, g AS growth_pct,
       volume_cv, age_months, growth_months, decline_months, growth_pattern, monthly_risk_level,
       CASE growth_pattern WHEN 'EXPLOSIVE_GROWTH_HIGH_RISK' THEN 'Growth over 200% with variation over 80'
            WHEN 'RAPID_GROWTH_MEDIUM_RISK' THEN 'Growth over 100% with variation over 60'
            WHEN 'SHARP_DECLINE' THEN 'Growth under -50%'
            WHEN 'STEADY_GROWTH_LOW_RISK' THEN 'Growth over 50% with variation under 40'
            ELSE 'Growth in none of the named patterns' END AS pattern_note,
       CASE WHEN growth_pattern IN ('EXPLOSIVE_GROWTH_HIGH_RISK', 'RAPID_GROWTH_MEDIUM_RISK')
            THEN 'Compare volume growth with the growth of paying users'
            WHEN growth_pattern = 'SHARP_DECLINE'
            THEN 'Compare failure reasons and channels with the months before'
            WHEN monthly_risk_level IN ('CRITICAL_RISK', 'HIGH_RISK') THEN 'Compare each month''s volume with the mean of all'
            ELSE 'No follow-up for this growth pattern' END AS action
FROM labelled
WHERE growth_pattern NOT IN ('STABLE_BUSINESS', 'NORMAL_VARIATION', 'NO_HISTORY') OR monthly_risk_level IN ('CRITICAL_RISK', 'HIGH_RISK')
"""
)

MERCHANT_RANK_CHANGES_SQL = (
    _GROWTH_BASE
    + """,
prev AS (
    SELECT merchant_id, max(CASE WHEN month = DATE '2025-10-01' THEN month_rank END) AS previous_rank
    FROM hist GROUP BY merchant_id
),
changes AS (
    SELECT c.*, p.previous_rank, c.volume_rank - p.previous_rank AS rank_change
    FROM cohort c JOIN prev p USING (merchant_id)
)
SELECT x.merchant_id, d.merchant_name, d.industry, d.risk_level, x.previous_rank, x.volume_rank AS current_rank,
       x.rank_change, x.current_volume_usd, x.current_count,
       CASE WHEN rank_change < -10 THEN 'SHARP_RISE' WHEN rank_change < -5 THEN 'RISE'
            WHEN rank_change > 10 THEN 'SHARP_FALL' WHEN rank_change > 5 THEN 'FALL' ELSE 'LITTLE_CHANGE' END AS change_label,
       CASE WHEN rank_change < -10 THEN 'Rose by more than 10 places: compare users with the month before'
            WHEN rank_change > 10 THEN 'Fell by more than 10 places: compare failures with the month before'
            ELSE 'Moved by 10 places or less' END AS action
FROM changes x LEFT JOIN dim d USING (merchant_id)
WHERE x.rank_change IS NOT NULL AND abs(x.rank_change) >= 5
"""
)

_CHANNEL_TRENDS = f"""
WITH {TRANSACTIONS_CTE},
ok AS (SELECT * FROM transactions WHERE {STRICT_SQL}),
dim AS (
    SELECT r.merchant_no AS merchant_id, max(r.merchant_name) AS merchant_name,
           any_value(a.industry) AS industry, any_value(lower(trim(a.risk_level))) AS risk_level
    FROM (SELECT merchant_no, merchant_name FROM payin_orders
          UNION ALL SELECT merchant_no, merchant_name FROM payout_orders) r
    LEFT JOIN merchant_attributes a ON a.merchant_no = r.merchant_no
    GROUP BY r.merchant_no
),
current AS (
    SELECT merchant_id, rank() OVER (ORDER BY CAST(sum(amount_usd) AS DOUBLE) DESC NULLS LAST) AS volume_rank
    FROM ok WHERE transaction_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
    GROUP BY merchant_id
),
base AS (
    SELECT o.merchant_id, c.volume_rank, o.channel, date_trunc('month', o.transaction_date) AS m,
           CAST(sum(o.amount_usd) AS DOUBLE) AS v, count(*) AS n
    FROM ok o JOIN current c ON c.merchant_id = o.merchant_id AND c.volume_rank <= 20
    WHERE o.transaction_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'
    GROUP BY o.merchant_id, c.volume_rank, o.channel, date_trunc('month', o.transaction_date)
),
shares AS (
    SELECT *, CASE WHEN sum(v) OVER (PARTITION BY merchant_id, m) <> 0
                   THEN 100 * v / sum(v) OVER (PARTITION BY merchant_id, m) END AS s,
           rank() OVER (PARTITION BY merchant_id, m ORDER BY v DESC NULLS LAST) AS channel_rank
    FROM base
),
moves AS (
    SELECT *, lag(v) OVER w AS pv, lag(s) OVER w AS ps,
           avg(v) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3_volume_usd,
           avg(s) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3_share
    FROM shares WINDOW w AS (PARTITION BY merchant_id, channel ORDER BY m)
),
flagged AS (
    SELECT *, CASE WHEN pv > 0 THEN (v - pv) * 100 / pv END AS g, CASE WHEN ps > 0 THEN s - ps END AS d
    FROM moves
),
rated AS (
    SELECT *,
           CASE WHEN abs(g) > 200 THEN 'EXTREME_VOLATILITY' WHEN abs(g) > 100 THEN 'HIGH_VOLATILITY'
                WHEN abs(g) > 50 THEN 'MODERATE_VOLATILITY' WHEN abs(d) > 30 THEN 'SHARE_SHIFT_ANOMALY'
                WHEN s > 80 THEN 'HIGH_CONCENTRATION' WHEN s < 5 AND ma3_share > 20 THEN 'SHARP_DECLINE'
                ELSE 'NORMAL' END AS anomaly_flag,
           CASE WHEN abs(g) > 200 OR s > 90 THEN 'CRITICAL_RISK' WHEN abs(g) > 100 OR abs(d) > 40 THEN 'HIGH_RISK'
                WHEN abs(g) > 50 OR abs(d) > 20 THEN 'MEDIUM_RISK' WHEN s > 70 OR s < 10 THEN 'LOW_MEDIUM_RISK'
                ELSE 'LOW_RISK' END AS channel_risk_level
    FROM flagged WHERE g IS NOT NULL
)"""

MONTHLY_CHANNEL_TRENDS_SQL = (
    _CHANNEL_TRENDS
    + """
SELECT r.merchant_id, d.merchant_name, d.industry, d.risk_level, r.volume_rank AS merchant_rank, r.channel,
       strftime(r.m, '%Y-%m') AS month, r.v AS volume_usd, r.n AS success_count, r.s AS share, r.channel_rank,
       CASE WHEN g > 100 THEN 'EXPLOSIVE_GROWTH' WHEN g > 50 THEN 'FAST_GROWTH' WHEN g > 20 THEN 'STEADY_GROWTH'
            WHEN g >= -20 THEN 'FLAT' WHEN g > -50 THEN 'FALLING' ELSE 'PLUNGING' END AS growth_label,
       g AS growth_pct, d AS share_change, ma3_volume_usd, ma3_share, anomaly_flag, channel_risk_level,
       CASE channel_risk_level WHEN 'CRITICAL_RISK' THEN 'Volume change over 200% or share over 90%'
            WHEN 'HIGH_RISK' THEN 'Volume change over 100% or share change over 40 points' WHEN 'MEDIUM_RISK' THEN 'Volume change over 50% or share change over 20 points'
            WHEN 'LOW_MEDIUM_RISK' THEN 'Share over 70% or under 10%' ELSE 'Within all limits for channels' END AS note
FROM rated r LEFT JOIN dim d ON d.merchant_id = r.merchant_id
"""
)

MONTHLY_CHANNEL_ANOMALIES_SQL = (
    _CHANNEL_TRENDS
    + """
SELECT r.merchant_id, d.merchant_name, d.industry, r.channel, strftime(r.m, '%Y-%m') AS month, r.v AS volume_usd,
       r.s AS share, g AS growth_pct, r.d AS share_change, anomaly_flag, channel_risk_level,
       CASE anomaly_flag WHEN 'EXTREME_VOLATILITY' THEN 'Volume change over 200%'
            WHEN 'HIGH_VOLATILITY' THEN 'Volume change over 100%'
            WHEN 'MODERATE_VOLATILITY' THEN 'Volume change over 50%'
            WHEN 'SHARE_SHIFT_ANOMALY' THEN 'Share change over 30 points'
            WHEN 'HIGH_CONCENTRATION' THEN 'Share over 80%'
            WHEN 'SHARP_DECLINE' THEN 'Share under 5% after a three-month mean over 20%'
            ELSE 'No flag; high risk by level' END AS note,
       CASE WHEN anomaly_flag IN ('EXTREME_VOLATILITY', 'HIGH_VOLATILITY')
            THEN 'List the failures of both months by reason'
            WHEN anomaly_flag IN ('SHARE_SHIFT_ANOMALY', 'HIGH_CONCENTRATION')
            THEN 'List the other channels that the merchant could use'
            WHEN anomaly_flag = 'SHARP_DECLINE' THEN 'Search the other channels for the missing volume'
            ELSE 'Compare share and volume with the month before' END AS action
FROM rated r LEFT JOIN dim d ON d.merchant_id = r.merchant_id
WHERE anomaly_flag <> 'NORMAL' OR channel_risk_level IN ('CRITICAL_RISK', 'HIGH_RISK')
"""
)
