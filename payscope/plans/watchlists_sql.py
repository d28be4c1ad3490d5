"""Reference SQL (DuckDB) for the dashboard watchlists at 2025-11-30."""

from payscope.plans.fact_sql import BROAD_SQL, STRICT_SQL, TRANSACTIONS_CTE

_WIN = "transaction_date BETWEEN DATE '2025-06-03' AND DATE '2025-11-30'"
_RECENT = "transaction_date >= DATE '2025-10-31'"
_LEVEL_TEXT = """
       CASE watch_level WHEN 'CRITICAL_RISK' THEN 'CRITICAL' WHEN 'HIGH_RISK' THEN 'HIGH'
            WHEN 'MEDIUM_RISK' THEN 'MEDIUM' WHEN 'LOW_MEDIUM_RISK' THEN 'LOW-MEDIUM' ELSE 'LOW' END AS badge,
       CASE watch_level WHEN 'CRITICAL_RISK' THEN 'Top score band: review by hand before the next payout'
            WHEN 'HIGH_RISK' THEN 'Second score band: review this week'
            WHEN 'MEDIUM_RISK' THEN 'Middle score band: look again next month'
            WHEN 'LOW_MEDIUM_RISK' THEN 'Few points: no action'
            ELSE 'Lowest score band: no action' END AS action,
       TIMESTAMPTZ '2025-12-01 00:00:00+00' AS generated_at"""


def _features(key: str, other: str, ok: str, k: int, extra: str) -> str:
    return f"""
ok AS (SELECT * FROM transactions WHERE {ok} AND {_WIN}),
ok30 AS (SELECT * FROM ok WHERE {_RECENT}),
per AS (
    SELECT {key},
           count(*) FILTER (WHERE {_RECENT}) AS count_30d,
           CAST(sum(amount_usd) FILTER (WHERE {_RECENT}) AS DOUBLE) AS volume_30d,
           count(*) AS count_180d, CAST(sum(amount_usd) AS DOUBLE) AS volume_180d,
           count(*) FILTER (WHERE {_RECENT} AND hour(transaction_time) BETWEEN 0 AND 6) AS off_hours_count{extra}
    FROM ok GROUP BY {key}
),
pair AS (SELECT {key}, {other}, sum(amount_usd) AS v FROM ok30 GROUP BY {key}, {other}),
topk AS (
    SELECT {key}, CASE WHEN CAST(sum(v) AS DOUBLE) <> 0
                       THEN 100 * CAST(sum(v) FILTER (WHERE r <= {k}) AS DOUBLE) / CAST(sum(v) AS DOUBLE) END AS top_share
    FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY v DESC NULLS LAST, {other} ASC NULLS FIRST) AS r FROM pair)
    GROUP BY {key}
),
mean AS (SELECT {key}, avg(amount_usd) AS m FROM ok30 GROUP BY {key}),
large AS (
    SELECT o.{key}, count(*) FILTER (WHERE o.amount_usd > m.m * 3) AS large_count
    FROM ok30 o JOIN mean m ON m.{key} = o.{key} GROUP BY o.{key}
)"""


def _growth(prefix: str) -> str:
    return f"""
       {prefix}count_30d, {prefix}volume_30d, {prefix}count_180d, {prefix}volume_180d,
       CASE WHEN {prefix}volume_180d > 0
            THEN (coalesce({prefix}volume_30d, 0) - {prefix}volume_180d / 6) * 100 / ({prefix}volume_180d / 6) END AS growth_pct,
       coalesce({prefix}count_180d / 6.0, 0) AS baseline_count,
       CASE WHEN {prefix}volume_180d IS NULL THEN 0 ELSE {prefix}volume_180d / ({prefix}count_180d / 6.0) END AS baseline_volume_usd"""


MERCHANT_WATCHLIST_SQL = f"""
WITH {TRANSACTIONS_CTE},
raw_rows AS (
    SELECT merchant_no, merchant_name, create_time FROM payin_orders
    UNION ALL SELECT merchant_no, merchant_name, create_time FROM payout_orders
),
dim AS (
    SELECT r.merchant_no AS merchant_id, max(r.merchant_name) AS merchant_name,
           CAST(min(r.create_time) AS DATE) AS join_date,
           any_value(a.industry) AS industry, any_value(lower(trim(a.risk_level))) AS risk_level,
           any_value(a.business_type) AS business_type, any_value(a.registered_country) AS registered_country
    FROM raw_rows r LEFT JOIN merchant_attributes a ON a.merchant_no = r.merchant_no
    GROUP BY r.merchant_no
),
{_features("merchant_id", "user_id", STRICT_SQL, 10, ''',
           count(*) FILTER (WHERE {r} AND transaction_type = 'payin') AS payin_count,
           count(*) FILTER (WHERE {r} AND transaction_type = 'payout') AS payout_count,
           CAST(coalesce(sum(amount_usd) FILTER (WHERE {r} AND transaction_type = 'payin'), 0) AS DOUBLE) AS pin,
           CAST(coalesce(sum(amount_usd) FILTER (WHERE {r} AND transaction_type = 'payout'), 0) AS DOUBLE) AS pout'''.format(r=_RECENT))},
feat AS (
    SELECT d.*, (DATE '2025-11-30' - d.join_date) / 30.0 AS age_months,
           coalesce(p.count_30d, 0) AS count_30d, p.volume_30d, coalesce(p.count_180d, 0) AS count_180d,
           p.volume_180d, coalesce(p.off_hours_count, 0) AS off_hours_count,
           coalesce(p.payin_count, 0) AS payin_count, coalesce(p.payout_count, 0) AS payout_count,
           p.pin AS payin_volume_usd, p.pout AS payout_volume_usd,
           CASE WHEN p.pin + p.pout > 0 THEN abs(p.pin - p.pout) * 100 / (p.pin + p.pout) ELSE 0 END AS imbalance_pct,
           t.top_share AS top10_user_share, coalesce(l.large_count, 0) AS large_count
    FROM dim d
    LEFT JOIN per p ON p.merchant_id = d.merchant_id
    LEFT JOIN topk t ON t.merchant_id = d.merchant_id
    LEFT JOIN large l ON l.merchant_id = d.merchant_id
    WHERE d.join_date <= DATE '2025-11-30'
),
scored AS (
    SELECT *,
           (CASE WHEN top10_user_share > 80 THEN 4 WHEN top10_user_share > 60 THEN 2 WHEN top10_user_share > 40 THEN 1 ELSE 0 END)
         + (CASE WHEN abs(g) > 50 THEN 4 WHEN abs(g) > 30 THEN 3 WHEN abs(g) > 15 THEN 2 ELSE 0 END)
         + (CASE WHEN imbalance_pct > 80 THEN 3 WHEN imbalance_pct > 60 THEN 2 WHEN imbalance_pct > 40 THEN 1 ELSE 0 END)
         + (CASE WHEN large_count > 10 THEN 3 WHEN large_count > 5 THEN 2 WHEN large_count > 2 THEN 1 ELSE 0 END)
         + (CASE WHEN off_hours_count > count_30d * 0.3 THEN 2 WHEN off_hours_count > count_30d * 0.15 THEN 1 ELSE 0 END)
         + (CASE WHEN age_months < 3 AND coalesce(volume_30d, 0) > 100000 THEN 3
                 WHEN age_months < 3 AND coalesce(volume_30d, 0) > 50000 THEN 2 WHEN age_months < 3 THEN 1 ELSE 0 END)
         + (CASE WHEN risk_level = 'high' THEN 2 WHEN risk_level = 'medium' THEN 1 ELSE 0 END) AS risk_score
    FROM (SELECT *, CASE WHEN volume_180d > 0 THEN (coalesce(volume_30d, 0) - volume_180d / 6) * 100 / (volume_180d / 6) END AS g
          FROM feat)
),
levelled AS (
    SELECT *, CASE WHEN risk_score >= 15 THEN 'CRITICAL_RISK' WHEN risk_score >= 10 THEN 'HIGH_RISK'
                   WHEN risk_score >= 6 THEN 'MEDIUM_RISK' WHEN risk_score >= 3 THEN 'LOW_MEDIUM_RISK'
                   ELSE 'LOW_RISK' END AS watch_level
    FROM scored WHERE risk_score > 0
)
SELECT merchant_id, merchant_name, industry, risk_level, business_type, registered_country, join_date,
       age_months, count_30d, volume_30d, CASE WHEN count_30d <> 0 THEN volume_30d / count_30d END AS ticket_usd,
       top10_user_share, payin_count, payout_count, payin_volume_usd, payout_volume_usd, imbalance_pct,
       large_count, off_hours_count, CASE WHEN count_30d <> 0 THEN 100.0 * off_hours_count / count_30d END AS off_hours_ratio,
       CASE WHEN volume_180d IS NULL THEN 0 ELSE volume_180d / (count_180d / 6.0) END AS baseline_volume_usd,
       count_180d / 6.0 AS baseline_count, g AS growth_pct, CAST(risk_score AS BIGINT) AS risk_score, watch_level,
       concat_ws('; ',
           CASE WHEN top10_user_share > 80 THEN 'top users above 80% of volume' END,
           CASE WHEN abs(g) > 50 THEN 'volume change above 50%' END,
           CASE WHEN imbalance_pct > 80 THEN 'pay-ins and payouts more than 80% apart' END,
           CASE WHEN large_count > 10 THEN 'large payments over the allowed count' END,
           CASE WHEN off_hours_count > count_30d * 0.3 THEN 'off-hours payments over the allowed share' END,
           CASE WHEN age_months < 3 AND coalesce(volume_30d, 0) > 50000 THEN 'first seen recently, over 50,000 USD in 30 days' END,
           CASE WHEN risk_level IN ('high', 'medium') THEN 'prior risk level: ' || risk_level END) AS risk_factors,
       {_LEVEL_TEXT}
FROM levelled
"""

USER_WATCHLIST_SQL = f"""
WITH {TRANSACTIONS_CTE},
users AS (
    SELECT u AS user_id, CAST(min(create_time) AS DATE) AS registration_date
    FROM (SELECT user_unique_identification AS u, create_time FROM payin_orders
          UNION ALL SELECT user_unique_identification, create_time FROM payout_orders)
    WHERE u IS NOT NULL GROUP BY u
),
{_features("user_id", "merchant_id", BROAD_SQL + " AND user_id IS NOT NULL", 5, ''',
           count(*) FILTER (WHERE {r} AND (amount_usd BETWEEN 4990 AND 5010 OR amount_usd BETWEEN 9990 AND 10010)) AS sensitive_count'''.format(r=_RECENT))},
busy AS (
    SELECT user_id, count(*) FILTER (WHERE n > 10) AS high_frequency_days
    FROM (SELECT user_id, CAST(transaction_time AS DATE) AS d, count(*) AS n FROM ok30 GROUP BY user_id, CAST(transaction_time AS DATE))
    GROUP BY user_id
),
feat AS (
    SELECT u.user_id, CAST(NULL AS VARCHAR) AS user_name, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone,
           (DATE '2025-11-30' - u.registration_date) / 30.0 AS age_months,
           coalesce(p.count_30d, 0) AS count_30d, p.volume_30d, coalesce(p.count_180d, 0) AS count_180d, p.volume_180d,
           coalesce(p.off_hours_count, 0) AS off_hours_count, coalesce(p.sensitive_count, 0) AS sensitive_count,
           t.top_share AS top5_merchant_share, coalesce(l.large_count, 0) AS large_count,
           coalesce(b.high_frequency_days, 0) AS high_frequency_days,
           CASE WHEN p.volume_180d > 0 THEN (coalesce(p.volume_30d, 0) - p.volume_180d / 6) * 100 / (p.volume_180d / 6) END AS g
    FROM users u
    LEFT JOIN per p ON p.user_id = u.user_id
    LEFT JOIN topk t ON t.user_id = u.user_id
    LEFT JOIN large l ON l.user_id = u.user_id
    LEFT JOIN busy b ON b.user_id = u.user_id
    WHERE u.registration_date <= DATE '2025-11-30'
),
scored AS (
    SELECT *,
           (CASE WHEN top5_merchant_share > 90 THEN 4 WHEN top5_merchant_share > 80 THEN 3 WHEN top5_merchant_share > 70 THEN 2
                 WHEN top5_merchant_share > 50 THEN 1 ELSE 0 END)
         + (CASE WHEN abs(g) > 100 THEN 4 WHEN abs(g) > 50 THEN 3 WHEN abs(g) > 30 THEN 2 WHEN abs(g) > 15 THEN 1 ELSE 0 END)
         + (CASE WHEN large_count > 10 THEN 3 WHEN large_count > 5 THEN 2 WHEN large_count > 2 THEN 1 ELSE 0 END)
         + (CASE WHEN sensitive_count > 5 THEN 3 WHEN sensitive_count > 3 THEN 2 WHEN sensitive_count > 1 THEN 1 ELSE 0 END)
         + (CASE WHEN off_hours_count > count_30d * 0.4 THEN 3 WHEN off_hours_count > count_30d * 0.2 THEN 2
                 WHEN off_hours_count > count_30d * 0.1 THEN 1 ELSE 0 END)
         + (CASE WHEN high_frequency_days > 5 THEN 3 WHEN high_frequency_days > 3 THEN 2 WHEN high_frequency_days > 1 THEN 1 ELSE 0 END)
         + (CASE WHEN age_months < 1 AND coalesce(volume_30d, 0) > 10000 THEN 3 WHEN age_months < 1 THEN 1 ELSE 0 END) AS risk_score
    FROM feat
),
levelled AS (
    SELECT *, CASE WHEN risk_score >= 20 THEN 'CRITICAL_RISK' WHEN risk_score >= 12 THEN 'HIGH_RISK'
                   WHEN risk_score >= 6 THEN 'MEDIUM_RISK' WHEN risk_score >= 3 THEN 'LOW_MEDIUM_RISK'
                   ELSE 'LOW_RISK' END AS watch_level
    FROM scored WHERE risk_score > 0
)
SELECT user_id, user_name, email, phone, age_months, count_30d, volume_30d,
       CASE WHEN count_30d <> 0 THEN volume_30d / count_30d END AS ticket_usd, count_180d, volume_180d,
       CASE WHEN volume_180d IS NULL THEN 0 ELSE volume_180d / (count_180d / 6.0) END AS baseline_volume_usd,
       count_180d / 6.0 AS baseline_count, top5_merchant_share, large_count, sensitive_count, off_hours_count,
       CASE WHEN count_30d <> 0 THEN 100.0 * off_hours_count / count_30d END AS off_hours_ratio,
       high_frequency_days, g AS growth_pct, CAST(risk_score AS BIGINT) AS risk_score, watch_level,
       concat_ws('; ',
           CASE WHEN top5_merchant_share > 80 THEN 'top merchants above 80% of volume' END,
           CASE WHEN abs(g) > 50 THEN 'volume change above 50%' END,
           CASE WHEN large_count > 5 THEN 'large payments over the allowed count' END,
           CASE WHEN sensitive_count > 3 THEN 'more than 3 sensitive amounts' END,
           CASE WHEN off_hours_count > count_30d * 0.2 THEN 'off-hours payments over the allowed share' END,
           CASE WHEN high_frequency_days > 3 THEN 'more than 3 high-frequency days' END,
           CASE WHEN age_months < 1 AND coalesce(volume_30d, 0) > 5000 THEN 'first seen recently, over 5,000 USD in 30 days' END) AS risk_factors,
       {_LEVEL_TEXT}
FROM levelled
"""
