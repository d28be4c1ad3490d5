"""Reference SQL (DuckDB) for the flat-export reports at 2025-11-30."""

EXPORT_CTE = """
rates AS (
    SELECT upper(currency_code) AS cur, rate_date AS day, to_usd_rate AS rate FROM fx_rates
),
export_tx AS (
    SELECT 'payin' AS transaction_type, CAST(e.pay_time AS DATE) AS transaction_date,
           e.merchant_id, e.merchant_name, e.user_id, e.user_name, e.pay_channel AS channel,
           e.pay_time AS transaction_time, upper(e.status) AS status,
           CAST(CASE WHEN coalesce(upper(e.status) IN ('SUCCESS','SUCCEEDED','APPROVAL','AUTORIZADO','PAID'), false) = false THEN 0
                     WHEN upper(e.pay_currency) = 'USD' THEN e.pay_amount
                     ELSE CAST(e.pay_amount AS DECIMAL(28,8)) * r.rate END AS DECIMAL(37,16)) AS amount_usd
    FROM payin_export e
    LEFT JOIN rates r ON r.cur = upper(e.pay_currency) AND r.day = CAST(e.pay_time AS DATE)
)"""

NORMALIZE_FLAT_EXPORT_SQL = f"""
WITH {EXPORT_CTE}
SELECT * FROM export_tx
"""

_BASE = f"""
WITH {EXPORT_CTE},
ok AS (
    SELECT * FROM export_tx
    WHERE status = 'SUCCESS' AND transaction_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
),
names AS (SELECT merchant_id, max(merchant_name) AS merchant_name FROM ok GROUP BY merchant_id),
cohort AS (
    SELECT * FROM (
        SELECT merchant_id, rank() OVER (ORDER BY CAST(sum(amount_usd) AS DOUBLE) DESC NULLS LAST) AS merchant_rank
        FROM ok GROUP BY merchant_id
    ) WHERE merchant_rank <= 20
),
daily AS (
    SELECT o.merchant_id, c.merchant_rank, o.transaction_date, o.channel,
           CAST(sum(o.amount_usd) AS DOUBLE) AS v, count(*) AS n
    FROM ok o JOIN cohort c ON c.merchant_id = o.merchant_id
    GROUP BY o.merchant_id, c.merchant_rank, o.transaction_date, o.channel
),
base AS (
    SELECT *, CASE WHEN sum(v) OVER (PARTITION BY merchant_id, transaction_date) <> 0
                   THEN 100 * v / sum(v) OVER (PARTITION BY merchant_id, transaction_date) END AS share,
           rank() OVER (PARTITION BY merchant_id, transaction_date ORDER BY v DESC NULLS LAST) AS channel_rank
    FROM daily
)"""

CHANNEL_DISTRIBUTION_SQL = (
    _BASE
    + """,
per AS (
    SELECT merchant_rank, merchant_id, channel, sum(v) AS volume_usd, sum(n) AS transaction_count,
           avg(share) AS avg_share, sum(share * share) / 100 AS concentration_index,
           stddev_pop(share) AS share_stddev
    FROM base GROUP BY merchant_rank, merchant_id, channel
)
SELECT p.merchant_rank, p.merchant_id, m.merchant_name, p.channel, p.volume_usd,
       CAST(p.transaction_count AS BIGINT) AS transaction_count, p.avg_share,
       CAST(CASE WHEN p.avg_share > 10 THEN 1 ELSE 0 END AS BIGINT) AS is_major,
       p.concentration_index, p.share_stddev,
       CASE WHEN p.concentration_index > 60 THEN 'HIGHLY_CONCENTRATED'
            WHEN p.concentration_index > 40 THEN 'MODERATELY_CONCENTRATED'
            WHEN p.avg_share > 10 THEN 'SINGLE_CHANNEL_DOMINANT' ELSE 'WELL_DISTRIBUTED' END AS pattern,
       CASE WHEN p.share_stddev > 15 THEN 'HIGHLY_VOLATILE' WHEN p.share_stddev > 8 THEN 'MODERATELY_VOLATILE'
            ELSE 'STABLE' END AS stability
FROM per p LEFT JOIN names m ON m.merchant_id = p.merchant_id
"""
)

CHANNEL_ANOMALIES_SQL = (
    _BASE
    + """,
moves AS (
    SELECT *, lag(share) OVER (PARTITION BY merchant_id, channel ORDER BY transaction_date) AS prev FROM base
),
flagged AS (
    SELECT *, CASE WHEN prev <> 0 THEN (share - prev) * 100 / prev END AS change_pct,
           CASE WHEN share > 80 THEN 'HIGHLY_CONCENTRATED'
                WHEN share - prev > 30 THEN 'SUDDEN_INCREASE'
                WHEN prev - share > 30 THEN 'SUDDEN_DECREASE'
                WHEN channel_rank = 1 AND share < 30 THEN 'FRAGMENTED_LEADER' ELSE 'NORMAL' END AS alert
    FROM moves
)
SELECT f.transaction_date AS report_date, f.merchant_id, m.merchant_name, f.channel, f.v AS volume_usd,
       f.n AS transaction_count, f.share, f.channel_rank, f.alert, f.change_pct,
       CASE WHEN f.change_pct IS NULL THEN 'N/A' ELSE printf('%.1f%%', round(f.change_pct, 1) + 0.0) END AS change_text,
       CASE WHEN f.alert IN ('SUDDEN_INCREASE', 'SUDDEN_DECREASE') AND abs(f.change_pct) > 50 THEN 'HIGH_RISK'
            WHEN f.alert IN ('SUDDEN_INCREASE', 'SUDDEN_DECREASE') AND abs(f.change_pct) > 30 THEN 'MEDIUM_RISK'
            WHEN f.alert = 'HIGHLY_CONCENTRATED' THEN 'LOW_RISK' ELSE 'NORMAL' END AS level
FROM flagged f LEFT JOIN names m ON m.merchant_id = f.merchant_id
WHERE f.alert <> 'NORMAL' OR abs(f.change_pct) > 20
"""
)

CHANNEL_RISK_SUMMARY_SQL = (
    _BASE
    + """,
totals AS (
    SELECT o.merchant_id, CAST(sum(o.amount_usd) AS DOUBLE) AS total_volume_usd
    FROM ok o JOIN cohort c ON c.merchant_id = o.merchant_id GROUP BY o.merchant_id
),
dist AS (
    SELECT merchant_id, channel, avg(share) AS avg_share, sum(share * share) / 100 AS idx,
           stddev_pop(share) AS sd
    FROM base GROUP BY merchant_id, channel
),
per_channel AS (
    SELECT merchant_id, max(CASE WHEN idx > 60 THEN 1 ELSE 0 END) AS hc,
           max(CASE WHEN avg_share > 10 THEN 1 ELSE 0 END) AS mc,
           max(CASE WHEN sd > 15 THEN 1 ELSE 0 END) AS hv
    FROM dist GROUP BY merchant_id
),
moves AS (
    SELECT *, lag(share) OVER (PARTITION BY merchant_id, channel ORDER BY transaction_date) AS prev FROM base
),
flags AS (
    SELECT merchant_id, merchant_rank, max(share) AS max_daily_share,
           count(*) FILTER (WHERE share > 80 OR share - prev > 30 OR prev - share > 30
                            OR (channel_rank = 1 AND share < 30)) AS flagged
    FROM moves GROUP BY merchant_id, merchant_rank
),
scored AS (
    SELECT f.merchant_rank, f.merchant_id, f.max_daily_share, t.total_volume_usd, p.hc, p.mc, p.hv,
           CAST(f.flagged AS BIGINT) AS anomaly_count,
           CAST(p.hc * 3 + p.mc * 2 + p.hv * 2 + f.flagged AS BIGINT) AS risk_score
    FROM flags f JOIN per_channel p USING (merchant_id) JOIN totals t USING (merchant_id)
)
SELECT s.merchant_rank, s.merchant_id, n.merchant_name,
       CASE WHEN risk_score >= 6 THEN 'HIGH_RISK' WHEN risk_score >= 4 THEN 'MEDIUM_RISK'
            WHEN risk_score >= 2 THEN 'LOW_RISK' ELSE 'NORMAL' END AS risk_level,
       risk_score, anomaly_count, max_daily_share,
       concat_ws(', ', CASE WHEN hc = 1 THEN 'a channel with an index above 60' END,
                       CASE WHEN mc = 1 THEN 'a major channel' END,
                       CASE WHEN hv = 1 THEN 'a channel share that varies by over 15 points' END) AS risk_factors,
       CASE WHEN risk_score >= 6 THEN '6 points or more for channel dependence'
            WHEN risk_score >= 4 THEN '4 or 5 points for channel dependence'
            WHEN risk_score >= 2 THEN '2 or 3 points for channel dependence' ELSE 'Fewer than 2 points for channel dependence' END AS action,
       total_volume_usd
FROM scored s LEFT JOIN names n ON n.merchant_id = s.merchant_id
"""
)

MERCHANT_WATCHLIST_FLAT_SQL = f"""
WITH {EXPORT_CTE},
upto AS (SELECT * FROM export_tx WHERE transaction_date <= DATE '2025-11-30'),
first AS (
    SELECT merchant_id, max(merchant_name) AS merchant_name,
           floor((epoch_us(TIMESTAMP '2025-11-30 00:00:00') - epoch_us(min(transaction_time))) / 86400000000) / 30.0 AS age_months
    FROM upto GROUP BY merchant_id
),
ok AS (SELECT * FROM upto WHERE status = 'SUCCESS' AND transaction_date >= DATE '2025-06-03'),
ok30 AS (SELECT * FROM ok WHERE transaction_date >= DATE '2025-10-31'),
per AS (
    SELECT merchant_id, count(*) FILTER (WHERE transaction_date >= DATE '2025-10-31') AS count_30d,
           CAST(sum(amount_usd) FILTER (WHERE transaction_date >= DATE '2025-10-31') AS DOUBLE) AS volume_30d,
           count(*) AS count_180d, CAST(sum(amount_usd) AS DOUBLE) AS volume_180d,
           count(*) FILTER (WHERE transaction_date >= DATE '2025-10-31' AND hour(transaction_time) BETWEEN 0 AND 6) AS off_hours_count
    FROM ok GROUP BY merchant_id
),
pair AS (SELECT merchant_id, user_id, sum(amount_usd) AS v FROM ok30 GROUP BY merchant_id, user_id),
topk AS (
    SELECT merchant_id, CASE WHEN CAST(sum(v) AS DOUBLE) <> 0
                             THEN 100 * CAST(sum(v) FILTER (WHERE r <= 10) AS DOUBLE) / CAST(sum(v) AS DOUBLE) END AS share
    FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY v DESC NULLS LAST, user_id ASC NULLS FIRST) AS r FROM pair)
    GROUP BY merchant_id
),
mean AS (SELECT merchant_id, avg(amount_usd) AS m FROM ok30 GROUP BY merchant_id),
large AS (
    SELECT o.merchant_id, count(*) FILTER (WHERE o.amount_usd > m.m * 3) AS large_count
    FROM ok30 o JOIN mean m ON m.merchant_id = o.merchant_id GROUP BY o.merchant_id
),
feat AS (
    SELECT f.merchant_id, f.merchant_name, f.age_months, coalesce(p.count_30d, 0) AS count_30d, p.volume_30d,
           coalesce(p.count_180d, 0) AS count_180d, p.volume_180d, coalesce(p.off_hours_count, 0) AS off_hours_count,
           t.share AS top10_user_share, coalesce(l.large_count, 0) AS large_count,
           CASE WHEN p.volume_180d > 0 THEN (coalesce(p.volume_30d, 0) - p.volume_180d / 6) * 100 / (p.volume_180d / 6) END AS g
    FROM first f LEFT JOIN per p USING (merchant_id) LEFT JOIN topk t USING (merchant_id) LEFT JOIN large l USING (merchant_id)
),
scored AS (
    SELECT *,
           (CASE WHEN top10_user_share > 80 THEN 4 WHEN top10_user_share > 60 THEN 2 WHEN top10_user_share > 40 THEN 1 ELSE 0 END)
         + (CASE WHEN abs(g) > 50 THEN 4 WHEN abs(g) > 30 THEN 3 WHEN abs(g) > 15 THEN 2 ELSE 0 END)
         + (CASE WHEN large_count > 10 THEN 3 WHEN large_count > 5 THEN 2 WHEN large_count > 2 THEN 1 ELSE 0 END)
         + (CASE WHEN off_hours_count > count_30d * 0.3 THEN 2 WHEN off_hours_count > count_30d * 0.15 THEN 1 ELSE 0 END)
         + (CASE WHEN age_months < 3 AND coalesce(volume_30d, 0) > 100000 THEN 3
                 WHEN age_months < 3 AND coalesce(volume_30d, 0) > 50000 THEN 2 WHEN age_months < 3 THEN 1 ELSE 0 END) AS risk_score
    FROM feat
),
levelled AS (
    SELECT *, CASE WHEN risk_score >= 15 THEN 'CRITICAL_RISK' WHEN risk_score >= 10 THEN 'HIGH_RISK'
                   WHEN risk_score >= 6 THEN 'MEDIUM_RISK' WHEN risk_score >= 3 THEN 'LOW_MEDIUM_RISK'
                   ELSE 'LOW_RISK' END AS watch_level
    FROM scored WHERE risk_score > 0
)
SELECT merchant_id, merchant_name, age_months, count_30d, volume_30d,
       CASE WHEN count_30d <> 0 THEN volume_30d / count_30d END AS ticket_usd, top10_user_share, large_count,
       off_hours_count, CASE WHEN count_30d <> 0 THEN 100.0 * off_hours_count / count_30d END AS off_hours_ratio,
       CASE WHEN volume_180d IS NULL THEN 0 ELSE volume_180d / (count_180d / 6.0) END AS baseline_volume_usd,
       count_180d / 6.0 AS baseline_count, g AS growth_pct, CAST(risk_score AS BIGINT) AS risk_score, watch_level,
       concat_ws('; ',
           CASE WHEN top10_user_share > 80 THEN 'top users above 80% of volume' END,
           CASE WHEN abs(g) > 50 THEN 'volume change above 50%' END,
           CASE WHEN large_count > 10 THEN 'large payments over the allowed count' END,
           CASE WHEN off_hours_count > count_30d * 0.3 THEN 'off-hours payments over the allowed share' END,
           CASE WHEN age_months < 3 AND coalesce(volume_30d, 0) > 50000 THEN 'first seen recently, over 50,000 USD in 30 days' END) AS risk_factors,
       CASE watch_level WHEN 'CRITICAL_RISK' THEN 'CRITICAL' WHEN 'HIGH_RISK' THEN 'HIGH'
            WHEN 'MEDIUM_RISK' THEN 'MEDIUM' WHEN 'LOW_MEDIUM_RISK' THEN 'LOW-MEDIUM' ELSE 'LOW' END AS badge,
       CASE watch_level WHEN 'CRITICAL_RISK' THEN 'Top score band: review by hand before the next payout'
            WHEN 'HIGH_RISK' THEN 'Second score band: review this week'
            WHEN 'MEDIUM_RISK' THEN 'Middle score band: look again next month'
            WHEN 'LOW_MEDIUM_RISK' THEN 'Few points: no action'
            ELSE 'Lowest score band: no action' END AS action,
       TIMESTAMPTZ '2025-12-01 00:00:00+00' AS generated_at
FROM levelled
"""

# CRC-32 (IEEE polynomial, reflected 0xEDB88320) of the UTF-8 bytes of s,
# written with list reductions because DuckDB has no crc32 function.
CRC32_SQL = """
xor(list_reduce(
      list_transform(range(0, CAST(strlen(hex(encode({s}))) / 2 AS BIGINT)),
                     lambda i: CAST(('0x' || substr(hex(encode({s})), 2 * i + 1, 2)) AS BIGINT)),
      lambda crc, b: list_reduce(range(8), lambda c, k: xor(c >> 1, (c & 1) * 3988292384), xor(crc, b)),
      CAST(4294967295 AS BIGINT)),
    CAST(4294967295 AS BIGINT))"""

# Seconds from 1970-01-01 00:00 UTC to 2025-11-30 00:00 UTC.
AS_OF_EPOCH = 1764460800

_SAMPLE = f"""
WITH {EXPORT_CTE},
ok AS (
    SELECT * FROM export_tx
    WHERE status = 'SUCCESS' AND transaction_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
),
eligible AS (SELECT merchant_id, count(*) AS success_count FROM ok GROUP BY merchant_id HAVING count(*) >= 5),
keyed AS (
    SELECT merchant_id, success_count,
           CAST(({CRC32_SQL.format(s="merchant_id")} + {AS_OF_EPOCH}) % 1000000 AS BIGINT) AS sort_key
    FROM eligible
),
sample AS (
    SELECT *, row_number() OVER (ORDER BY sort_key, merchant_id) AS sample_rank FROM keyed
    QUALIFY sample_rank <= 10
)"""

DAILY_HASH_SAMPLE_SQL = (
    _SAMPLE
    + """
SELECT merchant_id, sort_key, sample_rank, success_count FROM sample
"""
)

AUDIT_SAMPLE_TOP_USERS_SQL = (
    _SAMPLE
    + """,
pairs AS (
    SELECT o.merchant_id, o.user_id, count(*) AS success_count, CAST(sum(o.amount_usd) AS DOUBLE) AS volume_usd,
           max(o.user_name) AS user_name
    FROM ok o JOIN sample s ON s.merchant_id = o.merchant_id
    GROUP BY o.merchant_id, o.user_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY merchant_id ORDER BY volume_usd DESC NULLS LAST) AS user_rank FROM pairs
    QUALIFY user_rank <= 20
)
SELECT merchant_id, user_rank, user_id, user_name, success_count, volume_usd,
       CASE WHEN sum(volume_usd) OVER (PARTITION BY merchant_id) <> 0
            THEN 100 * volume_usd / sum(volume_usd) OVER (PARTITION BY merchant_id) END AS share,
       CASE WHEN user_rank <= 5 THEN 'TOP5' WHEN user_rank <= 10 THEN 'TOP10' ELSE 'TOP20' END AS tier
FROM ranked
"""
)

AUDIT_SAMPLE_SUMMARY_SQL = (
    _SAMPLE
    + """,
rows AS (SELECT o.* FROM ok o JOIN sample s ON s.merchant_id = o.merchant_id),
per AS (
    SELECT merchant_id, count(*) AS success_count, sum(amount_usd) AS vol, max(merchant_name) AS merchant_name,
           count(DISTINCT channel) AS channels,
           count(*) FILTER (WHERE hour(transaction_time) BETWEEN 0 AND 6) AS off_hours_count,
           count(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) AS weekend_count,
           CAST(sum(amount_usd) AS DOUBLE) / count(*) AS ticket_usd
    FROM rows GROUP BY merchant_id
),
large AS (
    SELECT r.merchant_id, count(*) FILTER (WHERE CAST(r.amount_usd AS DOUBLE) > p.ticket_usd * 3) AS large_count
    FROM rows r JOIN per p ON p.merchant_id = r.merchant_id GROUP BY r.merchant_id
),
pos AS (
    SELECT merchant_id, CAST(amount_usd AS DOUBLE) AS a,
           row_number() OVER (PARTITION BY merchant_id ORDER BY amount_usd ASC NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY merchant_id) AS n
    FROM rows
),
med AS (
    SELECT merchant_id,
           CASE WHEN any_value(n) % 2 = 1 THEN max(a) FILTER (WHERE rn = (n + 1) // 2)
                ELSE avg(a) FILTER (WHERE rn IN (n // 2, n // 2 + 1)) END AS median_amount_usd
    FROM pos GROUP BY merchant_id
),
feat AS (
    SELECT p.*, coalesce(l.large_count, 0) AS large_count, m.median_amount_usd,
           100.0 * coalesce(l.large_count, 0) / p.success_count AS large_ratio,
           100.0 * p.off_hours_count / p.success_count AS off_hours_ratio
    FROM per p LEFT JOIN large l USING (merchant_id) LEFT JOIN med m USING (merchant_id)
),
scored AS (
    SELECT *, CAST((CASE WHEN large_ratio > 30 THEN 3 ELSE 0 END) + (CASE WHEN off_hours_ratio > 30 THEN 2 ELSE 0 END) AS BIGINT) AS risk_score
    FROM feat
)
SELECT merchant_id, merchant_name, CAST(NULL AS VARCHAR) AS industry, CAST(NULL AS VARCHAR) AS prior_risk_level,
       CAST(NULL AS DATE) AS join_date, success_count, CAST(vol AS DOUBLE) AS volume_usd, ticket_usd,
       median_amount_usd, CAST(large_count AS BIGINT) AS large_count, large_ratio,
       CAST(0 AS BIGINT) AS payin_count, CAST(0 AS BIGINT) AS payout_count, 0.0 AS payin_volume_usd,
       0.0 AS payout_volume_usd, CAST(NULL AS DOUBLE) AS imbalance_pct, channels, off_hours_count, weekend_count,
       off_hours_ratio,
       CAST(CASE WHEN large_ratio > 30 THEN 3 WHEN large_ratio > 20 THEN 2 WHEN large_ratio > 10 THEN 1 ELSE 0 END AS BIGINT) AS large_score,
       CAST(0 AS BIGINT) AS imbalance_score,
       CAST(CASE WHEN off_hours_ratio > 30 THEN 2 WHEN off_hours_ratio > 15 THEN 1 ELSE 0 END AS BIGINT) AS off_hours_score,
       risk_score,
       CASE WHEN risk_score >= 8 THEN 'HIGH_RISK' WHEN risk_score >= 4 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS assessed_risk_level,
       CASE WHEN risk_score >= 8 THEN 'Audit score of 8 or more'
            WHEN risk_score >= 4 THEN 'Audit score from 4 to 7'
            ELSE 'Audit score under 4' END AS note
FROM scored
"""
)
