"""Reference SQL (DuckDB) for the merchant investigation at 2025-11-30."""

from payscope.plans.fact_sql import STRICT_SQL, TRANSACTIONS_CTE

_OK = STRICT_SQL

_METRICS = f"""
    count(*) FILTER (WHERE {_OK}) AS success_count,
    count(*) AS transaction_count,
    sum(CASE WHEN {_OK} THEN amount_usd ELSE 0 END) AS vol,
    CAST(avg(CASE WHEN {_OK} THEN amount_usd END) AS DOUBLE) AS avg_amount_usd,
    100.0 * count(*) FILTER (WHERE {_OK}) / count(*) AS success_rate,
    count(*) FILTER (WHERE {_OK} AND transaction_type = 'payin') AS payin_count,
    count(*) FILTER (WHERE {_OK} AND transaction_type = 'payout') AS payout_count,
    sum(CASE WHEN {_OK} AND transaction_type = 'payin' THEN amount_usd ELSE 0 END) AS pin,
    sum(CASE WHEN {_OK} AND transaction_type = 'payout' THEN amount_usd ELSE 0 END) AS pout,
    sum(CASE WHEN {_OK} THEN amount_usd END) AS ok_sum,
    count(CASE WHEN {_OK} THEN amount_usd END) AS ok_n"""

_OUT = """success_count, transaction_count, CAST(vol AS DOUBLE) AS volume_usd, avg_amount_usd,
       success_rate, payin_count, payout_count, CAST(pin AS DOUBLE) AS payin_volume_usd,
       CAST(pout AS DOUBLE) AS payout_volume_usd, CAST(pin - pout AS DOUBLE) AS net_flow_usd"""

_WINDOW = "transaction_date BETWEEN DATE '2025-06-03' AND DATE '2025-11-30'"

_BASE = f"""
WITH {TRANSACTIONS_CTE},
daily AS (
    SELECT merchant_id, transaction_date, {_METRICS}
    FROM transactions WHERE {_WINDOW}
    GROUP BY merchant_id, transaction_date
),
ma AS (
    SELECT *, CAST(vol AS DOUBLE) AS v,
           avg(CAST(vol AS DOUBLE)) OVER (PARTITION BY merchant_id ORDER BY transaction_date
                                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
           avg(CAST(vol AS DOUBLE)) OVER (PARTITION BY merchant_id ORDER BY transaction_date
                                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30
    FROM daily
),
base AS (
    SELECT *, CASE WHEN ma30 > 0 THEN (v - ma30) * 100 / ma30 ELSE 0 END AS deviation_pct
    FROM ma
),
labelled AS (
    SELECT *,
           CASE WHEN v > ma30 * 1.15 THEN 'SUDDEN_INCREASE'
                WHEN v < ma30 * 0.85 THEN 'SUDDEN_DECREASE'
                WHEN v > ma7 AND ma7 > ma30 THEN 'UPWARD_TREND'
                WHEN v < ma7 AND ma7 < ma30 THEN 'DOWNWARD_TREND' ELSE 'STABLE' END AS trend,
           CASE WHEN abs(deviation_pct) > 25 THEN 'HIGH_RISK'
                WHEN abs(deviation_pct) > 15 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS risk_level,
           CASE WHEN abs(deviation_pct) > 15 THEN 'VOLUME_ANOMALY'
                WHEN success_rate < 90 THEN 'SUCCESS_RATE_ANOMALY'
                WHEN abs(CAST(pin - pout AS DOUBLE)) > ma30 * 2 THEN 'NET_FLOW_ANOMALY'
                ELSE 'NORMAL' END AS anomaly
    FROM base
)"""

MERCHANT_DAILY_TRENDS_SQL = (
    _BASE
    + f"""
SELECT merchant_id, transaction_date, {_OUT}, ma7, ma30, deviation_pct, trend, risk_level, anomaly
FROM labelled WHERE transaction_date >= DATE '2025-10-31'
"""
)

_DIM = """,
raw_rows AS (
    SELECT merchant_no, merchant_name, create_time FROM payin_orders
    UNION ALL SELECT merchant_no, merchant_name, create_time FROM payout_orders
),
dim AS (
    SELECT r.merchant_no AS merchant_id, max(r.merchant_name) AS merchant_name,
           CAST(min(r.create_time) AS DATE) AS join_date,
           any_value(a.industry) AS industry, any_value(lower(trim(a.risk_level))) AS risk_level,
           any_value(a.business_type) AS business_type,
           any_value(a.registered_country) AS registered_country
    FROM raw_rows r LEFT JOIN merchant_attributes a ON a.merchant_no = r.merchant_no
    GROUP BY r.merchant_no
)"""


def _profile_sql(rollup: str, idle_volume: str = "NULL") -> str:
    return (
        _BASE
        + _DIM
        + f""",
per AS (SELECT merchant_id, {rollup} FROM labelled GROUP BY merchant_id)
SELECT d.merchant_id, d.merchant_name, d.industry, d.risk_level, d.business_type,
       d.registered_country, d.join_date, CAST(DATE '2025-11-30' - d.join_date AS BIGINT) AS age_days,
       coalesce(p.count_30d, 0) AS count_30d, CAST(CASE WHEN p.merchant_id IS NULL THEN {idle_volume} ELSE p.v30 END AS DOUBLE) AS volume_30d,
       coalesce(p.active_days, 0) AS active_days, coalesce(p.success_count, 0) AS success_count,
       CAST(p.vol AS DOUBLE) AS volume_usd, p.avg_daily_amount_usd,
       coalesce(p.anomaly_days, 0) AS anomaly_days, coalesce(p.high_risk_days, 0) AS high_risk_days
FROM dim d LEFT JOIN per p ON p.merchant_id = d.merchant_id
"""
    )


MERCHANT_PROFILE_SQL = _profile_sql(
    """
    CAST(sum(CASE WHEN transaction_date >= DATE '2025-10-31' THEN success_count ELSE 0 END) AS BIGINT) AS count_30d,
    sum(CASE WHEN transaction_date >= DATE '2025-10-31' THEN vol ELSE 0 END) AS v30,
    count(*) AS active_days, CAST(sum(success_count) AS BIGINT) AS success_count, sum(vol) AS vol,
    avg(avg_amount_usd) AS avg_daily_amount_usd,
    count(*) FILTER (WHERE anomaly <> 'NORMAL') AS anomaly_days,
    count(*) FILTER (WHERE risk_level = 'HIGH_RISK') AS high_risk_days""",
    idle_volume="0",
)

PORTFOLIO_PROFILES_SQL = _profile_sql(
    """
    CAST(sum(CASE WHEN transaction_date >= DATE '2025-10-31' THEN success_count ELSE 0 END) AS BIGINT) AS count_30d,
    sum(CASE WHEN transaction_date >= DATE '2025-10-31' AND success_count > 0 THEN ok_sum END) AS v30,
    count(*) AS active_days, CAST(sum(success_count) AS BIGINT) AS success_count, sum(vol) AS vol,
    CAST(sum(ok_sum) AS DOUBLE) / nullif(sum(ok_n), 0) AS avg_daily_amount_usd,
    count(*) FILTER (WHERE success_rate < 90
                     OR abs(CAST(pin - pout AS DOUBLE)) > CAST(pin AS DOUBLE) + CAST(pout AS DOUBLE)) AS anomaly_days,
    count(*) FILTER (WHERE abs(CAST(pin - pout AS DOUBLE)) > 2 * CAST(vol AS DOUBLE)) AS high_risk_days"""
)


def _top_users_sql(tier: bool, rows: str) -> str:
    tier_col = (
        ", CASE WHEN user_rank <= 5 THEN 'TOP5' WHEN user_rank <= 10 THEN 'TOP10' ELSE 'TOP20' END AS tier"
        if tier
        else ""
    )
    return f"""
WITH {TRANSACTIONS_CTE},
users AS (
    SELECT u AS user_id, CAST(min(create_time) AS DATE) AS registration_date
    FROM (SELECT user_unique_identification AS u, create_time FROM payin_orders
          UNION ALL SELECT user_unique_identification, create_time FROM payout_orders)
    GROUP BY u
),
pairs AS (
    SELECT merchant_id, user_id, {_METRICS},
           count(*) FILTER (WHERE {_OK} AND transaction_date >= DATE '2025-10-31') AS count_30d,
           sum(CASE WHEN {_OK} AND transaction_date >= DATE '2025-10-31' THEN amount_usd ELSE 0 END) AS v30,
           CAST(max(CASE WHEN {_OK} THEN amount_usd END) AS DOUBLE) AS max_amount_usd
    FROM transactions
    WHERE {rows} AND {_WINDOW} AND user_id IS NOT NULL
    GROUP BY merchant_id, user_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY merchant_id ORDER BY vol DESC NULLS LAST) AS user_rank FROM pairs
),
kept AS (
    SELECT *,
           CASE WHEN sum(CAST(vol AS DOUBLE)) OVER (PARTITION BY merchant_id) <> 0
                THEN 100 * CAST(vol AS DOUBLE) / sum(CAST(vol AS DOUBLE)) OVER (PARTITION BY merchant_id) END AS volume_share,
           CASE WHEN sum(success_count) OVER (PARTITION BY merchant_id) <> 0
                THEN 100.0 * success_count / sum(success_count) OVER (PARTITION BY merchant_id) END AS count_share
    FROM ranked WHERE user_rank <= 20
)
SELECT k.merchant_id, k.user_rank, k.user_id, u.registration_date,
       CAST(DATE '2025-11-30' - u.registration_date AS BIGINT) AS age_days,
       k.success_count, k.count_30d, CAST(k.vol AS DOUBLE) AS volume_usd, CAST(k.v30 AS DOUBLE) AS volume_30d,
       k.avg_amount_usd, k.max_amount_usd, k.volume_share, k.count_share{tier_col},
       k.payin_count, k.payout_count, CAST(k.pin AS DOUBLE) AS payin_volume_usd,
       CAST(k.pout AS DOUBLE) AS payout_volume_usd, CAST(k.pin - k.pout AS DOUBLE) AS net_flow_usd
FROM kept k LEFT JOIN users u ON u.user_id = k.user_id
"""


MERCHANT_TOP_USERS_SQL = _top_users_sql(True, "TRUE")
PORTFOLIO_TOP_USERS_SQL = _top_users_sql(False, _OK)

_MONTHLY = f"""
WITH {TRANSACTIONS_CTE},
monthly AS (
    SELECT merchant_id, strftime(transaction_date, '%Y-%m') AS month, {_METRICS}
    FROM transactions WHERE {_WINDOW}
    GROUP BY merchant_id, strftime(transaction_date, '%Y-%m')
)"""

PORTFOLIO_MONTHLY_TRENDS_SQL = (
    _MONTHLY
    + f"""
SELECT merchant_id, month, {_OUT} FROM monthly
"""
)

MERCHANT_MONTHLY_TRENDS_SQL = (
    _MONTHLY
    + f""",
moves AS (
    SELECT *, lag(CAST(vol AS DOUBLE)) OVER (PARTITION BY merchant_id ORDER BY month) AS pv,
           lag(success_count) OVER (PARTITION BY merchant_id ORDER BY month) AS pc
    FROM monthly
)
SELECT merchant_id, month, {_OUT},
       CASE WHEN pv <> 0 THEN (CAST(vol AS DOUBLE) - pv) * 100 / pv END AS volume_change_pct,
       CASE WHEN pc <> 0 THEN (success_count - pc) * 100.0 / pc END AS count_change_pct,
       CASE WHEN pin - pout > 0 THEN 'NET_INFLOW' WHEN pin - pout < 0 THEN 'NET_OUTFLOW'
            ELSE 'BALANCED' END AS direction
FROM moves
"""
)

PORTFOLIO_DAILY_TRENDS_SQL = f"""
WITH {TRANSACTIONS_CTE},
daily AS (
    SELECT merchant_id, transaction_date, {_METRICS}
    FROM transactions WHERE transaction_date BETWEEN DATE '2025-10-31' AND DATE '2025-11-30'
    GROUP BY merchant_id, transaction_date
)
SELECT merchant_id, transaction_date, {_OUT} FROM daily
"""


def _review_sql(high_cut: int, drop_null_users: bool, with_action: bool) -> str:
    users = "AND user_id IS NOT NULL" if drop_null_users else ""
    action = (
        """,
       coalesce('Review: ' || nullif(concat_ws(', ', 'volatility ' || lower(nullif(volatility_risk, 'LOW')),
           'concentration ' || lower(nullif(concentration_risk, 'LOW')), 'imbalance ' || lower(nullif(imbalance_risk, 'LOW'))), ''),
           'Nothing to review') AS action"""
        if with_action
        else ""
    )
    return (
        _BASE
        + f""",
vol AS (
    SELECT merchant_id,
           count(*) FILTER (WHERE abs(deviation_pct) > {high_cut}) AS high_volatility_days,
           count(*) FILTER (WHERE abs(deviation_pct) > 15) AS medium_volatility_days,
           CAST(sum(pin) AS DOUBLE) AS i, CAST(sum(pout) AS DOUBLE) AS o
    FROM labelled GROUP BY merchant_id
),
pairs AS (
    SELECT merchant_id, user_id, sum(amount_usd) AS v
    FROM transactions WHERE {_OK} AND {_WINDOW} {users}
    GROUP BY merchant_id, user_id
),
conc AS (
    SELECT merchant_id, CAST(sum(v) AS DOUBLE) AS total,
           CAST(sum(v) FILTER (WHERE r <= 5) AS DOUBLE) AS top5,
           CAST(sum(v) FILTER (WHERE r <= 10) AS DOUBLE) AS top10
    FROM (SELECT *, rank() OVER (PARTITION BY merchant_id ORDER BY v DESC NULLS LAST) AS r FROM pairs)
    GROUP BY merchant_id
),
feat AS (
    SELECT v.merchant_id, v.high_volatility_days, v.medium_volatility_days,
           CASE WHEN c.total <> 0 THEN 100 * coalesce(c.top5, 0) / c.total END AS top5_user_share,
           CASE WHEN c.total <> 0 THEN 100 * coalesce(c.top10, 0) / c.total END AS top10_user_share,
           abs(v.i - v.o) / nullif(greatest(v.i, v.o), 0) AS imbalance_max,
           coalesce(c.top5, 0) > c.total * 0.8 AS h2, coalesce(c.top10, 0) > c.total * 0.9 AS m2
    FROM vol v LEFT JOIN conc c ON c.merchant_id = v.merchant_id
),
scored AS (
    SELECT *,
           CASE WHEN high_volatility_days > 10 THEN 'HIGH' WHEN medium_volatility_days > 5 THEN 'MEDIUM' ELSE 'LOW' END AS volatility_risk,
           CASE WHEN coalesce(h2, false) THEN 'HIGH' WHEN coalesce(m2, false) THEN 'MEDIUM' ELSE 'LOW' END AS concentration_risk,
           CASE WHEN imbalance_max > 0.7 THEN 'HIGH' WHEN imbalance_max > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS imbalance_risk,
           CASE WHEN CAST(high_volatility_days > 10 AS INT) + CAST(coalesce(h2, false) AS INT)
                     + CAST(coalesce(imbalance_max > 0.7, false) AS INT) >= 2 THEN 'HIGH'
                WHEN medium_volatility_days > 5 OR coalesce(m2, false) OR coalesce(imbalance_max > 0.5, false) THEN 'MEDIUM'
                ELSE 'LOW' END AS overall_risk
    FROM feat
)
SELECT merchant_id, high_volatility_days, medium_volatility_days, top5_user_share, top10_user_share,
       imbalance_max, volatility_risk, concentration_risk, imbalance_risk, overall_risk{action}
FROM scored
"""
    )


MERCHANT_RISK_ASSESSMENT_SQL = _review_sql(20, True, True)
PORTFOLIO_RISK_SUMMARY_SQL = _review_sql(25, False, False)
