import pytest

from payscope.plans import features_sql, jobs, signals_sql
from tests.oracle import assert_same

CASES = [
    (jobs.time_flags, signals_sql.TIME_FLAGS_SQL),
    (jobs.amount_patterns, signals_sql.AMOUNT_PATTERNS_SQL),
    (jobs.trailing_velocity, signals_sql.TRAILING_VELOCITY_SQL),
    (jobs.transaction_cadence, signals_sql.TRANSACTION_CADENCE_SQL),
    (jobs.high_frequency_days, signals_sql.HIGH_FREQUENCY_DAYS_SQL),
    (jobs.large_payment_counts, features_sql.LARGE_PAYMENT_COUNTS_SQL),
    (jobs.median_amount, features_sql.MEDIAN_AMOUNT_SQL),
    (jobs.merchant_flow_balance, features_sql.MERCHANT_FLOW_BALANCE_SQL),
    (jobs.merchant_lookback_metrics, features_sql.MERCHANT_LOOKBACK_METRICS_SQL),
    (jobs.top_user_concentration, features_sql.TOP_USER_CONCENTRATION_SQL),
    (jobs.merchant_monthly_stability, features_sql.MERCHANT_MONTHLY_STABILITY_SQL),
    (jobs.merchant_tenure, features_sql.MERCHANT_TENURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)
