import pytest

from payscope.plans import jobs, user_review_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.user_profile, sql.USER_PROFILE_SQL),
    (jobs.user_daily_activity, sql.USER_DAILY_ACTIVITY_SQL),
    (jobs.user_merchant_concentration, sql.USER_MERCHANT_CONCENTRATION_SQL),
    (jobs.user_monthly_trends, sql.USER_MONTHLY_TRENDS_SQL),
    (jobs.user_risk_assessment, sql.USER_RISK_ASSESSMENT_SQL),
    (jobs.user_flagged_transactions, sql.USER_FLAGGED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_flagged_payments_are_flagged(spark, sf001):
    rows = jobs.user_flagged_transactions(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.size_flag != "NORMAL_TRANSACTION" or r.pattern != "NORMAL_AMOUNT"
        assert r.tx_last_hour >= 1 and r.same_merchant_count >= 1


def test_user_score_is_sum_of_rules(spark, sf001):
    rows = jobs.user_risk_assessment(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0 <= r.risk_score <= 18
        if r.risk_score >= 12:
            assert r.risk_level == "CRITICAL_RISK"
        elif r.risk_score < 2:
            assert r.risk_level == "MINIMAL_RISK"
