import pytest

from payscope.plans import jobs, merchant_review_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.merchant_daily_trends, sql.MERCHANT_DAILY_TRENDS_SQL),
    (jobs.merchant_profile, sql.MERCHANT_PROFILE_SQL),
    (jobs.portfolio_profiles, sql.PORTFOLIO_PROFILES_SQL),
    (jobs.merchant_top_users, sql.MERCHANT_TOP_USERS_SQL),
    (jobs.portfolio_top_users, sql.PORTFOLIO_TOP_USERS_SQL),
    (jobs.merchant_monthly_trends, sql.MERCHANT_MONTHLY_TRENDS_SQL),
    (jobs.portfolio_monthly_trends, sql.PORTFOLIO_MONTHLY_TRENDS_SQL),
    (jobs.portfolio_daily_trends, sql.PORTFOLIO_DAILY_TRENDS_SQL),
    (jobs.merchant_risk_assessment, sql.MERCHANT_RISK_ASSESSMENT_SQL),
    (jobs.portfolio_risk_summary, sql.PORTFOLIO_RISK_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_single_merchant_equals_filtered_portfolio(spark, sf001):
    everyone = jobs.merchant_daily_trends(spark, sf001)
    some = everyone.select("merchant_id").distinct().orderBy("merchant_id").limit(2)
    ids = [r[0] for r in some.collect()]
    one = jobs.merchant_daily_trends(spark, sf001, merchants=ids)
    want = everyone.where(everyone.merchant_id.isin(ids))
    assert one.exceptAll(want).count() == 0 and want.exceptAll(one).count() == 0


def test_review_levels_follow_tests(spark, sf001):
    df = jobs.merchant_risk_assessment(spark, sf001).collect()
    assert df
    for r in df:
        highs = sum(
            [
                r.high_volatility_days > 10,
                (r.top5_user_share or 0) > 80,
                (r.imbalance_max or 0) > 0.7,
            ]
        )
        if highs >= 2:
            assert r.overall_risk == "HIGH"
        else:
            assert r.overall_risk in ("MEDIUM", "LOW")


def test_collated_job_scope_matches_exact_ids(spark, sf001):
    everyone = jobs.merchant_monthly_trends(spark, sf001)
    some = [r[0] for r in everyone.select("merchant_id").distinct().orderBy("merchant_id").limit(2).collect()]
    loose = jobs.merchant_monthly_trends(spark, sf001, merchants=[m.lower() for m in some], collation="UNICODE_CI_AI")
    want = everyone.where(everyone.merchant_id.isin(some))
    assert loose.count() == want.count() > 0
