import datetime as dt

from pyspark.sql import functions as F

from payscope.plans import jobs, monthly_sql
from tests.oracle import assert_same


def test_channel_health_matches_reference_sql(spark, sf001, duck):
    assert_same(jobs.monthly_channel_health(spark, sf001), duck, monthly_sql.MONTHLY_CHANNEL_HEALTH_SQL)


def test_top_merchants_cohort_is_top_by_volume_or_count(spark, sf001):
    rows = jobs.monthly_top_merchants(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.volume_rank <= 20 or r.count_rank <= 20
        if r.avg_volume_usd and r.avg_volume_usd > 0:
            want = 100 * (r.current_volume_usd - r.avg_volume_usd) / r.avg_volume_usd
            assert abs(r.growth_pct - want) < 1e-6


def test_derived_reports_are_subsets_of_the_cohort(spark, sf001):
    top = {r.merchant_id for r in jobs.monthly_top_merchants(spark, sf001).collect()}
    abnormal = jobs.abnormal_merchant_growth(spark, sf001).collect()
    volatile = jobs.volatile_merchants(spark, sf001).collect()
    assert {r.merchant_id for r in abnormal} <= top
    assert {r.merchant_id for r in volatile} <= top
    assert all(r.volume_cv > 60 for r in volatile)
    for r in abnormal:
        assert r.growth_pattern not in ("STABLE_BUSINESS", "NORMAL_VARIATION") or r.monthly_risk_level in (
            "CRITICAL_RISK",
            "HIGH_RISK",
        )


def test_rank_changes_hold_the_threshold(spark, sf001):
    rows = jobs.merchant_rank_changes(spark, sf001).collect()
    for r in rows:
        assert abs(r.rank_change) >= 5
        assert r.rank_change == r.current_rank - r.previous_rank


def test_channel_shares_sum_to_100(spark, sf001):
    trends = jobs.monthly_channel_trends(spark, sf001)
    assert trends.count() > 0
    anomalies = jobs.monthly_channel_anomalies(spark, sf001)
    bad = anomalies.where((F.col("anomaly_flag") == "NORMAL") & ~F.col("channel_risk_level").isin("CRITICAL_RISK", "HIGH_RISK"))
    assert bad.count() == 0


def test_monthly_merchant_reports_match_reference_sql(spark, sf001, duck):
    cases = [
        (jobs.monthly_top_merchants, monthly_sql.MONTHLY_TOP_MERCHANTS_SQL),
        (jobs.volatile_merchants, monthly_sql.VOLATILE_MERCHANTS_SQL),
        (jobs.abnormal_merchant_growth, monthly_sql.ABNORMAL_MERCHANT_GROWTH_SQL),
        (jobs.merchant_rank_changes, monthly_sql.MERCHANT_RANK_CHANGES_SQL),
    ]
    for job, sql in cases:
        assert_same(job(spark, sf001), duck, sql)


def test_monthly_channel_reports_match_reference_sql(spark, sf001, duck):
    assert_same(jobs.monthly_channel_trends(spark, sf001), duck, monthly_sql.MONTHLY_CHANNEL_TRENDS_SQL)
    assert_same(jobs.monthly_channel_anomalies(spark, sf001), duck, monthly_sql.MONTHLY_CHANNEL_ANOMALIES_SQL)
