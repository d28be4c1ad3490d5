"""Physical-plan checks: no Cartesian products, no Python evaluation, rates
broadcast, and filters on dates reaching the Parquet scan."""

import pytest

from payscope.plans import jobs

REPORTS = [
    "build_transactions", "daily_overview", "overview_board", "top_merchants_by_volume",
    "new_top_merchants", "trailing_velocity", "transaction_cadence", "median_amount",
    "merchant_daily_trends", "merchant_profile", "merchant_top_users", "merchant_risk_assessment",
    "portfolio_risk_summary", "user_profile", "user_flagged_transactions", "user_risk_assessment",
    "user_merchant_concentration", "monthly_top_merchants", "merchant_rank_changes",
    "monthly_channel_trends", "monthly_channel_health", "channel_distribution", "channel_risk_summary",
    "audit_sample_summary", "merchant_watchlist", "merchant_watchlist_flat", "user_watchlist",
    "check_raw_constraints", "feed_load_summary", "load_payin_feed_files",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_rates_are_broadcast_and_dates_pushed(spark, sf001):
    formatted = _formatted(jobs.merchant_daily_trends(spark, sf001))
    assert "BroadcastHashJoin LeftOuter" in formatted and "BroadcastExchange" in formatted
    assert "GreaterThanOrEqual(busi_date,2025-06-03T00:00)" in formatted
    assert "ReadSchema: struct<currency_code:string,to_usd_rate:decimal(18,8),rate_date:date>" in formatted
