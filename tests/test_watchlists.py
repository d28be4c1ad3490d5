import datetime as dt

from payscope.plans import jobs
from payscope.sources.publish import publish_datasets, read_published


def _steps(v, steps):
    for t, p in steps:
        if v is not None and v > t:
            return p
    return 0


def test_merchant_score_is_the_sum_of_its_rules(spark, sf001):
    rows = jobs.merchant_watchlist(spark, sf001).collect()
    assert rows
    for r in rows:
        n30 = r.count_30d
        young = r.age_months < 3
        v30 = r.volume_30d or 0
        want = (
            _steps(r.top10_user_share, ((80, 4), (60, 2), (40, 1)))
            + _steps(abs(r.growth_pct) if r.growth_pct is not None else None, ((50, 4), (30, 3), (15, 2)))
            + _steps(r.imbalance_pct, ((80, 3), (60, 2), (40, 1)))
            + _steps(r.large_count, ((10, 3), (5, 2), (2, 1)))
            + (2 if r.off_hours_count > n30 * 0.3 else 1 if r.off_hours_count > n30 * 0.15 else 0)
            + ((3 if v30 > 100000 else 2 if v30 > 50000 else 1) if young else 0)
            + {"high": 2, "medium": 1}.get(r.risk_level, 0)
        )
        assert r.risk_score == want > 0


def test_watchlists_keep_positive_scores_in_order(spark, sf001):
    for job in (jobs.merchant_watchlist, jobs.merchant_watchlist_flat, jobs.user_watchlist):
        rows = job(spark, sf001).collect()
        assert rows
        scores = [r.risk_score for r in rows]
        assert all(s > 0 for s in scores) and scores == sorted(scores, reverse=True)


def test_user_levels_follow_thresholds(spark, sf001):
    for r in jobs.user_watchlist(spark, sf001).collect():
        s = r.risk_score
        want = "CRITICAL_RISK" if s >= 20 else "HIGH_RISK" if s >= 12 else "MEDIUM_RISK" if s >= 6 else "LOW_MEDIUM_RISK" if s >= 3 else "LOW_RISK"
        assert r.watch_level == want
        assert r.user_id is not None


def test_publish_round_trip(spark, sf001, tmp_path):
    target = str(tmp_path / "dash")
    out = jobs.publish_dashboard_datasets(spark, sf001, target=target, datasets=("daily_overview", "user_watchlist"))
    counts = {r.dataset: r.rows for r in out.collect()}
    assert counts["daily_overview"] == 1
    back = read_published(spark, target, "user_watchlist")
    assert back.count() == counts["user_watchlist"] == jobs.user_watchlist(spark, sf001).count()
    assert "refreshed_at" in back.columns
    assert spark.table("daily_overview").count() == 1


def test_the_last_published_version_wins(spark, tmp_path):
    target, at = str(tmp_path / "dash"), dt.datetime(2025, 11, 30)
    for n in range(1, 7):  # all at the same time
        publish_datasets(spark, {"numbers": lambda: spark.range(n)}, target, at)
        assert read_published(spark, target, "numbers").count() == n


def test_merchant_watchlist_matches_reference_sql(spark, sf001, duck):
    from payscope.plans.watchlists_sql import MERCHANT_WATCHLIST_SQL
    from tests.oracle import assert_same

    assert_same(jobs.merchant_watchlist(spark, sf001), duck, MERCHANT_WATCHLIST_SQL)


def test_user_watchlist_matches_reference_sql(spark, sf001, duck):
    from payscope.plans.watchlists_sql import USER_WATCHLIST_SQL
    from tests.oracle import assert_same

    assert_same(jobs.user_watchlist(spark, sf001), duck, USER_WATCHLIST_SQL)


def test_published_datasets_have_one_refresh_time(spark, sf001, tmp_path):
    refreshed = dt.datetime(2026, 5, 5)
    jobs.publish_dashboard_datasets(spark, sf001, str(tmp_path / "out"), refreshed, datasets=("user_watchlist",))
    rows = read_published(spark, str(tmp_path / "out"), "user_watchlist")
    assert rows.select("generated_at", "refreshed_at").distinct().collect() == [(refreshed, refreshed)]
