import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from payscope.plans import flat_export_sql as sql
from payscope.plans import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.normalize_flat_export, sql.NORMALIZE_FLAT_EXPORT_SQL),
    (jobs.channel_distribution, sql.CHANNEL_DISTRIBUTION_SQL),
    (jobs.channel_anomalies, sql.CHANNEL_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def _brute_force_sample(duck, size=10):
    rows = duck.sql(
        f"""WITH {sql.EXPORT_CTE}
        SELECT merchant_id, count(*) FROM export_tx
        WHERE status = 'SUCCESS' AND transaction_date BETWEEN DATE '2025-11-23' AND DATE '2025-11-30'
        GROUP BY merchant_id HAVING count(*) >= 5"""
    ).fetchall()
    epoch = int(dt.datetime(2025, 11, 30, tzinfo=dt.timezone.utc).timestamp())
    keyed = sorted(((zlib.crc32(m.encode("utf-8")) + epoch) % 1_000_000, m, n) for m, n in rows)
    return keyed[:size]


def test_hash_sample_equals_brute_force(spark, sf001, duck):
    got = [(r.sort_key, r.merchant_id, r.success_count) for r in jobs.daily_hash_sample(spark, sf001).orderBy("sample_rank").collect()]
    assert got == _brute_force_sample(duck)


def test_audit_top_users_cover_the_sample(spark, sf001, duck):
    sample = {m for _, m, _ in _brute_force_sample(duck)}
    top = jobs.audit_sample_top_users(spark, sf001)
    assert {r.merchant_id for r in top.select("merchant_id").distinct().collect()} == sample
    sums = top.groupBy("merchant_id").agg(F.sum("share").alias("s")).collect()
    assert all(r.s is None or abs(r.s - 100) < 1e-6 for r in sums)
    assert top.where(F.col("user_rank") > 20).count() == 0


def test_audit_summary_scores(spark, sf001):
    rows = jobs.audit_sample_summary(spark, sf001).collect()
    assert len(rows) == 10
    for r in rows:
        want = (3 if (r.large_ratio or 0) > 30 else 0) + (2 if (r.off_hours_ratio or 0) > 30 else 0)
        assert r.risk_score == want


def test_channel_risk_counts_each_flagged_day_once(spark, sf001):
    rows = jobs.channel_anomalies(spark, sf001)
    column = next(c for c in rows.columns if c.startswith("alert") or c.startswith("anomaly"))
    flagged = {r.merchant_id: r["count"] for r in rows.where(F.col(column) != "NORMAL").groupBy("merchant_id").count().collect()}
    for r in jobs.channel_risk_summary(spark, sf001).collect():
        assert r.anomaly_count == flagged.get(r.merchant_id, 0)


def test_channel_risk_and_flat_watchlist_match_reference_sql(spark, sf001, duck):
    assert_same(jobs.channel_risk_summary(spark, sf001), duck, sql.CHANNEL_RISK_SUMMARY_SQL)
    assert_same(jobs.merchant_watchlist_flat(spark, sf001), duck, sql.MERCHANT_WATCHLIST_FLAT_SQL)


def test_sampling_reports_match_reference_sql(spark, sf001, duck):
    assert_same(jobs.daily_hash_sample(spark, sf001), duck, sql.DAILY_HASH_SAMPLE_SQL)
    assert_same(jobs.audit_sample_top_users(spark, sf001), duck, sql.AUDIT_SAMPLE_TOP_USERS_SQL)
    assert_same(jobs.audit_sample_summary(spark, sf001), duck, sql.AUDIT_SAMPLE_SUMMARY_SQL)
