"""Failure reasons, checkouts, gaps, series and review cases, against SQL over
the same tables and against small rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from payscope.operators.time_joins import followed_within, latest_before
from payscope.plans import checkouts_sql, jobs, reconciliation_sql, screening_sql, series, series_sql
from payscope.plans.checkouts import merchant_checkout_funnel
from payscope.operators.transactions import DayRange
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_views

CASES = [
    (jobs.merchant_failure_reasons, checkouts_sql.MERCHANT_FAILURE_REASONS_SQL),
    (jobs.merchant_checkout_funnel, checkouts_sql.MERCHANT_CHECKOUT_FUNNEL_SQL),
    (jobs.reconcile_flat_export, reconciliation_sql.RECONCILE_FLAT_EXPORT_SQL),
    (jobs.unconverted_volume, reconciliation_sql.UNCONVERTED_VOLUME_SQL),
    (jobs.merchant_seasonality, series_sql.MERCHANT_SEASONALITY_SQL),
    (jobs.blacklist_hits, screening_sql.BLACKLIST_HITS_SQL),
    (jobs.linked_users, screening_sql.LINKED_USERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duckdb_views(data_dir(scale)), sql)


def test_anomaly_sample(spark, sf001, duck):
    sample = jobs.payment_anomaly_sample(spark, sf001)
    assert_same(sample.drop("merchant_id", "user_id", "amount_usd"), duck, screening_sql.PAYMENT_ANOMALY_SAMPLE_SQL)
    assert sample.where("merchant_id is null").count() == 0


def test_joins_in_time_match_all_pairs(spark):
    rng, start = random.Random(2), dt.datetime(1969, 12, 30)
    at = lambda: start + dt.timedelta(minutes=rng.randrange(8000), microseconds=rng.choice([0, 1]))
    keys = ["a"] * 6 + ["b", None]
    rows, events = [(i, rng.choice(keys), at()) for i in range(300)], [(rng.choice(keys), at()) for _ in range(80)]
    rows += [(300 + 2 * i + (m > 0), k, t - dt.timedelta(minutes=m)) for i, (k, t) in enumerate(events) for m in (0, 60)]
    left = spark.createDataFrame(rows, "i long, k string, t timestamp_ntz")
    got = followed_within(left, spark.createDataFrame(events, "k string, t timestamp_ntz"), ["k"], "t", 3600, "found")
    hour = dt.timedelta(hours=1)
    assert {r.i: r.found for r in got.collect()} == {i: any(k and k == e and t < u <= t + hour for e, u in events) for i, k, t in rows}

    history = {(k, t.date()): n for n, (k, t) in enumerate(events)}
    days = spark.createDataFrame([(k, d, n) for (k, d), n in history.items()], "k string, d date, n long")
    got = latest_before(left.select("i", "k", F.to_date("t").alias("d")), days, ["k"], "d")
    want = {i: max(((d, n) for (e, d), n in history.items() if e == k and d < t.date()), default=(None, None)) for i, k, t in rows}
    assert {r.i: (r.last_d, r.n) for r in got.collect()} == want


def test_a_checkout_includes_its_longest_pause(spark):
    at = lambda m, us=0: dt.datetime(2025, 11, 1, 10) + dt.timedelta(minutes=m, microseconds=us)
    orders = [("u", "1", at(0), "FAILED"), ("u", "2", at(30), "SUCCESS"), ("u", "3", at(60, 1), "FAILED"), ("v", "4", at(0), "FAILED"), ("v", "5", at(0), "PAID")]
    rows = [(dt.datetime(2025, 11, 1), "m", u, n, t, s, None) for u, n, t, s in orders]
    columns = "busi_date timestamp_ntz, merchant_no string, user_unique_identification string, trade_no string, create_time timestamp_ntz"
    payins = spark.createDataFrame(rows, columns + ", channel_order_status string, payrespinfo_code string")
    got = merchant_checkout_funnel(payins, DayRange.of("2025-11-01", "2025-11-01")).first()
    assert tuple(got)[:5] == ("m", 3, 1, 1, 1) and (got.users, got.lost_users) == (2, 0)


TX = "merchant_id string, transaction_date date, status string, amount_usd double"


def test_planted_weekday_pattern_and_outlier(spark):
    first = dt.date(2025, 9, 1)
    line = [(first + dt.timedelta(i), 100 + 2 * i + [0, 5, -5, 9, 0, 30, -39][i % 7]) for i in range(91)]
    rows = [("steady", d, "SUCCESS", float(v)) for d, v in line] + [("odd", d, "SUCCESS", float(v) + 5000 * (i == 40)) for i, (d, v) in enumerate(line)]
    got = series.merchant_seasonality(spark.createDataFrame(rows, TX), dt.date(2025, 11, 30))
    assert got.where("merchant_id = 'steady' and abs(rest_usd) > 1e-6").count() == 0
    assert [(r.merchant_id, r.day) for r in got.where("is_outlier").collect()] == [("odd", line[40][0])]


def test_forecasts_beat_the_last_month(spark):
    tx = jobs._tx(jobs._tables(spark, data_dir("sf0.1")), None, dt.date(2025, 11, 30)).select("merchant_id", "transaction_date", "status", "amount_usd").cache()
    volume = F.sum(F.when(F.col("status") == "SUCCESS", F.col("amount_usd"))).cast("double")
    real = tx.groupBy("merchant_id", F.trunc("transaction_date", "month").alias("month")).agg(F.coalesce(volume, F.lit(0.0)).alias("real"))
    last = real.select("merchant_id", F.add_months("month", 1).alias("month"), F.col("real").alias("last"))
    errors = [0.0, 0.0]
    for month in ("2025-07", "2025-08", "2025-09", "2025-10"):
        made = series.merchant_volume_forecast(tx, month).join(real, ["merchant_id", "month"]).join(last, ["merchant_id", "month"])
        own, naive = made.agg(F.sum(F.abs(F.col("forecast_usd") - F.col("real"))), F.sum(F.abs(F.col("last") - F.col("real")))).first()
        errors = [errors[0] + own, errors[1] + naive]
    assert errors[0] < errors[1]


def test_short_histories_are_forecast_by_their_mean(spark):
    rows = [("new", dt.date(2025, 11, 21), "SUCCESS", 50.0), ("failed", dt.date(2025, 11, 2), "FAILED", 0.0)]
    got = series.merchant_volume_forecast(spark.createDataFrame(rows, TX), "2025-11").collect()
    assert [(r.merchant_id, r.method, round(r.forecast_usd, 6), r.history_months) for r in got] == [("new", "MEAN", 155.0, 1)]
