import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from payscope.functions.flags import amount_pattern
from payscope.operators.metrics import counts_against_own
from payscope.operators.ranking import value_ranks
from payscope.operators.sequences import exact_median, gap_to_previous, trailing_count


def test_value_ranks_equal_window_ranks_with_ties_and_nulls(spark):
    random.seed(7)
    rows = [
        (i, random.choice([None, 1.0, 2.0, 2.0] + [random.random() * 100 - 20 for _ in range(4)]), random.choice([None, 1, 5, 5, 9]))
        for i in range(5000)
    ]
    df = spark.createDataFrame(rows, "id long, v double, n long")
    for metric in ("v", "n"):
        want = df.select(metric, F.rank().over(Window.orderBy(F.col(metric).desc())).cast("long").alias("r")).distinct()
        assert sorted(map(str, value_ranks(df, None, metric, "r").collect())) == sorted(map(str, want.collect()))


def test_trailing_count_examples(spark):
    t = dt.datetime
    rows = [(i, "u", t(2025, 1, 1, *hms)) for i, hms in enumerate([(1, 0, 0), (2, 0, 0), (2, 0, 0), (2, 0, 1), (3, 0, 1), (3, 0, 2)])]
    df = spark.createDataFrame(rows, "id long, user_id string, transaction_time timestamp_ntz")
    got = {r.id: r.tx_last_hour for r in trailing_count(df, ["user_id"]).collect()}
    assert got == {0: 1, 1: 3, 2: 3, 3: 3, 4: 2, 5: 2}


def test_gap_to_previous_crosses_hour_buckets(spark):
    t = dt.datetime
    times = [t(2025, 1, 1, 0, 0, 50), t(2025, 1, 1, 0, 1, 10), t(2025, 1, 1, 3, 30), t(2025, 1, 1, 3, 30)]
    rows = [(str(i), None, tm) for i, tm in enumerate(times)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, transaction_time timestamp_ntz")
    got = {r.transaction_id: r.minutes_since_prev for r in gap_to_previous(df, ["user_id"], ["transaction_time", "transaction_id"]).collect()}
    assert got == {"0": None, "1": 0, "2": 208, "3": 0}


def test_gap_to_previous_equals_one_window_without_a_join(spark):
    rng, start = random.Random(3), dt.datetime(1969, 12, 31, 23, 30)
    times = [None, *(start + dt.timedelta(seconds=rng.randrange(7200)) for _ in range(80))]
    rows = [(f"t{rng.randrange(250)}", rng.choice(["a", "a", "a", "b", None]), rng.choice(times)) for _ in range(400)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, transaction_time timestamp_ntz")
    order = ["transaction_time", "transaction_id"]
    got = gap_to_previous(df, ["user_id"], order)
    before = F.lag("transaction_time").over(Window.partitionBy("user_id").orderBy(*order))
    want = df.withColumn("minutes_since_prev", F.timestamp_diff("MINUTE", before, F.col("transaction_time")))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_exact_median_examples(spark):
    rows = [("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 40.0), ("b", None), ("b", 10.0), ("b", 20.0), ("c", None), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
    assert got == {"a": 25.0, "b": 10.0, "c": None}


def test_amount_pattern_bands(spark):
    cases = {
        4990.0: "SENSITIVE_4999",
        10010.0: "SENSITIVE_9999",
        10100.0: "ROUND_NUMBER_10K",
        4900.0: "ROUND_NUMBER_5K",
        0.0: "ROUND_THOUSAND",
        2000.4: "ROUND_THOUSAND",
        1299.5: "ROUND_HUNDRED",
        1234.0: "NORMAL_AMOUNT",
        None: "NORMAL_AMOUNT",
    }
    import decimal

    df = spark.createDataFrame(
        [(decimal.Decimal(str(k)) if k is not None else None,) for k in cases], "a decimal(37,16)"
    )
    got = {(float(r.a) if r.a is not None else None): r.p for r in df.select("a", amount_pattern("a").alias("p")).collect()}
    assert got == cases


def test_exact_median_equals_brute_force(spark):
    random.seed(3)
    rows = []
    for k in range(30):
        size = random.choice([1, 2, 3, 7, 50, 400, 3000])
        for _ in range(size):
            rows.append((f"k{k}", random.choice([None, 5.0, 5.0] + [round(random.random() * 100, 2)] * 3)))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for k, values in groups.items():
        ordered = sorted(values, key=lambda x: (x is not None, x or 0))
        n = len(ordered)
        if n % 2:
            want = ordered[(n + 1) // 2 - 1]
        else:
            pair = [x for x in ordered[n // 2 - 1 : n // 2 + 1] if x is not None]
            want = sum(pair) / len(pair) if pair else None
        assert (want is None and got[k] is None) or abs(want - got[k]) < 1e-9, (k, want, got[k])


def test_reports_do_not_depend_on_the_session_time_zone(spark, sf001):
    from payscope.plans import jobs

    names = ("daily_overview", "trailing_velocity", "transaction_cadence", "load_payin_feed_files", "merchant_watchlist_flat")
    utc = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf001).drop("generated_at").collect()), key=str) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf001).drop("generated_at").collect()), key=str) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n in names:
        assert other[n] == utc[n], n


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from payscope.plans import jobs

    names = ("top_merchants_by_volume", "median_amount", "transaction_cadence", "user_merchant_concentration", "monthly_top_merchants")

    def run():
        return {n: sorted(map(tuple, getattr(jobs, n)(spark, sf001).collect()), key=str) for n in names}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = run()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n in names:
        assert len(few[n]) == len(many[n]) > 0, n
        for a, b in zip(few[n], many[n]):
            for x, y in zip(a, b):
                assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x))), (n, a, b)


def test_trailing_count_equals_brute_force(spark):
    random.seed(5)
    base = dt.datetime(2025, 1, 1)
    users = ["hot"] * 10 + [None] * 3 + [f"u{k}" for k in range(30)]
    rows = [(i, random.choice(users), base + dt.timedelta(seconds=random.randint(0, 86400))) for i in range(3000)]
    rows += [(3000 + i, "hot", base) for i in range(5)]  # repeated instants
    df = spark.createDataFrame(rows, "id long, user_id string, transaction_time timestamp_ntz")
    got = {r.id: r.tx_last_hour for r in trailing_count(df, ["user_id"]).collect()}
    hour = dt.timedelta(hours=1)
    assert got == {i: sum(v == u and t - hour <= s <= t for _, v, s in rows) for i, u, t in rows}


def test_one_hot_entity_with_broadcasts_off(spark):
    rows = [("hot", float(i % 7000)) for i in range(20000)] + [("b", 1.0), ("b", -3.0)] + [(f"m{i}", 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        medians = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
        counts = df.groupBy("k").count()
        ranks = {r["count"]: r.r for r in value_ranks(counts, None, "count", "r").collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ordered = sorted(v for k, v in rows if k == "hot")
    assert medians["hot"] == (ordered[9999] + ordered[10000]) / 2 and medians["b"] == -1.0 and medians["m7"] == 1.0
    assert ranks == {20000: 1, 2: 2, 1: 3}


def test_counts_of_a_merchant_with_most_rows(spark):
    rows = [("hot", float(i % 100)) for i in range(5000)] + [("rare", 1.0), ("rare", 9.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "m string, amount_usd double")
    own = df.groupBy("m").agg(F.avg("amount_usd").alias("mean"))
    got = counts_against_own(df, own, "m", {"n": F.col("amount_usd") > F.col("mean")})
    assert {r.m: r.n for r in got.collect()} == {"hot": 2500, "rare": 1, None: 0}
