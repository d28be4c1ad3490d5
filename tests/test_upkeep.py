"""Tables that are kept current give the same result however rows arrive. The
small rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from payscope.operators.transactions import build_transactions
from payscope.operators.upkeep import newest_rows, upsert
from payscope.plans import jobs, rollups, upkeep_sql
from payscope.sources import parted
from payscope.sources.parted import PartedTable
from payscope.sources.tables import PaymentTables
from payscope.streaming.daily_kpis import daily_kpis, run_daily_kpi_stream
from tests.oracle import assert_same, normalized


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.refresh_payment_rollup, upkeep_sql.PAYMENT_ROLLUP_SQL),
        (jobs.stream_daily_kpis, upkeep_sql.DAILY_KPIS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_orders_are_current_and_whole(spark, sf001, duck):
    got = jobs.upsert_payin_orders(spark, sf001)
    assert_same(got, duck, upkeep_sql.CURRENT_PAYIN_ORDERS_SQL)
    assert got.exceptAll(PaymentTables(spark, sf001).payins).count() == 0


ORDERS = "order string, changed timestamp_ntz, status string, amount long"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_any_split_and_order_gives_the_same_table(spark, tmp_path):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    times = [None, *(start + dt.timedelta(hours=h) for h in range(4))]
    rows = [(f"o{rng.randrange(60)}", rng.choice(times), rng.choice(["a", "b", None]), rng.randrange(3)) for _ in range(300)]
    want = sorted(map(str, newest_rows(_orders(spark, rows), "order", "changed").collect()))
    for run in range(2):
        rng.shuffle(rows)
        table = PartedTable(spark, str(tmp_path / f"t{run}"), _orders(spark, []).schema)
        cuts = [0, *sorted(rng.sample(range(300), 2)), 300]
        for a, b in [*zip(cuts, cuts[1:]), (cuts[0], cuts[1])]:
            upsert(table, _orders(spark, rows[a:b]), "order", "changed")
        assert sorted(map(str, table.read().collect())) == want


def test_first_batch_is_read_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(800, numPartitions=8).selectExpr(
        "if(id < 5, null, concat('o', id div 2)) order", "timestamp_ntz'2025-01-01' changed", "'a' status", "id amount"
    )
    table = PartedTable(spark, str(tmp_path / "t"), _orders(spark, []).schema)
    upsert(table, rows.limit(0), "order", "changed")
    assert table.version()["number"] == 0
    upsert(table, rows.mapInArrow(counted, ORDERS), "order", "changed")
    # one partition more tells whether there are rows
    assert read.value <= 900
    assert table.read().count() == 399 and table.read().where("order is null").first().amount == 4


def test_small_batch_rewrites_only_its_buckets_and_a_crash_loses_nothing(spark, tmp_path, monkeypatch):
    table = PartedTable(spark, str(tmp_path / "t"), _orders(spark, []).schema)
    day = dt.datetime(2025, 1, 1)
    upsert(table, _orders(spark, [(f"o{i}", day, "a", i) for i in range(200)]), "order", "changed")
    before, rows = table.version()["parts"], sorted(table.read().collect())
    late = _orders(spark, [("o7", day + dt.timedelta(1), "b", 7)])
    with monkeypatch.context() as m:
        m.setattr(parted, "write_text_atomically", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            upsert(table, late, "order", "changed")
    assert sorted(table.read().collect()) == rows
    upsert(table, late, "order", "changed")
    after = table.version()["parts"]
    assert sum(after[p] != before[p] for p in before) == 1
    assert table.read().where("status = 'b'").count() == 1 and table.read().count() == 200


def test_rollup_of_batches_equals_one_built_anew(spark, sf001, tmp_path):
    t = PaymentTables(spark, sf001)
    tx = build_transactions(t.payins, t.payouts, t.rates).where("transaction_date > date'2025-11-15'").cache()
    table = PartedTable(spark, str(tmp_path / "rollup"), rollups.ROLLUP_SCHEMA)
    rollup, part = rollups.payment_rollup(), F.pmod(F.xxhash64("transaction_id"), F.lit(3))
    for n in (0, 1, 1, 2, 0):  # batches that come again are known
        rollup.merge(table, tx.where(part == n), "feeds", n)
    touched = table.version()["parts"]
    late = tx.where("transaction_date = date'2025-11-20'").limit(5).cache()
    rollup.merge(table, late, "late", 0)
    now = table.version()["parts"]
    assert [p for p in now if now[p] != touched[p]] == ["2025-11-20"]
    want = rollup.of(tx.unionAll(late)).select(*table.schema.names)
    assert normalized(table.read().collect()) == normalized(want.collect())


def test_kpi_stream_stops_and_resumes_with_late_rows(spark, sf001, tmp_path):
    t = PaymentTables(spark, sf001)
    feeds = {"payins": t.payins.where("busi_date > '2025-11-10'"), "payouts": t.payouts.where("busi_date > '2025-11-10'")}
    target, checkpoint = str(tmp_path / "kpis"), str(tmp_path / "checkpoint")
    for n in (2, 0, 1):  # rows of every day come in each delivery
        for name, rows in feeds.items():
            part = rows.where(F.pmod(F.xxhash64("create_time"), F.lit(3)) == n)
            part.coalesce(2).write.mode("append").parquet(os.path.join(tmp_path, name))
        table = run_daily_kpi_stream(spark, str(tmp_path / "payins"), str(tmp_path / "payouts"), t.rates, target, checkpoint, max_files=1)
        keys = daily_kpis(table).select("transaction_date", "transaction_type")
        assert keys.count() == keys.distinct().count() > 0
    whole = run_daily_kpi_stream(
        spark, str(tmp_path / "payins"), str(tmp_path / "payouts"), t.rates, str(tmp_path / "again"), str(tmp_path / "checkpoint2")
    )
    assert normalized(daily_kpis(table).collect()) == normalized(daily_kpis(whole).collect())
    assert daily_kpis(table).agg(F.sum("transaction_count")).first()[0] >= sum(f.count() for f in feeds.values())


def test_parts_can_be_replaced_by_another(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), _orders(spark, []).schema)
    rows = _orders(spark, [(p, None, "a", 1) for p in "abc"])
    table.replace(rows, F.col("order"))
    table.replace(table.read({"a", "b"}), F.lit("ab"), leave_out={"a", "b"})
    assert set(table.version()["parts"]) == {"ab", "c"}
    assert sorted(r.order for r in table.read().collect()) == ["a", "b", "c"]
