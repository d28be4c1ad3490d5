import csv
import datetime as dt
import decimal
import io
import math

import pytest

from payscope.plans import jobs
from payscope.sources import feeds, feeds_sql
from payscope.operators.transactions import read_stored_transactions
from payscope.sources.tables import PaymentTables, read_table
from tests.oracle import assert_same, normalized

CASES = [
    (jobs.payin_detail, feeds_sql.PAYIN_DETAIL_SQL),
    (jobs.payout_detail, feeds_sql.PAYOUT_DETAIL_SQL),
    (jobs.check_raw_constraints, feeds_sql.CHECK_RAW_CONSTRAINTS_SQL),
    (jobs.load_raw_feeds, feeds_sql.LOAD_RAW_FEEDS_SQL),
    (jobs.feed_load_summary, feeds_sql.FEED_LOAD_SUMMARY_SQL),
    (jobs.rejected_feed_files, feeds_sql.REJECTED_FEED_FILES_SQL),
    (jobs.load_payin_feed_files, feeds_sql.LOAD_PAYIN_FEED_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


FIELDS = feeds.FEED_FIELDS


def _python_parse(lines):
    """Brute-force reading of feed files with the standard csv module."""
    files = {}
    for name, no, line in lines:
        files.setdefault(name, []).append((no, line))
    accepted, summary, rejected = [], {}, {}
    for name, rows in files.items():
        rows.sort()
        parsed, bad, bad_summary = [], False, 0
        for i, (no, line) in enumerate(rows):
            if no == 1:
                line = line.lstrip("\ufeff")
            values = next(csv.reader(io.StringIO(line)))
            values = [v if v != "" else None for v in values]
            ok_width = len(values) == len(FIELDS)
            rec = dict(zip(FIELDS, values + [None] * (len(FIELDS) - len(values))))

            def as_time(v):
                try:
                    return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if v is not None else None
                except ValueError:
                    return "bad"

            times = {f: as_time(rec[f]) for f in ("busi_date", "create_time")}
            try:
                amount = decimal.Decimal(rec["pay_amount"]) if rec["pay_amount"] is not None else None
            except decimal.InvalidOperation:
                amount = "bad"
            if not ok_width or "bad" in times.values() or amount == "bad" or any(
                rec[f] is None for f in ("busi_date", "trade_no", "merchant_no", "create_time")
            ):
                bad = True
                rejected.setdefault(name, no)
            if not ok_width or times["busi_date"] in (None, "bad") or times["create_time"] in (None, "bad"):
                bad_summary += 1
            if i == 0:
                first_width = len(values)
            parsed.append((rec["trade_no"], name, no))
        summary[name] = (len(rows), first_width, bad_summary)
        if not bad:
            accepted.extend(parsed)
    return sorted(accepted), summary, rejected


def test_feed_parsing_equals_brute_force(spark, sf001):
    lines = [tuple(r) for r in read_table(spark, sf001, "feed_lines").collect()]
    want_rows, want_summary, want_rejected = _python_parse(lines)
    got = sorted(tuple(r) for r in jobs.load_payin_feed_files(spark, sf001).select("trade_no", "file_name", "line_no").collect())
    assert got == want_rows and got
    summary = {r.file_name: (r.rows, r.columns, r.bad_lines) for r in jobs.feed_load_summary(spark, sf001).collect()}
    assert summary == want_summary
    rejected = {r.file_name: r.first_bad_line for r in jobs.rejected_feed_files(spark, sf001).collect()}
    assert rejected == want_rejected


def test_feed_parser_handles_quotes_and_bad_widths(spark):
    # Made-up feed lines for the test: a quoted name with a comma and a
    # doubled quote, a file with a short line and a file with a bad date.
    good = '\ufeff2025-11-01 00:00:00,T1,000037,"Acme, ""Pay""",u1,PIX,2025-11-01 10:00:00,SUCCESS,,BRL,10.5'
    rows = [
        ("a.csv", 1, good),
        ("a.csv", 2, "2025-11-01 00:00:00,T2,000037,,u2,PIX,2025-11-01 11:00:00,,E1,usd,"),
        ("b.csv", 1, "2025-11-01 00:00:00,T3,000001,X,u3,PIX,2025-11-01 10:00:00,SUCCESS"),
        ("c.csv", 1, "01/11/2025,T4,000001,X,u3,PIX,2025-11-01 10:00:00,SUCCESS,,BRL,1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    accepted, rejected = feeds.load_payin_feed_files(lines)
    got = {r.trade_no: r for r in accepted.collect()}
    assert set(got) == {"T1", "T2"}
    assert got["T1"].merchant_name == 'Acme, "Pay"' and got["T1"].merchant_no == "000037"
    assert got["T1"].pay_amount == decimal.Decimal("10.5") and got["T2"].pay_amount is None
    assert {r.file_name: r.first_bad_line for r in rejected.collect()} == {"b.csv": 1, "c.csv": 1}


def test_load_raw_feeds_modes(spark, sf001, tmp_path):
    target = str(tmp_path / "raw")
    n = read_table(spark, sf001, "payin_orders").count()
    jobs.load_raw_feeds(spark, sf001, target=target, mode="replace")
    assert spark.read.parquet(f"{target}/ods_payin_orders").count() == n
    jobs.load_raw_feeds(spark, sf001, target=target, mode="append")
    assert spark.read.parquet(f"{target}/ods_payin_orders").count() == 2 * n
    jobs.load_raw_feeds(spark, sf001, target=target, mode="replace")
    assert spark.read.parquet(f"{target}/ods_payin_orders").count() == n
    with pytest.raises(Exception):
        jobs.load_raw_feeds(spark, sf001, target=target, mode="fail")
    with pytest.raises(FileNotFoundError):
        jobs.load_raw_feeds(spark, str(tmp_path / "nothing"), target=target)


def test_loading_feed_files_again_adds_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "feeds")
    first = jobs.load_payin_feed_files(spark, sf001, target)
    n = first.count()
    again = jobs.load_payin_feed_files(spark, sf001, target)
    assert again.count() == n > 0 and dict(again.dtypes)["busi_date"] == "timestamp_ntz"
    rejected = spark.read.parquet(f"{target}/rejected_feed_files")
    assert rejected.count() == jobs.rejected_feed_files(spark, sf001).count() > 0


def test_new_feed_columns_are_loaded(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    source, target = str(tmp_path / "in"), str(tmp_path / "raw")
    rows = read_table(spark, sf001, "payin_orders").limit(5).withColumn("app_name", F.lit("shop"))
    rows.write.parquet(f"{source}/payin_orders.parquet")
    jobs.load_raw_feeds(spark, source, target=target)
    assert {r.app_name for r in spark.read.parquet(f"{target}/ods_payin_orders").collect()} == {"shop"}
    assert {r.app_name for r in jobs.payin_detail(spark, source).collect()} == {"shop"}


def test_stream_resumes_without_loss_or_duplicates(spark, sf001, tmp_path):
    from payscope.streaming.transactions import run_transaction_stream

    payins = read_table(spark, sf001, "payin_orders")
    payouts = read_table(spark, sf001, "payout_orders")
    rates = read_table(spark, sf001, "fx_rates")
    src_in, src_out = str(tmp_path / "in"), str(tmp_path / "out")
    late, early = payins.where("busi_date >= '2025-06-01'"), payins.where("busi_date < '2025-06-01'")
    late.write.parquet(src_in, mode="append")
    payouts.write.parquet(src_out, mode="append")
    target, ckpt = str(tmp_path / "tx"), str(tmp_path / "ckpt")
    run_transaction_stream(spark, src_in, src_out, rates, target, ckpt)
    # Older business dates arrive after a restart.
    early.write.parquet(src_in, mode="append")
    run_transaction_stream(spark, src_in, src_out, rates, target, ckpt)
    got = read_stored_transactions(spark, target)
    want = jobs.build_transactions(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reports_read_a_stored_fact_table_the_same_way(spark, sf001, tmp_path):
    import os

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), folder / name)
    raw = {
        name: getattr(jobs, name)(spark, str(folder))
        for name in (
            "daily_overview", "merchant_daily_trends", "trailing_velocity", "user_watchlist", "monthly_channel_health",
            "top_merchants_by_volume", "merchant_profile", "merchant_top_users", "overview_board",
        )
    }
    jobs.build_transactions(spark, str(folder), target=str(folder / "transactions.parquet"))
    jobs.derive_merchants(spark, str(folder), target=str(folder / "merchants.parquet"))
    jobs.derive_users(spark, str(folder), target=str(folder / "users.parquet"))
    stored = PaymentTables(spark, str(folder), stored=("transactions", "merchants", "users"))
    for name, want in raw.items():
        got = normalized([tuple(r) for r in getattr(jobs, name)(spark, stored).collect()])
        expected = normalized([tuple(r) for r in want.collect()])
        assert len(got) == len(expected) > 0, name
        for a, b in zip(got, expected):
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (name, a, b)
                else:
                    assert x == y, (name, a, b)


def test_feed_files_round_trip(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "feed_lines").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    folder = tmp_path / "feeds"
    folder.mkdir()
    for i, (name, rows) in enumerate(sorted(files.items())):
        text = ("\r\n" if i % 2 else "\n").join(line for _, line in sorted(rows)) + "\n"
        (folder / f"feed_{i:03d}.csv").write_bytes(text.encode("utf-8"))
    read = feeds.read_feed_files(spark, str(folder))
    assert read.count() == len(lines)
    # A byte-order mark may or may not survive the text reader; the parser drops it anyway.
    got = sorted((r.line_no, r.line.lstrip("\ufeff")) for r in read.collect())
    assert got == sorted((r.line_no, r.line.lstrip("\ufeff")) for r in lines)
    accepted, _ = feeds.load_payin_feed_files(read)
    assert accepted.count() == jobs.load_payin_feed_files(spark, sf001).count()


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {f"feed_{n}.csv": [f"line {i} of {n} {'x' * (i % 50)}" for i in range(n)] for n in (1, 900, 2500)}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = feeds.read_feed_files(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 3
        got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def _write_workbook(path, rows, shared=True):
    """A minimal made-up .xlsx with one sheet; strings shared or inline."""
    import zipfile as zf
    from xml.sax.saxutils import escape

    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(ord('A') + c)}{r}"
            if value is None:
                continue
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif shared:
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zf.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')


def test_workbook_feeds(spark, tmp_path):
    from payscope.sources.workbooks import read_feed_workbooks

    header = list(FIELDS)
    # Made-up rows: text times, an Excel serial date (2025-11-01 00:00 is 45962),
    # a name with a comma and an id with leading zeros.
    good = [
        ["2025-11-01 00:00:00", "T1", "000037", "Acme, Ltd", "u1", "PIX", "2025-11-01 10:00:00", "SUCCESS", None, "BRL", "10.5"],
        [45962, "T2", "000037", "Acme", None, "PIX", 45962.5, None, "E1", "usd", 3],
    ]
    bad = [["2025-11-01 00:00:00", "T3", "000001", "X", "u3", "PIX", "2025-11-01 10:00:00", "SUCCESS"]]
    folder = tmp_path / "books"
    folder.mkdir()
    _write_workbook(folder / "a.xlsx", [header] + good)
    _write_workbook(folder / "b.xlsx", [header] + bad, shared=False)
    lines = read_feed_workbooks(spark, str(folder))
    accepted, rejected = feeds.load_payin_feed_files(lines)
    got = {r.trade_no: r for r in accepted.collect()}
    assert set(got) == {"T1", "T2"}
    assert got["T1"].merchant_name == "Acme, Ltd" and got["T1"].merchant_no == "000037"
    assert got["T2"].busi_date == dt.datetime(2025, 11, 1) and got["T2"].create_time == dt.datetime(2025, 11, 1, 12)
    assert got["T2"].pay_amount == decimal.Decimal("3")
    assert [r.file_name.rsplit("/", 1)[-1] for r in rejected.collect()] == ["b.xlsx"]


def test_dimension_merges_equal_full_derivation(spark, sf001):
    from payscope.operators import dimensions

    payins = read_table(spark, sf001, "payin_orders")
    payouts = read_table(spark, sf001, "payout_orders")
    attrs = read_table(spark, sf001, "merchant_attributes")
    cut = "busi_date < '2025-09-01'"
    old_in, new_in = payins.where(cut), payins.where(f"NOT ({cut})")
    old_out, new_out = payouts.where(cut), payouts.where(f"NOT ({cut})")
    stored = dimensions.derive_merchants(old_in, old_out, attrs)
    merged = dimensions.merge_merchant_dimension(stored, new_in, new_out, attrs)
    full = dimensions.derive_merchants(payins, payouts, attrs)
    assert merged.count() == full.count()
    assert merged.exceptAll(full).count() == 0
    users = dimensions.merge_user_dimension(dimensions.derive_users(old_in, old_out), new_in, new_out)
    all_users = dimensions.derive_users(payins, payouts)
    assert users.count() == all_users.count() and users.exceptAll(all_users).count() == 0
