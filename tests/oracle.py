"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "payin_orders",
    "payout_orders",
    "fx_rates",
    "report_periods",
    "merchant_attributes",
    "payin_export",
    "feed_lines",
    "user_attributes",
    "blacklist",
)


def duckdb_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}") if f != 0 else 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, con, sql: str, min_rows: int = 1):
    got = [tuple(r) for r in df.collect()]
    res = con.sql(sql)
    want = res.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in res.columns], (
        df.columns,
        res.columns,
    )
    assert len(got) >= min_rows, "empty result"
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
