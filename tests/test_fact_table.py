"""Hand-computed checks of the fact table on a tiny, made-up set of feeds
with odd rows: mixed-case statuses and currencies, a missing rate, a rate
written twice in two cases, NULL users and amounts, and a repeated row."""

import datetime as dt
from decimal import Decimal

import pytest

from payscope.plans import jobs
from payscope.sources.tables import SCHEMAS

D = dt.datetime(2025, 11, 30)


def _payin(trade, status, cur, amount, user="u1", code=None, merchant="000037", channel="PIX"):
    return (D, trade, merchant, "Acme", user, channel, D.replace(hour=10), status, code, cur, amount,
            None, None, None, None, None, None, None)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("feeds")
    payins = [
        _payin("T1", "success", "usd", Decimal("10")),
        _payin("T2", "Succeeded", "BRL", Decimal("100")),
        _payin("T3", None, "BRL", Decimal("50"), code="approval"),
        _payin("T4", "FAILED", "BRL", Decimal("70")),
        _payin("T5", "SUCCESS", "XAF", Decimal("5"), user=None),
        _payin("T6", "SUCCESS", None, None, user=None),
        _payin("T7", "SUCCESS", "MXN", Decimal("20")),
        _payin("T7", "SUCCESS", "MXN", Decimal("20")),
    ]
    payouts = [
        (D, "P1", "000037", "Acme", "u1", "SPEI", D.replace(hour=3), "paid", "MXN", Decimal("40"),
         None, None, None, None, None, None, None, None),
        (D, "P2", "000037", "Acme", "u2", "SPEI", D.replace(hour=4), "APPROVAL", "USD", Decimal("9"),
         None, None, None, None, None, None, None, None),
    ]
    day = dt.date(2025, 11, 30)
    rates = [("BRL", Decimal("0.2"), day), ("brl", Decimal("0.25"), day), ("MXN", Decimal("0.05"), day)]
    for name, rows in (("payin_orders", payins), ("payout_orders", payouts), ("fx_rates", rates)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_statuses_rates_and_repeats(spark, folder):
    rows = [r.asDict() for r in jobs.build_transactions(spark, folder).collect()]
    got = sorted((r["transaction_id"], r["status"], r["amount_usd"]) for r in rows)
    want = sorted(
        [
            ("T1", "SUCCESS", Decimal("10")),
            # BRL is written twice with two rates: one row per rate.
            ("T2", "SUCCEEDED", Decimal("20")),
            ("T2", "SUCCEEDED", Decimal("25")),
            ("T3", "APPROVAL", Decimal("10")),
            ("T3", "APPROVAL", Decimal("12.5")),
            ("T4", "FAILED", Decimal("0")),
            ("T4", "FAILED", Decimal("0")),
            ("T5", "SUCCESS", None),
            ("T6", "SUCCESS", None),
            ("T7", "SUCCESS", Decimal("1")),
            ("T7", "SUCCESS", Decimal("1")),
            ("P1", "PAID", Decimal("2")),
            # A payout amount counts only when SUCCESS or PAID.
            ("P2", "APPROVAL", Decimal("0")),
        ]
    )
    assert got == want


def test_channel_breakdown_by_hand(spark, folder):
    got = {r.channel: r for r in jobs.daily_channel_breakdown(spark, folder).collect()}
    pix, spei = got["PIX"], got["SPEI"]
    assert pix.transaction_count == 11 and spei.transaction_count == 2
    assert pix.volume_usd == pytest.approx(10 + 20 + 25 + 10 + 12.5 + 1 + 1)
    assert spei.volume_usd == pytest.approx(2.0)
    assert pix.user_count == 1 and spei.user_count == 2
    assert pix.volume_share + spei.volume_share == pytest.approx(100.0)


def test_users_keep_a_null_row(spark, folder):
    users = {r.user_id for r in jobs.derive_users(spark, folder).collect()}
    assert users == {"u1", "u2", None}
