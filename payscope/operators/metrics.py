"""Aggregate expressions for activity, flows and distinct counts.

Volumes follow one rule everywhere: ``sum(case when success then amount else
0)``. Unsuccessful rows contribute 0, successful rows with an unknown rate
are skipped, and a group of only such rows has a NULL volume. Sums stay in
decimal until the output cast to double, so they are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.rules import ratio, to_double
from payscope.operators.sequences import null_safe_join

AMOUNT = "amount_usd"


def ok_amount(ok: Column, amount: str = AMOUNT) -> Column:
    return F.when(ok, F.col(amount))


def success_count(ok: Column) -> Column:
    return F.count(F.when(ok, F.lit(1)))


def success_volume(ok: Column, amount: str = AMOUNT) -> Column:
    """Decimal sum of successful amounts, unsuccessful rows counting as 0."""
    return F.sum(F.when(ok, F.col(amount)).otherwise(F.lit(0)))


def mean_success_amount(ok: Column, amount: str = AMOUNT) -> Column:
    """Mean of the non-NULL successful amounts (NULL if there are none)."""
    return ratio(F.sum(ok_amount(ok, amount)), F.count(ok_amount(ok, amount)))


def max_success_amount(ok: Column, amount: str = AMOUNT) -> Column:
    return to_double(F.max(ok_amount(ok, amount)))


def activity_aggs(ok: Column, amount: str = AMOUNT) -> list[Column]:
    """success_count, transaction_count, volume (decimal), avg_amount_usd, success_rate."""
    return [
        success_count(ok).alias("success_count"),
        F.count(F.lit(1)).alias("transaction_count"),
        success_volume(ok, amount).alias("_volume"),
        mean_success_amount(ok, amount).alias("avg_amount_usd"),
        ratio(success_count(ok), F.count(F.lit(1)), 100.0).alias("success_rate"),
    ]


def flow_aggs(ok: Column, amount: str = AMOUNT, kind: str = "transaction_type") -> list[Column]:
    """The flow block's aggregates: successful pay-in / payout counts and
    decimal volumes (``_payin``, ``_payout``); finish with :func:`finish_flows`."""
    pin = ok & (F.col(kind) == "payin")
    pout = ok & (F.col(kind) == "payout")
    return [
        success_count(pin).alias("payin_count"),
        success_count(pout).alias("payout_count"),
        success_volume(pin, amount).alias("_payin"),
        success_volume(pout, amount).alias("_payout"),
    ]


def finish_flows(df: DataFrame) -> DataFrame:
    """Turn ``_payin`` / ``_payout`` into double volumes and the net flow."""
    return df.withColumns(
        {
            "payin_volume_usd": to_double("_payin"),
            "payout_volume_usd": to_double("_payout"),
            "net_flow_usd": to_double(F.col("_payin") - F.col("_payout")),
        }
    )


def activity_metrics(
    tx: DataFrame,
    keys: Sequence[str | Column],
    ok: Column,
    flows: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per-group activity (and optionally the flow block) in one aggregation.

    Keeps decimal ``_volume`` (and ``_payin`` / ``_payout``) for exact
    downstream arithmetic next to the double ``volume_usd``.
    """
    aggs = activity_aggs(ok)
    if flows:
        aggs += flow_aggs(ok)
    out = tx.groupBy(*keys).agg(*aggs, *extra)
    out = out.withColumn("volume_usd", to_double("_volume"))
    if flows:
        out = finish_flows(out)
    return out


def imbalance_columns(payin: str = "_payin", payout: str = "_payout") -> dict[str, Column]:
    """Two imbalance ratios of pay-in against payout volume.

    ``imbalance_max`` = |in - out| / max(in, out), NULL when that is 0;
    ``imbalance_pct`` = 100 * |in - out| / (in + out), 0 unless the sum is
    positive.
    """
    pin = to_double(F.col(payin))
    pout = to_double(F.col(payout))
    gap = F.abs(pin - pout)
    total = pin + pout
    return {
        "imbalance_max": ratio(gap, F.greatest(pin, pout)),
        "imbalance_pct": F.when(total > 0, gap * F.lit(100.0) / total).otherwise(F.lit(0.0)),
    }


def counts_against_own(rows: DataFrame, own: DataFrame, key: str, counts: dict[str, Column], salt: str = "amount_usd", parts: int = 64) -> DataFrame:
    """Per ``key`` how many ``rows`` meet conditions that compare them with the
    key's own figures in ``own`` (one row per key; a null key is a value).

    Rows are first counted per key and a part that their ``salt`` decides, so the
    rows of a key that holds most of them are joined and counted by many tasks.
    """
    part = F.pmod(F.xxhash64(salt), F.lit(parts))
    found = null_safe_join(rows, own, [key]).groupBy(key, part.alias("_part")).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    return found.groupBy(key).agg(*[F.sum(n).alias(n) for n in counts])
