"""Per-merchant behavioural features used by the investigations and watchlists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.rules import is_success, ratio, to_double
from payscope.operators.calendar import add_months, in_business_days
from payscope.operators.dimensions import entity_tenure
from payscope.operators.metrics import counts_against_own, imbalance_columns
from payscope.operators.sequences import exact_median


def _strict(tx: DataFrame, start: dt.date | None, end: dt.date) -> DataFrame:
    return in_business_days(tx, start, end).where(is_success("strict"))


def large_payment_counts(tx: DataFrame, as_of: dt.date, multiple: float = 3.0, days: int = 7) -> DataFrame:
    """Strict successes in [as_of-7, as_of] above ``multiple`` x the merchant's
    own ticket. The ticket is aggregated per merchant and joined back."""
    ok = _strict(tx, as_of - dt.timedelta(days=days), as_of)
    per = ok.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("success_count"), F.sum("amount_usd").alias("_volume")
    ).withColumn("ticket_usd", ratio(F.col("_volume"), F.col("success_count")))
    above = to_double("amount_usd") > F.col("ticket_usd") * F.lit(float(multiple))
    large = counts_against_own(ok.select("merchant_id", "amount_usd"), per.select("merchant_id", "ticket_usd"), "merchant_id", {"large_count": above})
    out = per.join(large, "merchant_id", "left").withColumn(
        "large_count", F.coalesce("large_count", F.lit(0)).cast("long")
    )
    return out.select(
        "merchant_id",
        "success_count",
        to_double("_volume").alias("volume_usd"),
        "ticket_usd",
        "large_count",
        ratio(F.col("large_count"), F.col("success_count"), 100.0).alias("large_ratio"),
    )


def median_amount(tx: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Exact median strict-success amount per merchant over [as_of-7, as_of]."""
    ok = _strict(tx, as_of - dt.timedelta(days=days), as_of)
    return exact_median(ok, "merchant_id", "amount_usd", out="median_amount_usd")


def merchant_flow_balance(tx: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Pay-in against payout balance of strict successes over [as_of-30, as_of]."""
    ok = _strict(tx, as_of - dt.timedelta(days=days), as_of)
    pin = F.col("transaction_type") == "payin"
    pout = F.col("transaction_type") == "payout"
    per = ok.groupBy("merchant_id").agg(
        F.count_if(pin).alias("payin_count"),
        F.count_if(pout).alias("payout_count"),
        F.coalesce(F.sum(F.when(pin, F.col("amount_usd"))), F.lit(0)).alias("_payin"),
        F.coalesce(F.sum(F.when(pout, F.col("amount_usd"))), F.lit(0)).alias("_payout"),
    )
    return per.withColumns(imbalance_columns()).select(
        "merchant_id",
        "payin_count",
        "payout_count",
        to_double("_payin").alias("payin_volume_usd"),
        to_double("_payout").alias("payout_volume_usd"),
        to_double(F.col("_payin") - F.col("_payout")).alias("net_flow_usd"),
        "imbalance_max",
        "imbalance_pct",
    )


def lookback_aggs(as_of: dt.date, short: int = 30) -> list[Column]:
    recent = F.col("transaction_date") >= F.lit(as_of - dt.timedelta(days=short))
    return [
        F.count_if(recent).alias("count_30d"),
        F.sum(F.when(recent, F.col("amount_usd"))).alias("_v30"),
        F.count(F.lit(1)).alias("count_180d"),
        F.sum("amount_usd").alias("_v180"),
    ]


def lookback_columns() -> dict[str, Column]:
    """Growth of the 30-day volume against the 180-day monthly baseline and
    the baseline count and volume (the latter is 6 x the average ticket)."""
    v30 = to_double("_v30")
    v180 = to_double("_v180")
    base = v180 / F.lit(6.0)
    n_base = F.col("count_180d").cast("double") / F.lit(6.0)
    return {
        "volume_30d": v30,
        "volume_180d": v180,
        "growth_pct": F.when(v180 > 0, (F.coalesce(v30, F.lit(0.0)) - base) * F.lit(100.0) / base),
        "baseline_count": n_base,
        "baseline_volume_usd": F.when(v180.isNull(), F.lit(0.0)).otherwise(ratio(v180, n_base)),
    }


def merchant_lookback_metrics(tx: DataFrame, as_of: dt.date, days: int = 180) -> DataFrame:
    """30- and 180-day strict-success counts and volumes, growth and baselines."""
    ok = _strict(tx, as_of - dt.timedelta(days=days), as_of)
    per = ok.groupBy("merchant_id").agg(*lookback_aggs(as_of)).withColumns(lookback_columns())
    return per.select(
        "merchant_id",
        "count_30d",
        "volume_30d",
        "count_180d",
        "volume_180d",
        "growth_pct",
        "baseline_count",
        "baseline_volume_usd",
    )


def top_k_share(
    tx: DataFrame, key: str, counterparty: str, k: int, ties: bool
) -> DataFrame:
    """Share of each ``key``'s volume held by its ``k`` largest counterparties.

    Volumes are aggregated per pair first. With ``ties=False`` exactly k pairs
    are kept (ties by counterparty id, NULL first); with ``ties=True`` every
    pair ranked <= k is kept. The rank filter lets Spark cut each group to k
    rows before the shuffle. Returns key, counterparties, top_share and the
    decimal total ``_total``.
    """
    pairs = tx.groupBy(key, counterparty).agg(F.sum("amount_usd").alias("_pv"))
    order = Window.partitionBy(key).orderBy(F.col("_pv").desc(), F.col(counterparty).asc_nulls_first())
    rank = F.rank() if ties else F.row_number()
    if ties:
        order = Window.partitionBy(key).orderBy(F.col("_pv").desc())
    totals = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("counterparties"), F.sum("_pv").alias("_total")
    )
    kept = (
        pairs.withColumn("_r", rank.over(order))
        .where(F.col("_r") <= k)
        .groupBy(key)
        .agg(F.sum("_pv").alias("_top"))
    )
    return totals.join(kept, key, "left").withColumn(
        "top_share", ratio(F.col("_top"), F.col("_total"), 100.0)
    )


def top_user_concentration(tx: DataFrame, as_of: dt.date, k: int = 10, days: int = 30) -> DataFrame:
    """Share of each merchant's 30-day strict-success volume held by its k
    largest users (exactly k; NULL user counted as one user)."""
    ok = _strict(tx, as_of - dt.timedelta(days=days), as_of)
    return top_k_share(ok, "merchant_id", "user_id", k, ties=False).select(
        "merchant_id", F.col("counterparties").alias("users"), "top_share"
    )


def monthly_series(tx: DataFrame, month_start: dt.date, months: int) -> DataFrame:
    """Merchant x month strict-success volume and count for the ``months``
    calendar months before ``month_start``."""
    start = add_months(month_start, -months)
    ok = _strict(tx, start, month_start - dt.timedelta(days=1))
    return ok.groupBy("merchant_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum("amount_usd").alias("_volume"), F.count(F.lit(1)).alias("count")
    ).withColumn("volume", to_double("_volume"))


def series_stability(series: DataFrame, key: str = "merchant_id", order: str = "month") -> DataFrame:
    """Mean, population stddev and coefficient of variation of volume and count,
    and the number of periods up or down against the previous present period."""
    prev = F.lag("volume").over(Window.partitionBy(key).orderBy(order))
    moves = series.withColumn("_prev", prev)
    per = moves.groupBy(key).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("volume").alias("mean_volume_usd"),
        F.stddev_pop("volume").alias("stddev_volume_usd"),
        F.avg("count").alias("mean_count"),
        F.stddev_pop("count").alias("_sd_count"),
        F.count_if(F.col("volume") > F.col("_prev")).alias("up_months"),
        F.count_if(F.col("volume") < F.col("_prev")).alias("down_months"),
    )
    return per.withColumns(
        {
            "cv_volume": F.when(
                F.col("mean_volume_usd") > 0,
                F.col("stddev_volume_usd") * F.lit(100.0) / F.col("mean_volume_usd"),
            ),
            "cv_count": F.when(
                F.col("mean_count") > 0, F.col("_sd_count") * F.lit(100.0) / F.col("mean_count")
            ),
        }
    )


def merchant_monthly_stability(tx: DataFrame, month_start: dt.date, months: int = 6) -> DataFrame:
    """Stability of monthly strict-success volume over the 6 months before a month."""
    return series_stability(monthly_series(tx, month_start, months)).select(
        "merchant_id",
        "months",
        "mean_volume_usd",
        "stddev_volume_usd",
        "cv_volume",
        "mean_count",
        "cv_count",
        "up_months",
        "down_months",
    )


def merchant_tenure(merchants: DataFrame, as_of: dt.date) -> DataFrame:
    """Age at as_of, new (< 30 days) or existing, and prior-risk class."""
    return entity_tenure(merchants, as_of).select(
        "merchant_id",
        "join_date",
        "age_days",
        "age_months",
        "category",
        "risk_class",
    )
