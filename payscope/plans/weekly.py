"""Weekly merchant rankings over the trailing 8 business dates [D-7, D].

Merchant-days are ranked by strict-success volume (or count). Ranking runs on
one row per merchant and day, after aggregation, so a hot merchant costs the
same as any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.rules import is_success, ladder, pct_change, ratio, to_double
from payscope.operators.calendar import in_business_days
from payscope.operators.metrics import success_count, success_volume
from payscope.operators.ranking import value_ranks
from payscope.operators.sequences import null_safe_join


def merchant_days(
    tx: DataFrame, as_of: dt.date, top: int, days: int = 7, metric: str = "_volume", rank_col: str = "volume_rank"
) -> DataFrame:
    """Merchant x business day over [as_of-days, as_of] with strict-success
    volume, success count, row count, market share and the day's rank by
    ``metric``, for all days of merchants that are in a day's top N.

    A day's ranks up to ``top`` belong to at most ``top`` distinct values, so
    these are broadcast to find the merchants; no task ranks a whole day.
    """
    ok = is_success("strict")
    start = as_of - dt.timedelta(days=days)
    daily = (
        in_business_days(tx, start, as_of)
        .groupBy("transaction_date", "merchant_id")
        .agg(
            success_volume(ok).alias("_volume"),
            success_count(ok).alias("success_count"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        .withColumn("volume_usd", to_double("_volume"))
    )
    ranks = value_ranks(daily, "transaction_date", metric, rank_col)
    best = F.broadcast(ranks.where(F.col(rank_col) <= top).drop(rank_col))
    leaders = null_safe_join(daily, best, ["transaction_date", metric]).select("merchant_id").distinct()
    kept = null_safe_join(null_safe_join(daily, leaders, ["merchant_id"]), ranks, ["transaction_date", metric])
    totals = daily.groupBy("transaction_date").agg(F.sum("_volume").alias("_day_volume"))
    kept = kept.join(F.broadcast(totals), "transaction_date")
    return kept.withColumn("market_share", ratio(F.col("_volume"), F.col("_day_volume"), 100.0)).drop("_day_volume")


def with_merchant_context(daily: DataFrame, as_of: dt.date, top: int, rank_col: str, recent_days: int = 3) -> DataFrame:
    """Add each merchant's recent-versus-earlier volume trend, its rank on the
    as-of day and its mean rank over the days it is in the top N.

    These are windows over the merchant's own rows of the daily table (at
    most 8 rows per merchant), so the payments are scanned and aggregated
    once, with no self-join. trend_pct compares the mean daily volume of the
    active days in [as_of-3, as_of] with that of the earlier days; NULL
    unless the earlier mean is positive.
    """
    w = Window.partitionBy("merchant_id")
    recent = F.col("transaction_date") >= F.lit(as_of - dt.timedelta(days=recent_days))
    rank = F.col(rank_col)
    out = daily.withColumns(
        {
            "_recent": F.avg(F.when(recent, F.col("volume_usd"))).over(w),
            "_earlier": F.avg(F.when(~recent, F.col("volume_usd"))).over(w),
            "rank_today": F.max(F.when(F.col("transaction_date") == F.lit(as_of), rank)).over(w),
            "mean_rank": F.avg(F.when(rank <= top, rank)).over(w),
        }
    )
    pct = pct_change(F.col("_recent"), F.col("_earlier"))
    return out.withColumns(
        {
            "trend_pct": pct,
            "trend": ladder(
                [(pct > 20, "RISING"), (pct < -20, "DECLINING"), (pct.isNull(), "NEW_OR_DATA_INSUFFICIENT")],
                "STABLE",
            ),
        }
    )


def top_merchants_by_volume(tx: DataFrame, names: DataFrame, as_of: dt.date, top: int = 20) -> DataFrame:
    """Each day's top merchants by success volume with share, trend and rank trend."""
    daily = with_merchant_context(merchant_days(tx, as_of, top), as_of, top, "volume_rank")
    kept = daily.where(F.col("volume_rank") <= top)
    rank_trend = ladder(
        [
            (F.col("rank_today") < F.col("mean_rank"), "IMPROVING"),
            (F.col("rank_today") > F.col("mean_rank"), "DECLINING"),
        ],
        "STABLE",
    )
    return kept.join(names, "merchant_id", "left").select(
        F.col("transaction_date").alias("report_date"),
        "merchant_id",
        "merchant_name",
        F.col("volume_rank").alias("rank"),
        "volume_usd",
        "success_count",
        "transaction_count",
        "market_share",
        "trend",
        "trend_pct",
        rank_trend.alias("rank_trend"),
        "rank_today",
        "mean_rank",
    )


def top_merchants_by_count(tx: DataFrame, names: DataFrame, as_of: dt.date, top: int = 20) -> DataFrame:
    """Each day's top merchants by success count, with ticket and volume trend."""
    daily = merchant_days(tx, as_of, top, metric="success_count", rank_col="count_rank")
    daily = with_merchant_context(daily, as_of, top, "count_rank")
    kept = daily.where(F.col("count_rank") <= top)
    return kept.join(names, "merchant_id", "left").select(
        F.col("transaction_date").alias("report_date"),
        "merchant_id",
        "merchant_name",
        F.col("count_rank").alias("rank"),
        "success_count",
        "transaction_count",
        "volume_usd",
        ratio(F.col("_volume"), F.col("success_count")).alias("ticket_usd"),
        "trend",
        "trend_pct",
    )


def new_top_merchants(tx: DataFrame, names: DataFrame, as_of: dt.date, top: int = 20) -> DataFrame:
    """Merchants in the volume top N on as_of that were not in it the day before.

    One pass: per merchant, the rank on each of the two days is picked from
    the ranked daily table by a grouped aggregation.
    """
    daily = merchant_days(tx, as_of, top, days=1)
    today = F.col("transaction_date") == F.lit(as_of)
    per = daily.groupBy("merchant_id").agg(
        F.max(F.when(today, F.col("volume_rank"))).alias("rank"),
        F.max(F.when(today, F.col("volume_usd"))).alias("volume_usd"),
        F.min(F.when(~today, F.col("volume_rank"))).alias("_before"),
    )
    entrants = per.where((F.col("rank") <= top) & ~F.coalesce(F.col("_before") <= top, F.lit(False)))
    return entrants.join(names, "merchant_id", "left").select(
        "merchant_id",
        "merchant_name",
        "rank",
        "volume_usd",
        F.lit("NEW_IN_TOP20").alias("status"),
    )


def consistent_top_merchants(
    tx: DataFrame, names: DataFrame, as_of: dt.date, top: int = 20, min_days: int = 5
) -> DataFrame:
    """Merchants in the daily volume top N on at least ``min_days`` of the 8 dates.

    Exactly 7 days is DOMINANT; every other qualifying count (8 included) is
    CONSISTENT.
    """
    kept = merchant_days(tx, as_of, top).where(F.col("volume_rank") <= top)
    per = kept.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("days_in_top"),
        F.avg("volume_usd").alias("avg_volume_usd"),
        F.avg("volume_rank").alias("avg_rank"),
    )
    return (
        per.where(F.col("days_in_top") >= min_days)
        .join(names, "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            "days_in_top",
            "avg_volume_usd",
            "avg_rank",
            F.when(F.col("days_in_top") == 7, "DOMINANT").otherwise("CONSISTENT").alias("level"),
        )
    )
