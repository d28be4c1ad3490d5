"""Dashboard watchlists: scored merchants and users for daily review.

Each watchlist builds behavioural features per entity from its successes in
the last 30 and 181 days (lookbacks end at the as-of day, and entities
first seen after it are left out), scores them with additive rule ladders
and keeps entities with a positive score, ordered by score and 30-day
volume. Features come from one aggregation per entity plus two pair
aggregations (top-k counterparties, large payments), all joined on the
entity key; no per-entity subquery or window over raw payments is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.flags import in_band, off_hours
from payscope.functions.rules import is_success, ladder, ntz_literal, ratio, to_double
from payscope.operators.calendar import in_business_days
from payscope.operators.metrics import counts_against_own
from payscope.operators.sequences import ntz_micros
from payscope.plans.merchant_features import lookback_aggs, lookback_columns, top_k_share

LEVELS = ((15, "CRITICAL_RISK"), (10, "HIGH_RISK"), (6, "MEDIUM_RISK"), (3, "LOW_MEDIUM_RISK"))
USER_LEVELS = ((20, "CRITICAL_RISK"), (12, "HIGH_RISK"), (6, "MEDIUM_RISK"), (3, "LOW_MEDIUM_RISK"))
BADGES = {
    "CRITICAL_RISK": "CRITICAL",
    "HIGH_RISK": "HIGH",
    "MEDIUM_RISK": "MEDIUM",
    "LOW_MEDIUM_RISK": "LOW-MEDIUM",
    "LOW_RISK": "LOW",
}
ACTIONS = {
    "CRITICAL_RISK": "Top score band: review by hand before the next payout",
    "HIGH_RISK": "Second score band: review this week",
    "MEDIUM_RISK": "Middle score band: look again next month",
    "LOW_MEDIUM_RISK": "Few points: no action",
    "LOW_RISK": "Lowest score band: no action",
}


def points(value: Column, steps) -> Column:
    """First matching step of ``(threshold, points)`` with value > threshold; else 0."""
    return ladder([(value > t, p) for t, p in steps], 0)


def _finish(df: DataFrame, score: Column, levels, factors: list[Column], generated_at: dt.datetime) -> DataFrame:
    scored = df.withColumn("risk_score", score.cast("long"))
    s = F.col("risk_score")
    level = ladder([(s >= t, name) for t, name in levels], "LOW_RISK")
    scored = scored.withColumn("watch_level", level)
    lv = F.col("watch_level")
    return scored.withColumns(
        {
            "risk_factors": F.concat_ws("; ", *factors),
            "badge": ladder([(lv == k, v) for k, v in BADGES.items()]),
            "action": ladder([(lv == k, v) for k, v in ACTIONS.items()]),
            "generated_at": F.lit(generated_at).cast("timestamp"),
        }
    ).where(s > 0)


def _large_counts(ok30: DataFrame, key: str) -> DataFrame:
    """Successes above 3x the entity's own 30-day mean success amount."""
    mean = ok30.groupBy(key).agg(F.avg("amount_usd").alias("_mean"))
    return counts_against_own(ok30.select(key, "amount_usd"), mean, key, {"large_count": F.col("amount_usd") > F.col("_mean") * 3})


def _windows(tx: DataFrame, as_of: dt.date, policy: str) -> tuple[DataFrame, DataFrame]:
    ok = in_business_days(tx, as_of - dt.timedelta(days=180), as_of).where(is_success(policy))
    ok30 = ok.where(F.col("transaction_date") >= F.lit(as_of - dt.timedelta(days=30)))
    return ok, ok30


# ---------------------------------------------------------------- merchants


def merchant_features(tx: DataFrame, as_of: dt.date, flows: bool = True) -> DataFrame:
    """Per merchant with successes in the 181-day window: 30- and 181-day
    counts and volumes, growth and baselines, top-10 user share, 30-day
    flows, large payments and off-hours successes."""
    ok, ok30 = _windows(tx, as_of, "strict")
    recent = F.col("transaction_date") >= F.lit(as_of - dt.timedelta(days=30))
    pin = recent & (F.col("transaction_type") == "payin")
    pout = recent & (F.col("transaction_type") == "payout")
    aggs = lookback_aggs(as_of) + [F.count_if(recent & off_hours()).alias("off_hours_count")]
    if flows:
        aggs += [
            F.count_if(pin).alias("payin_count"),
            F.count_if(pout).alias("payout_count"),
            F.coalesce(F.sum(F.when(pin, F.col("amount_usd"))), F.lit(0)).alias("_payin"),
            F.coalesce(F.sum(F.when(pout, F.col("amount_usd"))), F.lit(0)).alias("_payout"),
        ]
    per = ok.groupBy("merchant_id").agg(*aggs).withColumns(lookback_columns())
    top = top_k_share(ok30, "merchant_id", "user_id", 10, ties=False).select(
        "merchant_id", F.col("top_share").alias("top10_user_share")
    )
    out = per.join(top, "merchant_id", "left").join(_large_counts(ok30, "merchant_id"), "merchant_id", "left")
    out = out.withColumns(
        {
            "large_count": F.coalesce("large_count", F.lit(0)).cast("long"),
            "ticket_usd": ratio(F.col("volume_30d"), F.col("count_30d")),
            "off_hours_ratio": ratio(F.col("off_hours_count"), F.col("count_30d"), 100.0),
        }
    )
    if flows:
        pi, po = to_double("_payin"), to_double("_payout")
        out = out.withColumns(
            {
                "payin_volume_usd": pi,
                "payout_volume_usd": po,
                "imbalance_pct": F.when(pi + po > 0, F.abs(pi - po) * 100.0 / (pi + po)).otherwise(0.0),
            }
        )
    return out


def score_merchants(features: DataFrame, full: bool, generated_at: dt.datetime) -> DataFrame:
    """Merchant watch score (sum of ladders): top-10 user share > 80/60/40 ->
    4/2/1; |growth| > 50/30/15 -> 4/3/2; large payments > 10/5/2 -> 3/2/1;
    off-hours successes > 30%/15% of the 30-day count -> 2/1; age under 3
    months -> 3 / 2 / 1 by 30-day volume > 100k / 50k. With ``full`` also
    pay-in/payout imbalance > 80/60/40 -> 3/2/1 and prior risk high/medium
    -> 2/1. 15 / 10 / 6 / 3 points make critical / high / medium /
    low-medium."""
    share = F.col("top10_user_share")
    growth = F.abs(F.col("growth_pct"))
    n30 = F.col("count_30d")
    v30 = F.coalesce(F.col("volume_30d"), F.lit(0.0))
    young = F.col("age_months") < 3
    parts = [
        points(share, ((80, 4), (60, 2), (40, 1))),
        points(growth, ((50, 4), (30, 3), (15, 2))),
        points(F.col("large_count"), ((10, 3), (5, 2), (2, 1))),
        ladder([(F.col("off_hours_count") > n30 * 0.3, 2), (F.col("off_hours_count") > n30 * 0.15, 1)], 0),
        ladder([(young & (v30 > 100000), 3), (young & (v30 > 50000), 2), (young, 1)], 0),
    ]
    factors = [
        F.when(share > 80, F.lit("top users above 80% of volume")),
        F.when(growth > 50, F.lit("volume change above 50%")),
    ]
    if full:
        risk = F.col("risk_level")
        parts += [
            points(F.col("imbalance_pct"), ((80, 3), (60, 2), (40, 1))),
            ladder([(risk == "high", 2), (risk == "medium", 1)], 0),
        ]
        factors.append(F.when(F.col("imbalance_pct") > 80, F.lit("pay-ins and payouts more than 80% apart")))
    factors += [
        F.when(F.col("large_count") > 10, F.lit("large payments over the allowed count")),
        F.when(F.col("off_hours_count") > n30 * 0.3, F.lit("off-hours payments over the allowed share")),
        F.when(young & (v30 > 50000), F.lit("first seen recently, over 50,000 USD in 30 days")),
    ]
    if full:
        factors.append(
            F.when(F.col("risk_level").isin("high", "medium"), F.concat(F.lit("prior risk level: "), F.col("risk_level")))
        )
    score = parts[0]
    for p in parts[1:]:
        score = score + p
    return _finish(features, score, LEVELS, factors, generated_at)


def merchant_watchlist(
    merchants: DataFrame, tx: DataFrame, as_of: dt.date, generated_at: dt.datetime
) -> DataFrame:
    """Scored merchants of the dimension (first seen by as_of) with every rule."""
    dims = merchants.where(F.col("join_date") <= F.lit(as_of)).withColumn(
        "age_months", F.datediff(F.lit(as_of), F.col("join_date")).cast("double") / 30.0
    )
    feats = dims.join(merchant_features(tx, as_of, flows=True), "merchant_id", "left")
    feats = feats.withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("count_30d", "count_180d", "payin_count", "payout_count", "large_count", "off_hours_count")}
    ).withColumns(
        {
            "baseline_volume_usd": F.coalesce("baseline_volume_usd", F.lit(0.0)),
            "baseline_count": F.coalesce("baseline_count", F.lit(0.0)),
        }
    )
    scored = score_merchants(feats, True, generated_at)
    return scored.select(
        "merchant_id",
        "merchant_name",
        "industry",
        "risk_level",
        "business_type",
        "registered_country",
        "join_date",
        "age_months",
        "count_30d",
        "volume_30d",
        "ticket_usd",
        "top10_user_share",
        "payin_count",
        "payout_count",
        "payin_volume_usd",
        "payout_volume_usd",
        "imbalance_pct",
        "large_count",
        "off_hours_count",
        "off_hours_ratio",
        "baseline_volume_usd",
        "baseline_count",
        "growth_pct",
        "risk_score",
        "watch_level",
        "risk_factors",
        "badge",
        "action",
        "generated_at",
    ).orderBy(F.col("risk_score").desc(), F.col("volume_30d").desc_nulls_last(), "merchant_id")


def merchant_watchlist_flat(export_tx: DataFrame, as_of: dt.date, generated_at: dt.datetime) -> DataFrame:
    """The watchlist over the flat export: no attributes, flows, imbalance or
    prior-risk rules. Age is whole days from the merchant's first payment
    time in the export to midnight of as_of, over 30."""
    upto = export_tx.where(F.col("transaction_date") <= F.lit(as_of))
    first = upto.groupBy("merchant_id").agg(
        F.min("transaction_time").alias("_first"), F.max("merchant_name").alias("merchant_name")
    )
    midnight = ntz_literal(dt.datetime.combine(as_of, dt.time()))
    days = F.floor((ntz_micros(midnight) - ntz_micros("_first")) / 86_400_000_000)
    dims = first.withColumn("age_months", days.cast("double") / 30.0)
    feats = dims.join(merchant_features(upto, as_of, flows=False), "merchant_id", "left")
    feats = feats.withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("count_30d", "count_180d", "large_count", "off_hours_count")}
    ).withColumns(
        {
            "baseline_volume_usd": F.coalesce("baseline_volume_usd", F.lit(0.0)),
            "baseline_count": F.coalesce("baseline_count", F.lit(0.0)),
        }
    )
    scored = score_merchants(feats, False, generated_at)
    return scored.select(
        "merchant_id",
        "merchant_name",
        "age_months",
        "count_30d",
        "volume_30d",
        "ticket_usd",
        "top10_user_share",
        "large_count",
        "off_hours_count",
        "off_hours_ratio",
        "baseline_volume_usd",
        "baseline_count",
        "growth_pct",
        "risk_score",
        "watch_level",
        "risk_factors",
        "badge",
        "action",
        "generated_at",
    ).orderBy(F.col("risk_score").desc(), F.col("volume_30d").desc_nulls_last(), "merchant_id")


# ---------------------------------------------------------------- users


def user_features(tx: DataFrame, as_of: dt.date, threshold: int = 10) -> DataFrame:
    """Per user with broad successes in the 181-day window (users without an
    id are left out): lookback metrics, top-5 merchant share, large and
    sensitive amounts, off-hours successes and high-frequency days."""
    ok, ok30 = _windows(tx.where(F.col("user_id").isNotNull()), as_of, "broad")
    recent = F.col("transaction_date") >= F.lit(as_of - dt.timedelta(days=30))
    sensitive = in_band("amount_usd", 4990, 5010) | in_band("amount_usd", 9990, 10010)
    per = ok.groupBy("user_id").agg(
        *lookback_aggs(as_of),
        F.count_if(recent & sensitive).alias("sensitive_count"),
        F.count_if(recent & off_hours()).alias("off_hours_count"),
    ).withColumns(lookback_columns())
    top = top_k_share(ok30, "user_id", "merchant_id", 5, ties=False).select(
        "user_id", F.col("top_share").alias("top5_merchant_share")
    )
    busy = (
        ok30.groupBy("user_id", F.to_date("transaction_time").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("user_id")
        .agg(F.count_if(F.col("_n") > threshold).alias("high_frequency_days"))
    )
    out = (
        per.join(top, "user_id", "left")
        .join(_large_counts(ok30, "user_id"), "user_id", "left")
        .join(busy, "user_id", "left")
    )
    return out.withColumns(
        {
            "large_count": F.coalesce("large_count", F.lit(0)).cast("long"),
            "high_frequency_days": F.coalesce("high_frequency_days", F.lit(0)).cast("long"),
            "ticket_usd": ratio(F.col("volume_30d"), F.col("count_30d")),
            "off_hours_ratio": ratio(F.col("off_hours_count"), F.col("count_30d"), 100.0),
        }
    )


def score_users(features: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """User watch score: top-5 merchant share > 90/80/70/50 -> 4/3/2/1;
    |growth| > 100/50/30/15 -> 4/3/2/1; large > 10/5/2 -> 3/2/1; sensitive
    amounts > 5/3/1 -> 3/2/1; off-hours > 40/20/10% of the 30-day count ->
    3/2/1; high-frequency days > 5/3/1 -> 3/2/1; age under a month -> 3 with
    30-day volume over 10k, else 1. 20 / 12 / 6 / 3 points make critical /
    high / medium / low-medium."""
    share = F.col("top5_merchant_share")
    growth = F.abs(F.col("growth_pct"))
    n30 = F.col("count_30d")
    off = F.col("off_hours_count")
    v30 = F.coalesce(F.col("volume_30d"), F.lit(0.0))
    young = F.col("age_months") < 1
    parts = [
        points(share, ((90, 4), (80, 3), (70, 2), (50, 1))),
        points(growth, ((100, 4), (50, 3), (30, 2), (15, 1))),
        points(F.col("large_count"), ((10, 3), (5, 2), (2, 1))),
        points(F.col("sensitive_count"), ((5, 3), (3, 2), (1, 1))),
        ladder([(off > n30 * 0.4, 3), (off > n30 * 0.2, 2), (off > n30 * 0.1, 1)], 0),
        points(F.col("high_frequency_days"), ((5, 3), (3, 2), (1, 1))),
        ladder([(young & (v30 > 10000), 3), (young, 1)], 0),
    ]
    factors = [
        F.when(share > 80, F.lit("top merchants above 80% of volume")),
        F.when(growth > 50, F.lit("volume change above 50%")),
        F.when(F.col("large_count") > 5, F.lit("large payments over the allowed count")),
        F.when(F.col("sensitive_count") > 3, F.lit("more than 3 sensitive amounts")),
        F.when(off > n30 * 0.2, F.lit("off-hours payments over the allowed share")),
        F.when(F.col("high_frequency_days") > 3, F.lit("more than 3 high-frequency days")),
        F.when(young & (v30 > 5000), F.lit("first seen recently, over 5,000 USD in 30 days")),
    ]
    score = parts[0]
    for p in parts[1:]:
        score = score + p
    return _finish(features, score, USER_LEVELS, factors, generated_at)


def user_watchlist(users: DataFrame, tx: DataFrame, as_of: dt.date, generated_at: dt.datetime) -> DataFrame:
    """Scored users of the dimension (registered by as_of, with an id)."""
    dims = users.where(F.col("user_id").isNotNull() & (F.col("registration_date") <= F.lit(as_of))).select(
        "user_id",
        "user_name",
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("phone"),
        (F.datediff(F.lit(as_of), F.col("registration_date")).cast("double") / 30.0).alias("age_months"),
    )
    feats = dims.join(user_features(tx, as_of), "user_id", "left")
    feats = feats.withColumns(
        {
            c: F.coalesce(c, F.lit(0)).cast("long")
            for c in ("count_30d", "count_180d", "large_count", "sensitive_count", "off_hours_count", "high_frequency_days")
        }
    ).withColumns(
        {
            "baseline_volume_usd": F.coalesce("baseline_volume_usd", F.lit(0.0)),
            "baseline_count": F.coalesce("baseline_count", F.lit(0.0)),
        }
    )
    scored = score_users(feats, generated_at)
    return scored.select(
        "user_id",
        "user_name",
        "email",
        "phone",
        "age_months",
        "count_30d",
        "volume_30d",
        "ticket_usd",
        "count_180d",
        "volume_180d",
        "baseline_volume_usd",
        "baseline_count",
        "top5_merchant_share",
        "large_count",
        "sensitive_count",
        "off_hours_count",
        "off_hours_ratio",
        "high_frequency_days",
        "growth_pct",
        "risk_score",
        "watch_level",
        "risk_factors",
        "badge",
        "action",
        "generated_at",
    ).orderBy(F.col("risk_score").desc(), F.col("volume_30d").desc_nulls_last(), "user_id")
