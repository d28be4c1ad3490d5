"""Merchants' volumes as time series: weekday patterns, odd days and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.rules import is_success
from payscope.operators.calendar import add_months, month_bounds

# Weights of the newest month from which each merchant's own is chosen, and how
# much of its latest slope is carried on.
WEIGHTS = (0.2, 0.35, 0.5, 0.7, 1.0)
SLOPES = (0.0, 0.3)
MIN_MONTHS = 4
SPREAD_FLOOR = 0.01


def merchant_seasonality(tx: DataFrame, as_of: dt.date, min_days: int = 28) -> DataFrame:
    """Daily success volume per merchant as trend, weekday effect and rest.

    A series runs from the merchant's first success to ``as_of``; days without
    volume are 0. The trend is the mean of seven days around a day, the effect of
    a weekday the mean distance from it. Days whose rest is beyond three
    standard deviations are outliers. Payments are added up by day first, so a
    series has one row per calendar day, however busy its merchant is.
    """
    days = tx.where(is_success() & (F.col("transaction_date") <= F.lit(as_of))).groupBy("merchant_id", F.col("transaction_date").alias("day"))
    days = days.agg(F.sum("amount_usd").cast("double").alias("_volume"))
    spans = days.groupBy("merchant_id").agg(F.min("day").alias("_first")).where(F.datediff(F.lit(as_of), "_first") >= min_days - 1)
    every = spans.select("merchant_id", F.explode(F.sequence("_first", F.lit(as_of))).alias("day"))
    series = every.join(days, ["merchant_id", "day"], "left").withColumn("volume_usd", F.coalesce("_volume", F.lit(0.0)))

    around = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(-3, 3)
    series = series.withColumn("trend_usd", F.when(F.count(F.lit(1)).over(around) == 7, F.avg("volume_usd").over(around)))
    series = series.withColumn("_weekday", F.dayofweek("day"))
    merchant = Window.partitionBy("merchant_id")
    effects = series.groupBy("merchant_id", "_weekday").agg(F.avg(F.col("volume_usd") - F.col("trend_usd")).alias("_effect"))
    effects = effects.withColumn("weekday_effect_usd", F.col("_effect") - F.avg("_effect").over(merchant)).drop("_effect")
    series = series.join(effects, ["merchant_id", "_weekday"])
    series = series.withColumn("rest_usd", F.col("volume_usd") - F.col("trend_usd") - F.col("weekday_effect_usd"))
    size = F.abs("rest_usd")
    odd = (size > SPREAD_FLOOR) & (size > 3 * F.stddev_pop("rest_usd").over(merchant))
    return series.select(
        "merchant_id", "day", "volume_usd", "trend_usd", "weekday_effect_usd", "rest_usd", F.coalesce(odd, F.lit(False)).alias("is_outlier")
    )


def _smoothed(history: Column, weight: float, slope: float) -> Column:
    """Level, trend and summed absolute error of one-month-ahead forecasts."""
    start = F.struct(history[0].alias("level"), F.lit(0.0).alias("trend"), F.lit(0.0).alias("error"), F.lit(0).alias("seen"))

    def step(state: Column, value: Column) -> Column:
        ahead = state["level"] + slope * state["trend"]
        level = ahead + weight * (value - ahead)
        # the first value is its own forecast and tells nothing
        error = F.when(state["seen"] > 0, F.abs(value - ahead)).otherwise(0.0)
        trend = F.when(state["seen"] > 0, state["trend"] + weight * (level - state["level"] - state["trend"])).otherwise(0.0)
        return F.struct(level.alias("level"), trend.alias("trend"), (state["error"] + error).alias("error"), (state["seen"] + 1).alias("seen"))

    fit = lambda s: F.struct(
        s["error"].alias("error"), F.greatest(s["level"] + slope * s["trend"], F.lit(0.0)).alias("daily"), F.lit(weight).alias("weight"), F.lit(slope).alias("slope")
    )
    return F.aggregate(history, start, step, fit)


def merchant_volume_forecast(tx: DataFrame, month: dt.date | str, months: int = 12) -> DataFrame:
    """Success volume per merchant expected in the month after ``month``.

    Every merchant's mean volume per day is smoothed over its months, and the
    weight of new months and of the slope is the one whose forecasts would have been
    best so far. ``expected_error_usd`` is their mean error. Merchants with
    fewer than four months get the mean of the months that they have.
    """
    first, last = month_bounds(month)
    start, target = add_months(first, 1 - months), add_months(first, 1)
    target_days = (month_bounds(target)[1] - target).days + 1
    paid = tx.where(is_success() & F.col("transaction_date").between(F.lit(start), F.lit(last)))
    monthly = paid.groupBy("merchant_id", F.trunc("transaction_date", "month").alias("_month")).agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("double").alias("_volume"), F.min("transaction_date").alias("_from")
    )
    # at most `months` entries per merchant; a month without payments counts as 0
    seen = monthly.groupBy("merchant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_month", "_volume"))).alias("_by_month"), F.min("_from").alias("_from")
    )
    all_months = F.sequence(F.trunc("_from", "month"), F.lit(first), F.expr("interval 1 month"))
    open_days = lambda m: F.datediff(F.last_day(m), F.greatest(m, F.col("_from"))) + 1
    per_day = F.transform(all_months, lambda m: F.coalesce(F.element_at("_by_month", m), F.lit(0.0)) / open_days(m))
    seen = seen.select("merchant_id", per_day.alias("_history"))
    fits = F.array_min(F.array(*[_smoothed(F.col("_history"), w, s) for w in WEIGHTS for s in SLOPES]))
    known = F.size("_history")
    mean = F.aggregate("_history", F.lit(0.0), lambda a, b: a + b) / known
    fitted = known >= MIN_MONTHS
    return seen.withColumn("_fit", fits).select(
        "merchant_id",
        F.lit(target).alias("month"),
        (F.when(fitted, F.col("_fit.daily")).otherwise(mean) * target_days).alias("forecast_usd"),
        F.when(fitted, F.col("_fit.error") / (known - 1) * target_days).alias("expected_error_usd"),
        F.when(fitted, "SMOOTHED").otherwise("MEAN").alias("method"),
        F.when(fitted, F.col("_fit.weight")).alias("weight"),
        F.when(fitted, F.col("_fit.slope")).alias("slope"),
        known.cast("long").alias("history_months"),
    )
