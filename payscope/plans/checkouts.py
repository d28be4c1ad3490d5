"""How attempts to pay end: why they fail, and whether users get through."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.rules import BROAD, is_success, ratio
from payscope.operators.time_joins import followed_within
from payscope.operators.transactions import DayRange, time_bounds

UNKNOWN = "UNKNOWN"


def payin_status() -> Column:
    return F.upper(F.coalesce("channel_order_status", "payrespinfo_code"))


def failure_reason() -> Column:
    """The response code of a failed pay-in. A missing code, and one that names
    a success, say nothing; then the order's status is the reason."""
    code = F.upper("payrespinfo_code")
    return F.coalesce(F.when(~is_success(BROAD, code), code), F.upper("channel_order_status"), F.lit(UNKNOWN))


def _rate_totals(rates: DataFrame) -> DataFrame:
    """One row per currency and day: the sum of its rates and how many it has,
    so that a payment is converted once for each without being repeated."""
    totals = rates.groupBy(F.upper("currency_code").alias("_currency"), F.col("rate_date").alias("_day"))
    return totals.agg(F.sum("to_usd_rate").cast("decimal(18,8)").alias("_rates"), F.count(F.lit(1)).alias("_matches"))


def merchant_failure_reasons(payins: DataFrame, rates: DataFrame, days: DayRange, recovery_hours: int = 24) -> DataFrame:
    """Per merchant and reason: failed pay-ins, their share of all failures and
    attempts, the users hit, failures after which the user paid the same
    merchant within a day, and the dollars of those that were not recovered."""
    inside = payins.where(time_bounds("busi_date", days)).select(
        F.col("merchant_no").alias("merchant_id"),
        F.col("user_unique_identification").alias("user_id"),
        "create_time",
        F.to_date("busi_date").alias("_day"),
        F.upper("pay_currency").alias("_currency"),
        "pay_amount",
        F.when(~is_success(BROAD, payin_status()), failure_reason()).alias("reason"),
    )
    attempts = inside.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_attempts"), F.count("reason").alias("_failures"))
    successes = payins.where(is_success(BROAD, payin_status()) & F.col("user_unique_identification").isNotNull()).select(
        F.col("merchant_no").alias("merchant_id"), F.col("user_unique_identification").alias("user_id"), "create_time"
    )
    failures = followed_within(
        inside.where("reason is not null"), successes, ["merchant_id", "user_id"], "create_time", recovery_hours * 3600, "_recovered"
    )
    amount = F.when(F.col("_currency") == "USD", F.col("pay_amount") * F.greatest(F.coalesce("_matches", F.lit(1)), F.lit(1)).cast("decimal(10,0)"))
    amount = amount.otherwise(F.col("pay_amount") * F.col("_rates")).cast("decimal(37,16)")
    failures = failures.join(_rate_totals(rates), ["_currency", "_day"], "left").withColumn("_usd", amount)
    # first per user, so that no task has to tell all users of a merchant apart
    users = failures.groupBy("merchant_id", "reason", "user_id").agg(
        F.count(F.lit(1)).alias("failed"),
        F.sum(F.col("_recovered").cast("long")).alias("recovered"),
        F.sum(F.when(~F.col("_recovered"), F.col("_usd"))).alias("lost"),
    )
    reasons = users.groupBy("merchant_id", "reason").agg(
        F.sum("failed").alias("failed_count"),
        F.count("user_id").alias("users"),
        F.sum("recovered").alias("recovered_count"),
        F.sum("lost").cast("double").alias("lost_volume_usd"),
    )
    return reasons.join(attempts, "merchant_id").select(
        "merchant_id",
        "reason",
        "failed_count",
        ratio(F.col("failed_count"), F.col("_failures"), 100.0).alias("failure_share"),
        ratio(F.col("failed_count"), F.col("_attempts"), 100.0).alias("attempt_share"),
        "users",
        "recovered_count",
        "lost_volume_usd",
    )


def merchant_checkout_funnel(payins: DataFrame, days: DayRange, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Per merchant: checkouts paid at the first try, after retries, or never.

    A checkout is a run of one user's orders with a merchant, each created at
    most ``pause`` after the one before. Deliveries of one order are one attempt,
    paid if any of them says so.
    """
    rows = payins.where(time_bounds("busi_date", days) & F.col("user_unique_identification").isNotNull())
    attempts = rows.groupBy(F.col("merchant_no").alias("merchant_id"), F.col("user_unique_identification").alias("user_id"), "trade_no").agg(
        F.min("create_time").alias("created"), F.max(is_success(BROAD, payin_status())).alias("paid")
    )
    # an order that is created just when the gap ends still belongs to the session
    gap = f"{int(pause.total_seconds() * 1_000_000)} microseconds"
    checkouts = attempts.groupBy("merchant_id", "user_id", F.session_window("created", gap)).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("paid").alias("paid"),
        (~F.min(F.struct("created", ~F.col("paid")))["col2"]).alias("at_once"),
    )
    count = lambda condition: F.sum(condition.cast("long"))
    users = checkouts.groupBy("merchant_id", "user_id").agg(
        F.count(F.lit(1)).alias("checkouts"),
        count(F.col("at_once")).alias("first_try_paid"),
        count(F.col("paid") & ~F.col("at_once")).alias("retry_paid"),
        count(~F.col("paid")).alias("abandoned"),
        F.sum("attempts").alias("attempts"),
    )
    totals = [F.sum(c).alias(c) for c in ("checkouts", "first_try_paid", "retry_paid", "abandoned", "attempts")]
    lost = count(F.col("abandoned") == F.col("checkouts")).alias("lost_users")
    return users.groupBy("merchant_id").agg(*totals, F.count(F.lit(1)).alias("users"), lost).select(
        "merchant_id",
        "checkouts",
        "first_try_paid",
        "retry_paid",
        "abandoned",
        ratio(F.col("first_try_paid") + F.col("retry_paid"), F.col("checkouts"), 100.0).alias("paid_rate"),
        ratio(F.col("attempts"), F.col("checkouts")).alias("mean_attempts"),
        "users",
        "lost_users",
    )
