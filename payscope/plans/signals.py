"""Per-payment risk signals: time-of-day flags, amount patterns, velocity,
cadence and high-frequency days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.flags import amount_pattern, time_flag_columns
from payscope.functions.rules import is_success
from payscope.operators.calendar import in_business_days
from payscope.operators.sequences import gap_to_previous, null_safe_join, trailing_count


def time_flags(tx: DataFrame) -> DataFrame:
    """Off-hours (0-6h), business-hours (9-17h) and weekend flags per row."""
    return tx.select(
        "transaction_id", "transaction_type", "transaction_time", "transaction_date"
    ).withColumns(time_flag_columns())


def amount_patterns(tx: DataFrame) -> DataFrame:
    """Structuring / round-number band of every broad-success amount."""
    return tx.where(is_success("broad")).select(
        "transaction_id", "transaction_type", "amount_usd", amount_pattern("amount_usd").alias("pattern")
    )


def trailing_velocity(tx: DataFrame) -> DataFrame:
    """Broad successes of the same user, business day and direction in the
    hour up to each success (the row and same-instant rows included)."""
    ok = tx.where(is_success("broad")).select(
        "transaction_id", "transaction_type", "user_id", "transaction_date", "transaction_time"
    )
    counted = trailing_count(ok, ["user_id", "transaction_date", "transaction_type"])
    return counted.select("transaction_id", "transaction_type", "user_id", "transaction_time", "tx_last_hour")


def transaction_cadence(tx: DataFrame) -> DataFrame:
    """Minutes since the user's previous broad success that business day, and
    the user's successes with that merchant that day.

    The per-(user, merchant, day) count is aggregated first and joined back,
    so a hot user is split by the join instead of held in one window.
    """
    ok = tx.where(is_success("broad")).select(
        "transaction_id", "transaction_type", "user_id", "merchant_id", "transaction_date", "transaction_time"
    )
    keys = ["user_id", "merchant_id", "transaction_date"]
    per_pair = ok.groupBy(*keys).agg(F.count(F.lit(1)).alias("same_merchant_count"))
    gaps = gap_to_previous(
        ok, ["user_id", "transaction_date"], ["transaction_time", "transaction_type", "transaction_id"]
    )
    return null_safe_join(gaps, per_pair, keys).select(
        "transaction_id",
        "transaction_type",
        "user_id",
        "merchant_id",
        "transaction_time",
        "minutes_since_prev",
        "same_merchant_count",
    )


def high_frequency_days(tx: DataFrame, as_of: dt.date, days: int = 30, threshold: int = 10) -> DataFrame:
    """Per user with broad successes in [as_of-30, as_of]: the number of
    creation dates with more than ``threshold`` successes, and the busiest day."""
    ok = in_business_days(tx, as_of - dt.timedelta(days=days), as_of).where(is_success("broad"))
    daily = ok.groupBy("user_id", F.to_date("transaction_time").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return daily.groupBy("user_id").agg(
        F.count_if(F.col("_n") > threshold).alias("high_frequency_days"),
        F.max("_n").alias("max_daily_count"),
    )
