"""Time-of-day and amount-pattern flags used by the risk rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscope.functions.rules import ladder

# Structuring bands, checked in this order (first match wins): amounts just
# under reporting thresholds, then amounts near round 10k / 5k figures.
AMOUNT_BANDS = (
    (4990, 5010, "SENSITIVE_4999"),
    (9990, 10010, "SENSITIVE_9999"),
    (9900, 10100, "ROUND_NUMBER_10K"),
    (4900, 5100, "ROUND_NUMBER_5K"),
)


def off_hours(ts: str | Column = "transaction_time") -> Column:
    """Hour 0-6, i.e. 00:00:00 to 06:59:59."""
    return F.hour(ts).between(0, 6)


def business_hours(ts: str | Column = "transaction_time") -> Column:
    """Hour 9-17, i.e. 09:00:00 to 17:59:59."""
    return F.hour(ts).between(9, 17)


def weekend(day: str | Column = "transaction_date") -> Column:
    """Saturday or Sunday (Spark's dayofweek counts Sunday as 1)."""
    return F.dayofweek(day).isin(1, 7)


def time_flag_columns(ts: str = "transaction_time", day: str = "transaction_date") -> dict[str, Column]:
    return {
        "is_off_hours": off_hours(ts),
        "is_business_hours": business_hours(ts),
        "is_weekend": weekend(day),
    }


def in_band(amount: str | Column, low: float, high: float) -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a >= F.lit(low)) & (a <= F.lit(high))


def amount_pattern(amount: str | Column = "amount_usd") -> Column:
    """Structuring / round-number band of an amount; NULL is a normal amount.

    Rounding is half away from zero, so 2000.4 is a round thousand and 0 is
    one too.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    rounded = F.round(a, 0)
    rules = [(in_band(a, lo, hi), label) for lo, hi, label in AMOUNT_BANDS]
    rules += [
        ((rounded % 1000) == 0, "ROUND_THOUSAND"),
        ((rounded % 100) == 0, "ROUND_HUNDRED"),
    ]
    return ladder(rules, "NORMAL_AMOUNT")


def pattern_family(pattern: str | Column = "pattern") -> Column:
    """Coarse family of an amount pattern: sensitive, near-threshold, round, normal."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    return ladder(
        [
            (p.startswith("SENSITIVE"), "SENSITIVE_AMOUNT"),
            (p.startswith("ROUND_NUMBER"), "NEAR_THRESHOLD"),
            (p.isin("ROUND_THOUSAND", "ROUND_HUNDRED"), "ROUND_AMOUNT"),
        ],
        "NORMAL",
    )
