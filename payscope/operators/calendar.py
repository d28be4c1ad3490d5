"""Calendar spines and day-range filters that reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.rules import ntz_literal


def day_start(day: dt.date):
    return ntz_literal(dt.datetime.combine(day, dt.time()))


def in_creation_days(tx: DataFrame, start: dt.date, end: dt.date, col: str = "transaction_time") -> DataFrame:
    """Rows whose creation date lies in [start, end], as a timestamp range.

    ``ts >= start and ts < end + 1`` is equivalent to ``date(ts) between`` and,
    unlike a date cast, is pushed down to the Parquet scan.
    """
    return tx.where(
        (F.col(col) >= day_start(start)) & (F.col(col) < day_start(end + dt.timedelta(days=1)))
    )


def in_business_days(tx: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "transaction_date") -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return tx.where(cond)


def calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day of [start, end], built from the bounds alone."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name)
    )


def month_bounds(month: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of a month given as 'yyyy-MM' or any date in it."""
    if isinstance(month, str):
        month = dt.date.fromisoformat(month + "-01" if len(month) == 7 else month)
    first = month.replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    return first, last


def add_months(day: dt.date, n: int) -> dt.date:
    m = day.month - 1 + n
    y = day.year + m // 12
    return dt.date(y, m % 12 + 1, 1)
