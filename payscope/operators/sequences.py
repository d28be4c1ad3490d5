"""Per-entity sequences of payments: sliding counts, gaps and exact medians.

These operators avoid one window partition per (possibly hot) entity: rows are
counted per distinct time or value and then split by time bucket or value
range, so a window partition never has to hold all of one entity's payments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.rules import ntz_literal
from payscope.operators.ranking import value_range


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, computed
    without the session time zone (so no daylight-saving shifts)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), c)


def _micros(ts: str) -> Column:
    return ntz_micros(ts)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other (a NULL user is one group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def trailing_count(
    df: DataFrame, keys: Sequence[str], ts: str = "transaction_time", seconds: int = 3600, out: str = "tx_last_hour"
) -> DataFrame:
    """Count of rows with the same keys whose time lies in [t - seconds, t].

    The row itself and rows at the same instant are included. Rows are first
    counted per distinct time, so a very frequent user costs at most one point
    per time unit. Each point is placed in its time bucket (bucket width = the
    window) and copied once, as context only, into the next bucket; a range
    window per (keys, bucket) then sees every point it needs.
    """
    width = seconds * 1_000_000
    timed = df.withColumn("_t", _micros(ts))
    points = timed.groupBy(*keys, "_t").agg(F.count(F.lit(1)).alias("_n"))
    both = points.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(width)) + F.col("_copy")
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy("_t").rangeBetween(-width, 0)
    counted = both.withColumn(out, F.sum("_n").over(w)).where("_copy = 0").select(*keys, "_t", out)
    return null_safe_join(timed, counted, [*keys, "_t"]).drop("_t")


def gap_to_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str = "transaction_time",
    out: str = "minutes_since_prev",
    block_seconds: int = 300,
) -> DataFrame:
    """Whole minutes (truncated) since the previous row of the same keys.

    Rows are ordered by ``order`` (ties broken by the later columns). The
    previous row is found inside the row's time block (``block_seconds``
    wide). Then the first rows of all blocks meet, each with the time of its
    block's last row, and take that of the nearest earlier block; all other rows
    stay apart by block, so no window holds all rows of very frequent keys.
    NULL for the first row of the keys.
    """
    t = _micros(ts)
    base = df.withColumns({"_t": t, "_bucket": F.floor(t / F.lit(block_seconds * 1_000_000))})
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = base.withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    base = base.withColumn("_near", F.when(F.col("_first"), F.last("_t").over(whole)).otherwise(F.lag("_t").over(w)))
    apart = F.when(~F.col("_first"), F.coalesce("_bucket", F.lit(-1)))
    earlier = F.lag("_near").over(Window.partitionBy(*keys, apart).orderBy("_bucket"))
    prev = F.when(F.col("_first"), earlier).otherwise(F.col("_near"))
    minutes = F.floor((F.col("_t") - prev) / F.lit(60_000_000)).cast("long")
    return base.withColumn(out, minutes).drop("_t", "_bucket", "_first", "_near")


def exact_median(df: DataFrame, key: str, value: str, out: str = "median", rows_col: str = "rows") -> DataFrame:
    """Exact median of ``value`` per ``key`` with NULLs as the lowest positions.

    With n rows ordered ascending (NULLs first): n odd gives the value at
    position (n+1)/2; n even the mean of the non-NULL values at n/2 and n/2+1.

    Rows are counted per distinct value, and these per range of values
    (:func:`payscope.operators.ranking.value_range`). The counts tell which
    one or two ranges hold the middle; only their values are put in order.
    """
    values = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    values = values.withColumn("_range", F.coalesce(value_range(F.col(value)), F.lit(-(1 << 40))))
    upto = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = values.groupBy(key, "_range").agg(F.sum("_n").alias("_in"))
    ranges = ranges.withColumns(
        {"_upto": F.sum("_in").over(upto), rows_col: F.sum("_in").over(Window.partitionBy(key))}
    )
    n = F.col(rows_col)
    ranges = ranges.withColumns(
        {"_before": F.col("_upto") - F.col("_in"), "_lo": F.floor((n + 1) / 2), "_hi": F.floor(n / 2) + 1}
    ).where("_before < _hi and _lo <= _upto")
    middle = null_safe_join(values, ranges.drop("_in", "_upto"), [key, "_range"])
    inside = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("_n").over(inside)
    placed = middle.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)
    at = lambda pos: F.max(F.when(F.col(pos).between(F.col("_first"), F.col("_last")), F.col(value).cast("double")))
    picked = placed.groupBy(key).agg(F.max(rows_col).alias(rows_col), at("_lo").alias("_a"), at("_hi").alias("_b"))
    a, b = F.col("_a"), F.col("_b")
    return picked.select(key, rows_col, F.coalesce((a + b) / F.lit(2.0), a, b).alias(out))
