"""Joins in time that never pair all rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.operators.sequences import ntz_micros, null_safe_join


def followed_within(rows: DataFrame, events: DataFrame, keys: Sequence[str], ts: str, seconds: int, out: str) -> DataFrame:
    """``rows`` with ``out``: whether an event with the same keys comes later
    than the row, but at most ``seconds`` later. Null keys have no events.

    Time is cut into blocks as long as the span. An event of the same block
    that comes later is near enough, and one of the next block is later anyway. So
    the last event of a row's own block and the first of the next one decide,
    and a row is joined to one summary row, however many events its keys have.
    """
    width = seconds * 1_000_000
    block = F.floor(F.col("_t") / width)
    times = events.select(*keys, ntz_micros(ts).alias("_t"))
    own = times.select(*keys, block.alias("_block"), F.col("_t").alias("_own"), F.lit(None).cast("long").alias("_next"))
    following = times.select(*keys, (block - 1).alias("_block"), F.lit(None).cast("long").alias("_own"), F.col("_t").alias("_next"))
    summary = own.unionAll(following).groupBy(*keys, "_block").agg(F.max("_own").alias("_own"), F.min("_next").alias("_next"))
    timed = rows.withColumn("_t", ntz_micros(ts)).withColumn("_block", block)
    found = (F.col("_own") > F.col("_t")) | (F.col("_next") <= F.col("_t") + width)
    return (
        timed.join(summary, [*keys, "_block"], "left")
        .withColumn(out, F.coalesce(found, F.lit(False)))
        .select(*rows.columns, out)
    )


def latest_before(rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """``rows`` with the columns that ``history`` has beyond ``keys`` and ``at``,
    taken from its latest row before the row's own ``at``; null without one.

    ``history`` has one row per keys and time. Both sides are put in one order
    per key, so they should be summaries, such as one row per day.
    """
    values = [c for c in history.columns if c not in (*keys, at)]
    known = history.select(*keys, at, F.struct(at, *values).alias("_known"))
    wanted = rows.select(*keys, at).distinct().withColumn("_known", F.lit(None).cast(known.schema["_known"].dataType))
    earlier = Window.partitionBy(*keys).orderBy(F.col(at), F.col("_known").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    # at one time, the wanted row stands before the known one
    latest = wanted.unionByName(known).withColumn("_last", F.last("_known", ignorenulls=True).over(earlier)).where("_known is null")
    latest = latest.select(*keys, at, F.col(f"_last.{at}").alias(f"last_{at}"), *[F.col(f"_last.{v}").alias(v) for v in values])
    return null_safe_join(rows, latest, [*keys, at])
