"""Ranks, top-N cuts, shares of a group total and repeatable samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.rules import ratio


def _cols(cols: Sequence[str | Column] | str | None) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def rank_within(partition, metric: str | Column) -> Column:
    """Descending rank with ties sharing a rank and gaps after them.

    Callers rank aggregated rows (one per entity and period), never raw
    payments, so every window partition holds at most one row per entity.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.rank().over(Window.partitionBy(*_cols(partition)).orderBy(m.desc())).cast("long")


def share_of_total(partition, metric: str | Column, scale: float = 100.0) -> Column:
    """``100 * metric / sum(metric)`` within the partition; NULL at a zero total."""
    m = F.col(metric) if isinstance(metric, str) else metric
    total = F.sum(m).over(Window.partitionBy(*_cols(partition)))
    return ratio(m, total, scale)


def epoch_seconds(day) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to midnight of ``day``."""
    return F.unix_date(F.lit(day)).cast("long") * F.lit(86400)


def hash_sort_key(key: str | Column, day) -> Column:
    """``(crc32(key) + epoch seconds of day) mod 1,000,000``: a daily rotation
    of one fixed hash order, used for repeatable samples."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(k.cast("binary")) + epoch_seconds(day), F.lit(1_000_000)).cast("long")


def value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: a step of its
    logarithm, about 1.6% wide. It depends on the value alone, so a recomputed
    row always lands in the same range. NULL for NULL."""
    v = value.cast("double")
    step = F.floor(F.log1p(F.abs(v)) * 64).cast("long")
    return F.when(v < 0, -step).otherwise(step)


def value_ranks(df: DataFrame, partition: Sequence[str] | str | None, metric: str, out: str) -> DataFrame:
    """Descending rank (ties share it, gaps follow, NULLs last) of every
    distinct value of ``metric`` within ``partition``: one row per value.

    Rows are first counted per value, so ties cost nothing. The rank is one
    more than the rows in higher ranges of values plus those above the value
    in its own range, so no task sorts a whole partition.
    """
    keys = _cols(partition)
    lowest = F.lit(-(1 << 40))
    values = df.groupBy(*keys, metric).agg(F.count(F.lit(1)).alias("_n"))
    values = values.withColumn("_range", F.coalesce(value_range(F.col(metric)), lowest))
    higher = Window.partitionBy(*keys).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_n").alias("_all"))
    ranges = ranges.select(*keys, "_range", F.coalesce(F.sum("_all").over(higher), F.lit(0)).alias("_above"))
    inside = (
        Window.partitionBy(*keys, "_range").orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = values.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    rank = (F.col("_above") + F.col("_local") + 1).cast("long")
    return local.join(ranges, [*keys, "_range"]).select(*keys, metric, rank.alias(out))
