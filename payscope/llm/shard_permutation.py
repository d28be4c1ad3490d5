"""Shuffle documents into shards of equal size by a computable permutation.

Documents are numbered in the order of their ids, and a Feistel network over
the numbers 0 to n - 1 permutes them: the position gives the shard and the slot
in it. The network works on pairs of digits to the bases ``a`` and ``b`` with
``a * b`` just above n. Positions of n or more are put through the network again
(cycle walking) until they fall below n. With the seed and n, anyone can
compute where a row number lies, without a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from payscope.session import stored

ROUNDS = 6


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The position, from 0 to ``n - 1``, of each row number below ``n``."""
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))

    def turn(state: Column, i: Column) -> Column:
        low, high = state["low"], state["high"]
        shift = F.xxhash64(F.when(i % 2 == 0, high).otherwise(low), i, F.lit(seed))
        return F.struct(
            F.when(i % 2 == 0, F.pmod(low + F.pmod(shift, F.lit(a)), F.lit(a))).otherwise(low).alias("low"),
            F.when(i % 2 == 1, F.pmod(high + F.pmod(shift, F.lit(b)), F.lit(b))).otherwise(high).alias("high"),
        )

    def network(x: Column) -> Column:
        digits = F.struct((x % a).cast("long").alias("low"), F.floor(x / a).cast("long").alias("high"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, turn, lambda s: s["high"] * a + s["low"])

    # fewer than a of the a * b positions lie outside, so a walk has fewer than
    # a steps, and long walks are out of reach: each step leaves with 1 - 1 / a
    steps = F.sequence(F.lit(1), F.lit(min(a, 64)))
    return F.aggregate(steps, network(number), lambda x, _: F.when(x < n, x).otherwise(network(x)))


def numbered(rows: DataFrame, order: list[str] | list[Column]) -> DataFrame:
    """``rows`` with ``row_number`` from 0 in the given order, without bringing
    them together: sorted ranges are stored, and their sizes give each range its
    first number."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_at", 33)
    sizes = ranges.groupBy(part.alias("_range")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    # one row per range of the sort
    return (
        ranges.withColumn("_range", part)
        .join(F.broadcast(first), "_range")
        .withColumn("row_number", F.col("_first") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_range", "_first", "_at")
    )


def shards(docs: DataFrame, count: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size``, ``checksum``, ``row_number``, ``shard`` and ``slot`` of every row.

    Shard sizes differ by one row at most; slots run from 0 without gaps. Rows
    with the same id are ordered by checksum and size; rows without an id come
    first. ``size`` is the text's UTF-8 bytes plus 1; null counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("checksum"),
    )
    rows = numbered(rows, ["id", "checksum", "size"])
    n = rows.count()
    return (
        rows.withColumn("_position", permuted(F.col("row_number"), n, seed))
        .withColumn("shard", (F.col("_position") % count).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / count).cast("long"))
        .drop("_position")
    )


def shard_report(docs: DataFrame) -> DataFrame:
    """Sixteen shards whose row counts are at most one apart."""
    return shards(docs, 16, seed=7).select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("checksum").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
