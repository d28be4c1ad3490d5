"""Merge new rows into stored tables instead of building them anew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.transactions import estimated_bytes
from payscope.sources.parted import PartedTable

BUCKET_BYTES = 256 * 1024 * 1024


def newest_rows(rows: DataFrame, key: str, changed: str) -> DataFrame:
    """One row per ``key``: the one with the latest ``changed``, null being the
    earliest. Among rows of the same time the greatest by all other columns is
    taken, so the choice depends neither on order nor on how rows arrive."""
    whole = F.struct(changed, *[c for c in rows.columns if c not in (key, changed)])
    return rows.groupBy(key).agg(F.max(whole).alias("_row")).select(key, "_row.*").select(*rows.columns)


def upsert(table: PartedTable, batch: DataFrame, key: str, changed: str) -> None:
    """Merge ``batch`` into a table with one row per ``key``, rewriting only the
    hash buckets that hold its keys. A batch merged again changes nothing.

    The number of buckets follows the size of the first batch and then stays."""
    version = table.version()
    buckets = version["settings"].get("buckets") or max(8, estimated_bytes(batch) // BUCKET_BYTES)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    rows = batch.select(*table.schema.names)
    if version["parts"]:
        # at most one name per bucket
        touched = {str(r[0]) for r in batch.select(bucket).distinct().collect()}
        rows = table.read(touched).unionByName(rows)
        empty = not touched
    else:
        empty = batch.isEmpty()
    if not empty:
        table.replace(newest_rows(rows, key, changed), bucket, settings={"buckets": buckets})


@dataclass(frozen=True)
class Rollup:
    """Counts, sums and maxima per key, stored by day.

    ``sums`` and ``maxima`` name the measures and say how to take them from new
    rows. Stored measures merge with those of later rows, so a batch costs the
    days that it touches, however old they are."""

    day: str
    keys: tuple[str, ...]
    sums: dict[str, Column]
    maxima: dict[str, Column]

    def of(self, rows: DataFrame) -> DataFrame:
        measures = [F.sum(c).alias(n) for n, c in self.sums.items()] + [F.max(c).alias(n) for n, c in self.maxima.items()]
        return rows.groupBy(self.day, *self.keys).agg(*measures)

    def merge(self, table: PartedTable, rows: DataFrame, source: str, number: int) -> None:
        """Add the rows of a source's batch, unless they were added before."""
        if table.has_merged(source, number):
            return
        # at most one name per calendar day
        days = {str(r[0]) for r in rows.select(self.day).distinct().collect()}
        if not days:
            return
        both = table.read(days).unionByName(self.of(rows))
        merged = [F.sum(n).alias(n) for n in self.sums] + [F.max(n).alias(n) for n in self.maxima]
        types = {f.name: f.dataType for f in table.schema}
        both = both.groupBy(self.day, *self.keys).agg(*merged).select(*(F.col(n).cast(t) for n, t in types.items()))
        table.replace(both, F.col(self.day), (source, number))
