"""Stored tables that are kept current part by part.

A table consists of parts (the days or hash buckets of its rows), each a folder of
Parquet files. Replacing some parts writes new folders and then one small
version file that says which folder each part now has. Readers see the table
before or after the change, never between, and a job that dies halfway
leaves the old version in place. One job at a time may write a table.

A version file also notes the last batch merged from each source. Sources
number their batches upwards, so a batch that arrives again is recognised.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payscope.sources.publish import file_system, published_versions, write_text_atomically

PART = "_part"


class PartedTable:
    """The table stored under ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def version(self) -> dict:
        """``parts`` (name to folder), ``merged`` (source to batch number) and ``settings``."""
        names = published_versions(self.spark, self.path)
        if not names:
            return {"number": 0, "parts": {}, "merged": {}, "settings": {}}
        lines = self.spark.read.text(f"{self.path}/_published/{names[-1]}").collect()
        return json.loads("\n".join(r.value for r in lines))

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """All rows, or those of the named parts."""
        folders = [f for name, f in self.version()["parts"].items() if parts is None or name in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def has_merged(self, source: str, number: int) -> bool:
        return self.version()["merged"].get(source, -1) >= number

    def replace(
        self,
        rows: DataFrame,
        part: Column,
        merged: tuple[str, int] | None = None,
        settings: dict | None = None,
        leave_out: set[str] | None = None,
    ) -> None:
        """Let ``rows`` take the place of the parts that they belong to, and of
        those named in ``leave_out``."""
        old, written = self.version(), f"{self.path}/data/{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.names, F.coalesce(part.cast("string"), F.lit("None")).alias(PART))
        # small parts become one file, large ones several
        rows.hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(written)
        fs, folder, _ = file_system(self.spark, written)
        new = {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(folder) if s.isDirectory()}
        version = {
            "number": old["number"] + 1,
            "parts": {name: path for name, path in old["parts"].items() if name not in (leave_out or ())}
            | {name.removeprefix(f"{PART}="): path for name, path in new.items()},
            "merged": old["merged"] | dict([merged] if merged else []),
            "settings": old["settings"] | (settings or {}),
        }
        write_text_atomically(self.spark, f"{self.path}/_published/{version['number']:012d}.json", json.dumps(version))
