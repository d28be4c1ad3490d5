"""Publish report outputs as named, versioned Parquet tables for BI tools.

Each refresh writes every dataset to a new version folder
``<target>/<name>/v=<version>/`` and only then records the version in a
small manifest file ``<target>/_published/<version>.json``. A manifest is
written to a temporary name and renamed into place, so readers either see
the complete new version or the previous one, never a half-written table.
Old versions are left in place for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISH_SCHEMA = "dataset string, version string, path string, rows bigint, generated_at timestamp"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    fs, final, jvm = file_system(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish manifest {path}")


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """File names of the published versions, oldest first."""
    fs, folder, _ = file_system(spark, f"{root}/_published")
    if not fs.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))


def publish_datasets(
    spark: SparkSession,
    datasets: dict[str, Callable[[], DataFrame]],
    target: str,
    generated_at: dt.datetime,
    register_views: bool = True,
) -> DataFrame:
    """Write each dataset (built lazily by its callable) to a new version and
    publish the version; returns one row per dataset written. With
    ``register_views`` each published table is also a temporary view of the
    session under its dataset name, for SQL clients of the same session."""
    root = target.rstrip("/")
    names = published_versions(spark, root)
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    # the rising number, not the time, decides which version is the newest
    version = f"{number:012d}-{generated_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    written = []
    for name, build in datasets.items():
        path = f"{root}/{name}/v={version}"
        build().withColumn("refreshed_at", F.lit(generated_at).cast("timestamp")).write.mode(
            "errorifexists"
        ).parquet(path)
        rows = spark.read.parquet(path).count()
        written.append((name, version, path, rows, generated_at))
    manifest = {"version": version, "generated_at": generated_at.isoformat(), "datasets": {n: p for n, _, p, _, _ in written}}
    write_text_atomically(spark, f"{root}/_published/{version}.json", json.dumps(manifest))
    if register_views:
        for name, _, path, _, _ in written:
            spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.createDataFrame(written, PUBLISH_SCHEMA)


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The newest published version of dataset ``name``."""
    names = published_versions(spark, target.rstrip("/"))
    if not names:
        raise FileNotFoundError(f"nothing published under {target}")
    newest = f"{target.rstrip('/')}/_published/{names[-1]}"
    text = "\n".join(r.value for r in spark.read.text(newest).collect())
    return spark.read.parquet(json.loads(text)["datasets"][name])
