"""Live volume, success rate and duration per day and direction.

Both raw feeds are read as file streams. Every micro-batch is added up by day and
merged into a stored table of sums, which notes the batch in the same step. A
batch that is replayed after a crash is therefore not counted twice, and late
rows only change their own day, without a limit on how late they may be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.rules import BROAD, is_success, ratio
from payscope.operators.sequences import ntz_micros
from payscope.operators.transactions import normalize_payins, normalize_payouts, rate_lookup
from payscope.operators.upkeep import Rollup
from payscope.sources.parted import PartedTable
from payscope.sources.tables import PAYIN_SCHEMA, PAYOUT_SCHEMA
from payscope.streaming.rollups import merge_stream
from payscope.streaming.transactions import file_stream

SUMS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("success_count", T.LongType()),
        T.StructField("volume_usd", T.DecimalType(38, 16)),
        T.StructField("timed_count", T.LongType()),
        T.StructField("duration_micros", T.DecimalType(38, 0)),
    ]
)


def kpi_sums() -> Rollup:
    timed = is_success(BROAD) & F.col("end_time").isNotNull()
    duration = ntz_micros("end_time") - ntz_micros("transaction_time")
    sums = {
        "transaction_count": F.lit(1),
        "success_count": is_success(BROAD).cast("long"),
        "volume_usd": F.col("amount_usd"),
        "timed_count": timed.cast("long"),
        "duration_micros": F.when(timed, duration).cast("decimal(28,0)"),
    }
    return Rollup("transaction_date", ("transaction_type",), sums, {})


def daily_kpis(table: PartedTable) -> DataFrame:
    """The figures so far, one row per day and direction."""
    seconds = F.col("duration_micros").cast("double") / 1e6
    return table.read().select(
        "transaction_date",
        "transaction_type",
        "transaction_count",
        "success_count",
        ratio(F.col("success_count"), F.col("transaction_count"), 100.0).alias("success_rate"),
        F.col("volume_usd").cast("double").alias("volume_usd"),
        ratio(seconds, F.col("timed_count")).alias("avg_duration_seconds"),
    )


def run_daily_kpi_stream(
    spark: SparkSession,
    payins_path: str,
    payouts_path: str,
    rates: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> PartedTable:
    """Start (or resume) the stream into the table under ``target``, which
    :func:`daily_kpis` reads. With ``available_now`` it takes in everything
    present and stops; otherwise it goes on once a minute."""
    lookup, table = rate_lookup(rates), PartedTable(spark, target, SUMS_SCHEMA)
    payins = file_stream(spark, payins_path, PAYIN_SCHEMA, max_files)
    payouts = file_stream(spark, payouts_path, PAYOUT_SCHEMA, max_files)
    rows = normalize_payins(payins, lookup, also=[F.col("update_time").alias("end_time")]).unionByName(
        normalize_payouts(payouts, lookup, also=[F.col("final_time").alias("end_time")])
    )
    merge_stream(rows, kpi_sums(), table, "feeds", checkpoint, available_now)
    return table
