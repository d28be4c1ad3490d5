"""Keep stored rollups current from streams of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.transactions import normalize_payins, normalize_payouts, rate_lookup
from payscope.operators.upkeep import Rollup
from payscope.sources.parted import PartedTable
from payscope.sources.tables import PAYIN_SCHEMA, PAYOUT_SCHEMA
from payscope.streaming.transactions import file_stream


def merge_stream(rows: DataFrame, rollup: Rollup, table: PartedTable, source: str, checkpoint: str, available_now: bool = True):
    """Merge every micro-batch of ``rows`` into the table, which notes the
    batch in the same step: one that is replayed after a crash counts once.
    With ``available_now`` the stream takes in everything present and stops;
    otherwise it goes on once a minute."""
    merge = lambda batch, number: rollup.merge(table, batch, source, number)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def refresh_from_feeds(
    spark: SparkSession,
    payins_path: str,
    payouts_path: str,
    rates: DataFrame,
    rollup: Rollup,
    table: PartedTable,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Merge what each feed has delivered since the last call, one feed after
    the other. A batch of either rewrites only the days that it has rows for."""
    lookup = rate_lookup(rates)
    for name, path, schema, normalize in (
        ("payins", payins_path, PAYIN_SCHEMA, normalize_payins),
        ("payouts", payouts_path, PAYOUT_SCHEMA, normalize_payouts),
    ):
        rows = normalize(file_stream(spark, path, schema, max_files), lookup)
        merge_stream(rows, rollup, table, name, f"{checkpoint}/{name}")
