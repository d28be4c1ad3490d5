"""Keep the USD transaction table current as raw feed rows arrive.

The raw pay-in and payout tables are read as file streams (each new Parquet
file is a batch of appended rows); rates are a static table joined to every
micro-batch. The sink is a Parquet table with a checkpoint, so a restarted
job resumes from the last committed input files: no row is lost or written
twice, and repeated raw rows keep their multiplicity. Rows that arrive late
(an earlier business date than rows already processed) need no special
handling, because every row is converted on its own and nothing is
aggregated across rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.transactions import FACT_COLUMNS, normalize_payins, normalize_payouts, rate_lookup
from payscope.sources.tables import PAYIN_SCHEMA, PAYOUT_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A Parquet file stream of ``path``: a folder of files (new files are new
    rows) or a single file, streamed from its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def transaction_stream(spark: SparkSession, payins_path: str, payouts_path: str, rates: DataFrame, max_files: int | None = None) -> DataFrame:
    """Streaming DataFrame of converted transactions from both raw feeds."""
    payins = file_stream(spark, payins_path, PAYIN_SCHEMA, max_files)
    payouts = file_stream(spark, payouts_path, PAYOUT_SCHEMA, max_files)
    lookup = rate_lookup(rates)
    both = normalize_payins(payins, lookup).unionByName(normalize_payouts(payouts, lookup))
    return both.select(*FACT_COLUMNS)


def run_transaction_stream(
    spark: SparkSession,
    payins_path: str,
    payouts_path: str,
    rates: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
):
    """Start (or resume) the stream into ``target``, partitioned by business
    date like the batch-built fact table, so reports can read it directly.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the returned query handle is live.
    """
    writer = (
        transaction_stream(spark, payins_path, payouts_path, rates, max_files)
        .writeStream.format("parquet")
        .partitionBy("transaction_date")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(target)
    if available_now:
        query.awaitTermination()
    return query
