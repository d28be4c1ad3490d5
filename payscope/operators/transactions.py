"""From raw feeds to the canonical USD transaction table.

Pay-ins and payouts arrive in different shapes. Both are mapped onto one
fact table with columns

    transaction_id, transaction_type, transaction_date, merchant_id,
    merchant_name, user_id, channel, transaction_time, status, amount_usd

where ``status`` is upper-cased and ``amount_usd`` is 0 for unsuccessful rows,
the raw amount for US dollars and the amount times the day's rate otherwise
(NULL without a rate). The rate join is a left equi-join on the upper-cased
currency and the rate day; a row that matches two rate rows appears twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.rules import BROAD, PAYOUT, is_success, ntz_literal

USD_AMOUNT = T.DecimalType(37, 16)

# The rate table has one row per currency and day, so it is bounded by the
# number of currencies times the calendar, independent of payment volume.
# It is broadcast only after checking its size on storage (the planner's
# estimate for a file scan, read from file sizes without running a job);
# above the bound the join is left to adaptive execution (sort-merge with
# skew splitting).
RATE_BROADCAST_MAX_BYTES = 64 * 1024 * 1024

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount_usd", USD_AMOUNT),
        T.StructField("transaction_date", T.DateType()),
    ]
)

FACT_COLUMNS = (
    "transaction_id",
    "transaction_type",
    "transaction_date",
    "merchant_id",
    "user_id",
    "channel",
    "transaction_time",
    "status",
    "amount_usd",
)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class DayRange:
    """Inclusive range of days, on business date or on creation date."""

    start: dt.date | None
    end: dt.date | None
    by: str = "business"

    @staticmethod
    def of(start, end, by: str = "business") -> "DayRange":
        return DayRange(
            as_date(start) if start is not None else None,
            as_date(end) if end is not None else None,
            by,
        )


def time_bounds(col: str, days: DayRange | None) -> Column | None:
    """Predicate on a raw timestamp column that Parquet can push down.

    ``date(ts) between a and b`` is rewritten as ``ts >= a and ts < b + 1``
    so the scan (and partition pruning) sees plain comparisons.
    """
    if days is None:
        return None
    cond = None
    if days.start is not None:
        lo = ntz_literal(dt.datetime.combine(days.start, dt.time()))
        cond = F.col(col) >= lo
    if days.end is not None:
        hi = ntz_literal(dt.datetime.combine(days.end + dt.timedelta(days=1), dt.time()))
        c = F.col(col) < hi
        cond = c if cond is None else cond & c
    return cond


def estimated_bytes(df: DataFrame) -> int:
    """The planner's size estimate of ``df``; for a scan of stored files it
    is the size of the files (scaled to the columns read), with no job run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def rate_lookup(rates: DataFrame, max_bytes: int = RATE_BROADCAST_MAX_BYTES) -> DataFrame:
    """Rates keyed by upper-cased currency and day, ready for the left join;
    broadcast when their stored size is within ``max_bytes``."""
    keyed = rates.select(
        F.upper("currency_code").alias("_rate_currency"),
        F.col("rate_date").alias("_rate_day"),
        F.col("to_usd_rate").alias("_rate"),
    )
    return F.broadcast(keyed) if estimated_bytes(keyed) <= max_bytes else keyed


def convert_to_usd(
    df: DataFrame,
    rates: DataFrame,
    amount: str,
    currency: str,
    rate_day: Column,
    carries_amount: Column,
    out: str = "amount_usd",
) -> DataFrame:
    """Add ``out``: 0 unless ``carries_amount``; USD as is; else amount x rate.

    ``rates`` is the output of :func:`rate_lookup`. Every row is kept (left
    join); an unknown or NULL currency, or a day without a rate, gives NULL.
    """
    keyed = df.withColumns({"_rate_currency": F.upper(currency), "_rate_day": rate_day})
    joined = keyed.join(rates, ["_rate_currency", "_rate_day"], "left")
    usd = (
        F.when(~carries_amount, F.lit(0))
        .when(F.col("_rate_currency") == "USD", F.col(amount))
        .otherwise(F.col(amount) * F.col("_rate"))
        .cast(USD_AMOUNT)
    )
    return joined.withColumn(out, usd).drop("_rate_currency", "_rate_day", "_rate")


def normalize_payins(raw: DataFrame, rates: DataFrame, days: DayRange | None = None, also: Sequence[Column] = ()) -> DataFrame:
    """Pay-in rows as facts: status from the main status, else the response code.

    Amounts count under the broad success policy and convert at the rate of
    the business day. ``also`` adds columns made from the raw row.
    """
    by_col = "busi_date" if days is None or days.by == "business" else "create_time"
    cond = time_bounds(by_col, days)
    src = raw if cond is None else raw.where(cond)
    status = F.upper(F.coalesce("channel_order_status", "payrespinfo_code"))
    base = src.select(
        F.col("trade_no").alias("transaction_id"),
        F.lit("payin").alias("transaction_type"),
        F.to_date("busi_date").alias("transaction_date"),
        F.col("merchant_no").alias("merchant_id"),
        "merchant_name",
        F.col("user_unique_identification").alias("user_id"),
        "channel",
        F.col("create_time").alias("transaction_time"),
        status.alias("status"),
        "pay_currency",
        "pay_amount",
        *also,
    )
    out = convert_to_usd(
        base,
        rates,
        "pay_amount",
        "pay_currency",
        F.col("transaction_date"),
        is_success(BROAD),
    )
    return out.drop("pay_currency", "pay_amount")


def normalize_payouts(raw: DataFrame, rates: DataFrame, days: DayRange | None = None, also: Sequence[Column] = ()) -> DataFrame:
    """Payout rows as facts: amounts count only when SUCCESS or PAID and
    convert at the rate of the creation day."""
    by_col = "busi_date" if days is None or days.by == "business" else "create_time"
    cond = time_bounds(by_col, days)
    src = raw if cond is None else raw.where(cond)
    base = src.select(
        "transaction_id",
        F.lit("payout").alias("transaction_type"),
        F.to_date("busi_date").alias("transaction_date"),
        F.col("merchant_no").alias("merchant_id"),
        "merchant_name",
        F.col("user_unique_identification").alias("user_id"),
        F.col("thirdparty_channel").alias("channel"),
        F.col("create_time").alias("transaction_time"),
        F.upper("transaction_status").alias("status"),
        "payout_currency",
        "amount",
        *also,
    )
    out = convert_to_usd(
        base,
        rates,
        "amount",
        "payout_currency",
        F.to_date("transaction_time"),
        is_success(PAYOUT),
    )
    return out.drop("payout_currency", "amount")


def unify_transactions(payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """Bag union of both directions; repeated raw rows stay."""
    return payins.unionByName(payouts)


def transactions(
    payins: DataFrame,
    payouts: DataFrame,
    rates: DataFrame,
    days: DayRange | None = None,
    with_names: bool = True,
) -> DataFrame:
    """The canonical fact table, optionally restricted to a day range.

    The range filter is applied to the raw timestamp columns before the rate
    join so that it reaches the Parquet scan.
    """
    lookup = rate_lookup(rates)
    tx = unify_transactions(
        normalize_payins(payins, lookup, days), normalize_payouts(payouts, lookup, days)
    )
    cols = list(FACT_COLUMNS)
    if with_names:
        cols.insert(4, "merchant_name")
    return tx.select(*cols)


def build_transactions(payins: DataFrame, payouts: DataFrame, rates: DataFrame) -> DataFrame:
    """All pay-ins and payouts as USD transactions (the nine fact columns)."""
    return transactions(payins, payouts, rates, with_names=False)


def write_transactions(tx: DataFrame, target: str, mode: str = "errorifexists", max_records_per_file: int = 5_000_000) -> None:
    """Store the fact table partitioned by business date.

    Partitioning by ``transaction_date`` lets every date-scoped report prune
    to the days it reads. Rows are rebalanced by date at run time: small days
    share a task and get one file each, a busy day is split over several.
    A rebuild goes to a new folder, so no day of an older build can remain.
    """
    (
        tx.hint("rebalance", F.col("transaction_date"))
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("transaction_date")
        .parquet(target)
    )


def read_stored_transactions(spark, path: str) -> DataFrame:
    """A fact table written by :func:`write_transactions` or the stream."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def scope_stored(tx: DataFrame, days: DayRange | None) -> DataFrame:
    """Restrict a stored fact table to a day range: business days prune
    ``transaction_date`` partitions, creation days filter the timestamp."""
    if days is None:
        return tx
    if days.by == "business":
        cond = F.lit(True)
        if days.start is not None:
            cond = cond & (F.col("transaction_date") >= F.lit(days.start))
        if days.end is not None:
            cond = cond & (F.col("transaction_date") <= F.lit(days.end))
        return tx.where(cond)
    return tx.where(time_bounds("transaction_time", days))


def normalize_flat_export(export: DataFrame, rates: DataFrame, days: DayRange | None = None) -> DataFrame:
    """The flat pay-in export as transactions.

    The export has no key and no direction; its rows are treated as pay-ins,
    gated by the broad policy and converted at the rate of the payment day.
    """
    cond = time_bounds("pay_time", days)
    src = export if cond is None else export.where(cond)
    base = src.select(
        F.lit("payin").alias("transaction_type"),
        F.to_date("pay_time").alias("transaction_date"),
        "merchant_id",
        "merchant_name",
        "user_id",
        "user_name",
        F.col("pay_channel").alias("channel"),
        F.col("pay_time").alias("transaction_time"),
        F.upper("status").alias("status"),
        "pay_currency",
        "pay_amount",
    )
    out = convert_to_usd(
        base,
        rate_lookup(rates),
        "pay_amount",
        "pay_currency",
        F.col("transaction_date"),
        is_success(BROAD),
    )
    return out.drop("pay_currency", "pay_amount")
