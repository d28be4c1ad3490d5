"""What reports miss: payments that an export lacks, and payments without a rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.rules import BROAD, PAYOUT, is_success
from payscope.operators.time_joins import latest_before
from payscope.operators.transactions import DayRange, time_bounds

# A payment's columns in the export, and what they are in the raw feed.
EXPORTED = {
    "merchant_id": "merchant_no",
    "merchant_name": "merchant_name",
    "pay_currency": "pay_currency",
    "pay_amount": "pay_amount",
    "pay_time": "create_time",
    "pay_channel": "channel",
    "user_id": "user_unique_identification",
}


def reconcile_flat_export(export: DataFrame, payins: DataFrame, days: DayRange) -> DataFrame:
    """Per merchant and day: rows of the raw feed and of the export, and how
    many of each have no counterpart.

    Rows match when all exported columns agree, null with null, each with one
    other row at most. Grouping both sides by these columns counts copies
    instead of pairing them.
    """
    one, none = F.lit(1).alias("_raw"), F.lit(0).alias("_exported")
    raw = payins.where(time_bounds("create_time", days)).select(
        *[F.col(source).alias(name) for name, source in EXPORTED.items()],
        F.coalesce("channel_order_status", "payrespinfo_code").alias("status"),
        one,
        none,
    )
    exported = export.where(time_bounds("pay_time", days)).select(*EXPORTED, "status", F.lit(0).alias("_raw"), F.lit(1).alias("_exported"))
    copies = raw.unionByName(exported).groupBy(*EXPORTED, "status").agg(F.sum("_raw").alias("_raw"), F.sum("_exported").alias("_exported"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return copies.groupBy("merchant_id", F.to_date("pay_time").alias("day")).agg(
        F.sum("_raw").alias("raw_rows"),
        F.sum("_exported").alias("export_rows"),
        more("_raw", "_exported").alias("missing_rows"),
        more("_exported", "_raw").alias("unexpected_rows"),
    )


def _paid(raw: DataFrame, kind: str, status: Column, policy: tuple[str, ...], currency: str, amount: str, day: str) -> DataFrame:
    paid = raw.where(is_success(policy, status) & F.col(amount).isNotNull())
    return paid.groupBy(
        F.lit(kind).alias("transaction_type"), F.upper(currency).alias("currency"), F.to_date(day).alias("rate_day")
    ).agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(amount).alias("native_amount"))


def unconverted_volume(payins: DataFrame, payouts: DataFrame, rates: DataFrame) -> DataFrame:
    """Paid volume per direction, currency and day that has no exchange rate,
    valued at the currency's latest earlier rate.

    Payments are added up by currency and day before any rate is looked up, so
    only this small table meets the rates.
    """
    status = F.upper(F.coalesce("channel_order_status", "payrespinfo_code"))
    volumes = _paid(payins, "payin", status, BROAD, "pay_currency", "pay_amount", "busi_date").unionByName(
        _paid(payouts, "payout", F.upper("transaction_status"), PAYOUT, "payout_currency", "amount", "create_time")
    )
    means = rates.groupBy(F.upper("currency_code").alias("currency"), F.col("rate_date").alias("rate_day")).agg(
        F.avg(F.col("to_usd_rate").cast("double")).alias("rate")
    )
    missing = volumes.where("currency is null or currency != 'USD'").join(means, ["currency", "rate_day"], "left_anti")
    return latest_before(missing, means, ["currency"], "rate_day").select(
        "transaction_type",
        "currency",
        "rate_day",
        "transaction_count",
        F.col("native_amount").cast("decimal(38,8)").alias("native_amount"),
        F.col("last_rate_day").alias("last_rate_date"),
        (F.col("native_amount").cast("double") * F.col("rate")).alias("estimated_usd"),
    )
