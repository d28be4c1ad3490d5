"""Cases for manual review: sampled anomalies, blacklisted and linked users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.rules import BROAD, PAYOUT, is_success
from payscope.operators.graph import connected_components
from payscope.operators.ranking import hash_sort_key
from payscope.operators.transactions import DayRange, normalize_payins, normalize_payouts, rate_lookup
from payscope.plans.checkouts import UNKNOWN, failure_reason, payin_status

EXTREME = "EXTREME_AMOUNT"


def payment_anomaly_sample(
    payins: DataFrame, payouts: DataFrame, rates: DataFrame, as_of: dt.date, size: int = 10, multiple: float = 3.0, mean_days: int = 7
) -> DataFrame:
    """Up to ``size`` payments of a day for every failure reason and direction,
    and of successes far above their merchant's mean. The choice depends on
    the payments' ids and the day alone, so it can be repeated."""
    week, lookup = DayRange(as_of - dt.timedelta(days=mean_days), as_of, by="creation"), rate_lookup(rates)
    failed_payin = F.when(~is_success(BROAD, payin_status()), failure_reason())
    payout_status = F.upper("transaction_status")
    failed_payout = F.when(~is_success(PAYOUT, payout_status), F.coalesce(payout_status, F.lit(UNKNOWN)))
    tx = normalize_payins(payins, lookup, week, [failed_payin.alias("stratum")]).unionByName(
        normalize_payouts(payouts, lookup, week, [failed_payout.alias("stratum")])
    )
    means = tx.where("stratum is null").groupBy("merchant_id").agg(F.avg(F.col("amount_usd").cast("double")).alias("_mean"))
    today = tx.where(F.to_date("transaction_time") == F.lit(as_of)).join(means, "merchant_id", "left")
    extreme = F.when(F.col("amount_usd").cast("double") > multiple * F.col("_mean"), EXTREME)
    cases = today.withColumn("stratum", F.coalesce("stratum", extreme)).where("stratum is not null")
    cases = cases.groupBy("transaction_type", "stratum", "transaction_id").agg(F.max(F.struct("amount_usd", "merchant_id", "user_id")).alias("_row"))
    sizes = cases.groupBy("transaction_type", "stratum").agg(F.count(F.lit(1)).alias("stratum_size"))
    order = Window.partitionBy("transaction_type", "stratum").orderBy("_key", "transaction_id")
    picked = cases.withColumn("_key", hash_sort_key("transaction_id", as_of)).withColumn("sample_rank", F.row_number().over(order))
    return picked.where(F.col("sample_rank") <= size).join(sizes, ["transaction_type", "stratum"]).select(
        "transaction_type",
        "stratum",
        "transaction_id",
        F.col("sample_rank").cast("long").alias("sample_rank"),
        "stratum_size",
        "_row.merchant_id",
        "_row.user_id",
        "_row.amount_usd",
    )


def _plain(value: str | Column) -> Column:
    """Without regard to case and outer white space; null if nothing is left."""
    value = F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))
    return F.when(value != "", value)


def _digits(value: str | Column) -> Column:
    value = F.regexp_replace(value, "[^0-9]", "")
    return F.when(value != "", value)


def contacts(payouts: DataFrame, attributes: DataFrame) -> DataFrame:
    """``user_id``, ``kind``, ``value``: the distinct e-mail addresses and phone
    numbers of every user, in a form that compares."""
    rows = payouts.select(F.col("user_unique_identification").alias("user_id"), "email", "phone")
    rows = rows.unionByName(attributes.select("user_id", "email", "phone")).where("user_id is not null")
    found = F.array(
        F.struct(F.lit("email").alias("kind"), _plain("email").alias("value")), F.struct(F.lit("phone").alias("kind"), _digits("phone").alias("value"))
    )
    return rows.select("user_id", F.inline(found)).where("value is not null").distinct()


def blacklist_hits(
    payins: DataFrame, payouts: DataFrame, attributes: DataFrame, blacklist: DataFrame, tx: DataFrame, as_of: dt.date
) -> DataFrame:
    """Every user of the feeds with each blacklist entry in force that names
    their id, an e-mail address or a phone number, and what they paid lately
    (``tx``)."""
    user = F.col("user_unique_identification").alias("user_id")
    users = payins.select(user).unionByName(payouts.select(user)).where("user_id is not null").distinct()
    known = contacts(payouts, attributes).join(users, "user_id", "left_semi")
    known = known.unionByName(users.select("user_id", F.lit("user_id").alias("kind"), _plain("user_id").alias("value")))
    kind = _plain("kind")
    value = F.when(kind == "phone", _digits("value")).otherwise(_plain("value"))
    in_force = (F.col("listed_from") <= F.lit(as_of)) & F.coalesce(F.col("listed_to") >= F.lit(as_of), F.lit(True))
    entries = blacklist.where(in_force).select("entry_id", kind.alias("kind"), value.alias("value"), "reason")
    hits = known.join(entries, ["kind", "value"]).select("user_id", "entry_id", "kind", "reason").distinct()
    paid = tx.where(is_success(BROAD)).join(hits.select("user_id").distinct(), "user_id", "left_semi")
    activity = paid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("success_count"), F.sum("amount_usd").cast("double").alias("volume_usd"), F.max("transaction_date").alias("last_date")
    )
    return hits.join(activity, "user_id", "left").select(
        "user_id", "entry_id", "kind", "reason", F.coalesce("success_count", F.lit(0)).cast("long").alias("success_count"), "volume_usd", "last_date"
    )


def linked_users(payouts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Accounts that share an e-mail address or phone number, in groups of all
    that reach one another. Each account is linked to the smallest one with the
    same contact, so a contact of many accounts costs one link for each."""
    known = contacts(payouts, attributes)
    shared = known.groupBy("kind", "value").agg(F.min("user_id").alias("_first"), F.max("user_id").alias("_last")).where("_first < _last")
    members = known.join(shared, ["kind", "value"])
    groups = connected_components(members.select(F.col("_first").alias("a"), F.col("user_id").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    own = members.groupBy("user_id").agg(F.count(F.lit(1)).alias("shared_contacts"))
    return (
        own.join(groups, own.user_id == groups.node)
        .join(sizes, "component")
        .select("user_id", F.col("component").alias("group_id"), "group_size", "shared_contacts")
    )
