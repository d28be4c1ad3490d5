"""Merchant and user dimensions derived from the raw feeds.

First-seen dates need the whole history, so dimensions are derived from the
raw feeds before any date or entity filter; only the two or three columns
they need are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.functions.rules import ladder


def _merchant_rows(payins: DataFrame, payouts: DataFrame) -> DataFrame:
    cols = ["merchant_no", "merchant_name", "create_time"]
    return payins.select(*cols).unionByName(payouts.select(*cols))


def merchant_first_seen(payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """merchant_id, first_time, first_day: the earliest creation time, any status."""
    rows = payins.select("merchant_no", "create_time").unionByName(
        payouts.select("merchant_no", "create_time")
    )
    return (
        rows.groupBy(F.col("merchant_no").alias("merchant_id"))
        .agg(F.min("create_time").alias("first_time"))
        .withColumn("first_day", F.to_date("first_time"))
    )


def normalize_attributes(attributes: DataFrame) -> DataFrame:
    """Attribute table keyed by merchant_id; prior risk trimmed and lower-cased."""
    return attributes.select(
        F.col("merchant_no").alias("merchant_id"),
        "industry",
        F.lower(F.trim("risk_level")).alias("risk_level"),
        "business_type",
        "registered_country",
    )


def derive_merchants(
    payins: DataFrame, payouts: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """One row per merchant id across both feeds.

    merchant_name is the greatest non-NULL name, join_date the first creation
    date (any status), status is always 'active'. Attributes come from the
    optional master-data table and are NULL without a match.
    """
    base = (
        _merchant_rows(payins, payouts)
        .groupBy(F.col("merchant_no").alias("merchant_id"))
        .agg(
            F.max("merchant_name").alias("merchant_name"),
            F.to_date(F.min("create_time")).alias("join_date"),
        )
        .withColumn("status", F.lit("active"))
    )
    attr_cols = ["industry", "risk_level", "business_type", "registered_country"]
    if attributes is None:
        return base.withColumns({c: F.lit(None).cast("string") for c in attr_cols})
    return base.join(normalize_attributes(attributes), "merchant_id", "left").select(
        "merchant_id", "merchant_name", "join_date", "status", *attr_cols
    )


def derive_users(payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """One row per user id as given (case and spaces count), NULL included."""
    rows = payins.select("user_unique_identification", "create_time").unionByName(
        payouts.select("user_unique_identification", "create_time")
    )
    return (
        rows.groupBy(F.col("user_unique_identification").alias("user_id"))
        .agg(F.to_date(F.min("create_time")).alias("registration_date"))
        .withColumns(
            {
                "status": F.lit("active"),
                "user_name": F.lit(None).cast("string"),
                "risk_status": F.lit(None).cast("string"),
            }
        )
    )


def risk_class(risk: str | Column = "risk_level") -> Column:
    """Prior-risk class from a free-text risk level."""
    r = F.lower(F.trim(F.col(risk) if isinstance(risk, str) else risk))
    return ladder(
        [(r == "high", "HIGH_RISK"), (r == "medium", "MEDIUM_RISK"), (r == "low", "LOW_RISK")],
        "UNKNOWN_RISK",
    )


def entity_tenure(
    dim: DataFrame, as_of: dt.date, since: str = "join_date", risk: str | None = "risk_level"
) -> DataFrame:
    """Age in days and months (days / 30), new (< 30 days) or existing, risk class."""
    age = F.datediff(F.lit(as_of), F.col(since)).cast("long")
    out = dim.withColumns(
        {
            "age_days": age,
            "age_months": age.cast("double") / F.lit(30.0),
            "category": F.when(age < 30, "NEW_USER").otherwise("EXISTING_USER"),
        }
    )
    rc = risk_class(risk) if risk else F.lit("UNKNOWN_RISK")
    return out.withColumn("risk_class", rc)


def merchant_names(payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """merchant_id -> greatest non-NULL raw name over both feeds."""
    return (
        _merchant_rows(payins, payouts)
        .groupBy(F.col("merchant_no").alias("merchant_id"))
        .agg(F.max("merchant_name").alias("merchant_name"))
    )


MERCHANT_ATTRIBUTES = ("industry", "risk_level", "business_type", "registered_country")


def merge_merchant_dimension(
    stored: DataFrame, payins: DataFrame, payouts: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Fold newly arrived raw rows into a stored merchant dimension.

    Names take the greatest and join dates the earliest value over both, so
    the result equals deriving the dimension from all rows at once, while
    only the new rows are scanned. Attributes come from ``attributes`` when
    given, else they are carried over from the stored rows.
    """
    cols = ["merchant_id", "merchant_name", "join_date"]
    new = derive_merchants(payins, payouts).select(*cols)
    merged = (
        stored.select(*cols)
        .unionByName(new)
        .groupBy("merchant_id")
        .agg(F.max("merchant_name").alias("merchant_name"), F.min("join_date").alias("join_date"))
        .withColumn("status", F.lit("active"))
    )
    if attributes is not None:
        extra = normalize_attributes(attributes)
    else:
        extra = stored.select("merchant_id", *MERCHANT_ATTRIBUTES)
    return merged.join(extra, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "join_date", "status", *MERCHANT_ATTRIBUTES
    )


def merge_user_dimension(stored: DataFrame, payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """Fold newly arrived raw rows into a stored user dimension (earliest
    registration date wins; the NULL user stays one row)."""
    new = derive_users(payins, payouts).select("user_id", "registration_date")
    return (
        stored.select("user_id", "registration_date")
        .unionByName(new)
        .groupBy("user_id")
        .agg(F.min("registration_date").alias("registration_date"))
        .withColumns(
            {
                "status": F.lit("active"),
                "user_name": F.lit(None).cast("string"),
                "risk_status": F.lit(None).cast("string"),
            }
        )
    )
