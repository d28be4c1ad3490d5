"""The stored day table of merchant-user activity that reports can start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.functions.flags import off_hours
from payscope.functions.rules import BROAD, is_success
from payscope.operators.upkeep import Rollup

KEYS = ("transaction_type", "merchant_id", "user_id")
VOLUMES = ("volume_usd", "paid_volume_usd", "max_amount_usd")
ROLLUP_SCHEMA = T.StructType(
    [T.StructField("transaction_date", T.DateType())]
    + [T.StructField(name, T.StringType()) for name in KEYS]
    + [
        T.StructField(name, T.DecimalType(38, 16) if name in VOLUMES else T.LongType())
        for name in ("transaction_count", "success_count", "volume_usd", "off_hours_count", "paid_count", "paid_volume_usd", "max_amount_usd")
    ]
)


def payment_rollup() -> Rollup:
    """Strict successes are counted apart from all payments that were paid."""
    strict, paid, amount = is_success(), is_success(BROAD), F.col("amount_usd")
    sums = {
        "transaction_count": F.lit(1),
        "success_count": strict.cast("long"),
        "volume_usd": F.when(strict, amount),
        "off_hours_count": (strict & off_hours()).cast("long"),
        "paid_count": paid.cast("long"),
        "paid_volume_usd": F.when(paid, amount),
    }
    return Rollup("transaction_date", KEYS, sums, {"max_amount_usd": F.when(paid, amount)})


def with_plain_amounts(stored: DataFrame) -> DataFrame:
    """Sums are stored exactly; reports take them as doubles."""
    return stored.withColumns({name: F.col(name).cast("double") for name in VOLUMES})
