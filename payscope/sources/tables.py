"""Typed reads of the stored raw feeds, rates and configuration tables.

Each table is read with an explicit schema so that identifiers such as
``"000037"`` stay text and amounts keep their declared decimal type. A table
is a Parquet file or a folder of Parquet files (typically partitioned by
business date), named ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 8)
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PAYIN_CORE = (
    ("busi_date", TS),
    ("trade_no", T.StringType()),
    ("merchant_no", T.StringType()),
    ("merchant_name", T.StringType()),
    ("user_unique_identification", T.StringType()),
    ("channel", T.StringType()),
    ("create_time", TS),
    ("channel_order_status", T.StringType()),
    ("payrespinfo_code", T.StringType()),
    ("pay_currency", T.StringType()),
    ("pay_amount", MONEY),
)

PAYIN_SCHEMA = _schema(
    *PAYIN_CORE,
    ("out_trade_no", T.StringType()),
    ("app_id", T.StringType()),
    ("method", T.StringType()),
    ("order_currency", T.StringType()),
    ("order_amount", MONEY),
    ("update_time", TS),
    ("region", T.StringType()),
)

PAYOUT_SCHEMA = _schema(
    ("busi_date", TS),
    ("transaction_id", T.StringType()),
    ("merchant_no", T.StringType()),
    ("merchant_name", T.StringType()),
    ("user_unique_identification", T.StringType()),
    ("thirdparty_channel", T.StringType()),
    ("create_time", TS),
    ("transaction_status", T.StringType()),
    ("payout_currency", T.StringType()),
    ("amount", MONEY),
    ("reference_id", T.StringType()),
    ("username", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("country", T.StringType()),
    ("arrival_amount", MONEY),
    ("update_time", TS),
    ("final_time", TS),
)

RATES_SCHEMA = _schema(
    ("currency_code", T.StringType()),
    ("to_usd_rate", MONEY),
    ("rate_date", T.DateType()),
)

PERIODS_SCHEMA = _schema(
    ("id", T.LongType()),
    ("first_day", T.DateType()),
    ("last_day", T.DateType()),
    ("updated_at", T.TimestampType()),
)

ATTRIBUTES_SCHEMA = _schema(
    ("merchant_no", T.StringType()),
    ("industry", T.StringType()),
    ("risk_level", T.StringType()),
    ("business_type", T.StringType()),
    ("registered_country", T.StringType()),
    ("onboarded_on", T.DateType()),
)

USER_ATTRIBUTES_SCHEMA = _schema(
    ("user_id", T.StringType()),
    ("user_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("risk_status", T.StringType()),
    ("country", T.StringType()),
)

BLACKLIST_SCHEMA = _schema(
    ("entry_id", T.LongType()),
    ("kind", T.StringType()),
    ("value", T.StringType()),
    ("reason", T.StringType()),
    ("listed_from", T.DateType()),
    ("listed_to", T.DateType()),
)

EXPORT_SCHEMA = _schema(
    ("merchant_id", T.StringType()),
    ("merchant_name", T.StringType()),
    ("status", T.StringType()),
    ("pay_currency", T.StringType()),
    ("pay_amount", MONEY),
    ("pay_time", TS),
    ("pay_channel", T.StringType()),
    ("user_id", T.StringType()),
    ("user_name", T.StringType()),
)

FEED_LINES_SCHEMA = _schema(
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)

MERCHANTS_SCHEMA = _schema(
    ("merchant_id", T.StringType()),
    ("merchant_name", T.StringType()),
    ("join_date", T.DateType()),
    ("status", T.StringType()),
    ("industry", T.StringType()),
    ("risk_level", T.StringType()),
    ("business_type", T.StringType()),
    ("registered_country", T.StringType()),
)

USERS_SCHEMA = _schema(
    ("user_id", T.StringType()),
    ("registration_date", T.DateType()),
    ("status", T.StringType()),
    ("user_name", T.StringType()),
    ("risk_status", T.StringType()),
)

SCHEMAS = {
    "payin_orders": PAYIN_SCHEMA,
    "payout_orders": PAYOUT_SCHEMA,
    "fx_rates": RATES_SCHEMA,
    "report_periods": PERIODS_SCHEMA,
    "merchant_attributes": ATTRIBUTES_SCHEMA,
    "user_attributes": USER_ATTRIBUTES_SCHEMA,
    "blacklist": BLACKLIST_SCHEMA,
    "payin_export": EXPORT_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "merchants": MERCHANTS_SCHEMA,
    "users": USERS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, all_columns: bool = False) -> DataFrame:
    """Typed scan of one stored table; columns and filters prune at the scan.
    With ``all_columns``, columns that the table has beyond the known ones
    follow these."""
    path, schema = table_path(folder, name), SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    if all_columns:
        more = [f for f in spark.read.parquet(path).schema if f.name not in schema.names]
        schema = T.StructType([*schema, *more])
    return spark.read.schema(schema).parquet(path)


@dataclass
class PaymentTables:
    """The stored inputs of one environment, read lazily by name.

    ``stored`` names derived tables of the folder (``transactions``,
    ``merchants``, ``users``) that reports shall read instead of deriving them
    from the raw feeds. They are only as fresh as their last build."""

    spark: SparkSession
    folder: str
    stored: tuple[str, ...] = ()
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def payins(self) -> DataFrame:
        return self.table("payin_orders")

    @property
    def payouts(self) -> DataFrame:
        return self.table("payout_orders")

    @property
    def rates(self) -> DataFrame:
        return self.table("fx_rates")

    @property
    def periods(self) -> DataFrame:
        return self.table("report_periods")

    @property
    def attributes(self) -> DataFrame:
        return self.table("merchant_attributes")

    @property
    def export(self) -> DataFrame:
        return self.table("payin_export")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")
