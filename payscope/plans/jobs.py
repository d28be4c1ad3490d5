"""One entry point per report: ``name(spark, folder, **params) -> DataFrame``.

Each job reads the stored tables under ``folder`` (see
:mod:`payscope.sources.tables`), scopes the scan to the days the report
needs and returns the report as a lazy DataFrame. Parameters default to the
reporting day 2025-11-30 and month 2025-11 of the sample data.
"""

from __future__ import annotations

import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope import DEFAULT_AS_OF, DEFAULT_MONTH
from payscope.operators import dimensions, periods
from payscope.operators.calendar import add_months, month_bounds
from payscope.operators.transactions import (
    DayRange,
    as_date,
    build_transactions as _build,
    normalize_flat_export as normalize_export,
    read_stored_transactions,
    scope_stored,
    transactions,
    write_transactions,
)
from payscope.operators.upkeep import upsert
from payscope.plans import (
    checkouts,
    flat_export,
    merchant_features,
    merchant_review,
    monthly,
    overview,
    reconciliation,
    rollups,
    screening,
    series,
    signals,
    user_review,
    watchlists,
    weekly,
)
from payscope.session import shared_folder
from payscope.sources import feeds, publish
from payscope.sources.parted import PartedTable
from payscope.sources.tables import SCHEMAS, PaymentTables, read_table, table_path
from payscope.streaming.daily_kpis import daily_kpis, run_daily_kpi_stream
from payscope.streaming.rollups import refresh_from_feeds
from payscope.streaming.transactions import run_transaction_stream

GENERATED_AT = dt.datetime(2025, 12, 1, 0, 0, 0)


def _tables(spark: SparkSession, folder: str | PaymentTables) -> PaymentTables:
    return folder if isinstance(folder, PaymentTables) else PaymentTables(spark, folder)


# Name of the stored fact table (written by build_transactions or
# stream_transactions), which reports read if PaymentTables.stored names it.
FACT_TABLE = "transactions"


def _tx(t: PaymentTables, start=None, end=None, by="business", with_names=False) -> DataFrame:
    days = None if start is None and end is None else DayRange.of(start, end, by)
    if not with_names and FACT_TABLE in t.stored:
        return scope_stored(read_stored_transactions(t.spark, table_path(t.folder, FACT_TABLE)), days)
    return transactions(t.payins, t.payouts, t.rates, days, with_names)


# Names of stored dimension tables (written by derive_merchants / derive_users
# with a target), read if PaymentTables.stored names them.
MERCHANT_TABLE = "merchants"
USER_TABLE = "users"


def _merchants(t: PaymentTables) -> DataFrame:
    if MERCHANT_TABLE in t.stored:
        return read_table(t.spark, t.folder, MERCHANT_TABLE)
    return dimensions.derive_merchants(t.payins, t.payouts, t.attributes)


def _users(t: PaymentTables) -> DataFrame:
    if USER_TABLE in t.stored:
        return read_table(t.spark, t.folder, USER_TABLE)
    return dimensions.derive_users(t.payins, t.payouts)


def _first_seen(t: PaymentTables) -> DataFrame:
    """merchant_id -> first_day, from the stored dimension when there is one."""
    if MERCHANT_TABLE in t.stored:
        return _merchants(t).select("merchant_id", F.col("join_date").alias("first_day"))
    return dimensions.merchant_first_seen(t.payins, t.payouts)


def _names(t: PaymentTables) -> DataFrame:
    if MERCHANT_TABLE in t.stored:
        return _merchants(t).select("merchant_id", "merchant_name")
    return dimensions.merchant_names(t.payins, t.payouts)


def _days_before(as_of, n: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=n)


# ---------------------------------------------------------------- the fact table


def build_transactions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write all pay-ins and payouts as USD transactions to ``target``, by
    default a new folder under the session's shared folder, and return them."""
    t = _tables(spark, folder)
    target = target or feeds.fresh_folder(shared_folder(spark), "transactions")
    write_transactions(_build(t.payins, t.payouts, t.rates), target)
    return read_stored_transactions(spark, target)


def derive_merchants(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The merchant dimension; stored at ``target`` when given (reports read
    ``<folder>/merchants.parquet`` instead of re-aggregating history)."""
    t = _tables(spark, folder)
    dim = dimensions.derive_merchants(t.payins, t.payouts, t.attributes)
    if target is None:
        return dim
    dim.write.mode("overwrite").parquet(target)
    return t.spark.read.schema(SCHEMAS["merchants"]).parquet(target)


def derive_users(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The user dimension; stored at ``target`` when given."""
    t = _tables(spark, folder)
    dim = dimensions.derive_users(t.payins, t.payouts)
    if target is None:
        return dim
    dim.write.mode("overwrite").parquet(target)
    return t.spark.read.schema(SCHEMAS["users"]).parquet(target)


def resolve_report_period(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return periods.resolve_report_period(_tables(spark, folder).periods, as_date(as_of))


# ---------------------------------------------------------------- daily overview


def daily_channel_breakdown(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    day = as_date(as_of)
    tx = _tx(_tables(spark, folder), day, day, by="creation")
    return overview.daily_channel_breakdown(tx, day)


def daily_overview(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    day = as_date(as_of)
    t = _tables(spark, folder)
    tx = _tx(t, _days_before(day, 7), day, by="creation")
    return overview.daily_overview(tx, _first_seen(t), day)


def month_daily_overview(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    day = as_date(as_of)
    t = _tables(spark, folder)
    first = day.replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    tx = _tx(t, first, last, by="creation")
    return overview.month_daily_overview(tx, _first_seen(t), day)


def new_merchants_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return overview.new_merchants_by_day(_tx(_tables(spark, folder)))


def overview_board(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, generated_at: dt.datetime = GENERATED_AT
) -> DataFrame:
    day = as_date(as_of)
    t = _tables(spark, folder)
    # The resolved period is a single configuration row; its bounds become
    # literals so the transaction scan is pruned to the period.
    period = periods.resolve_report_period(t.periods, day).first()
    first, last = period["first_day"], period["last_day"]
    tx = _tx(t, first - dt.timedelta(days=7), last, by="creation")
    return overview.overview_board(
        tx, _first_seen(t), None, first, last, generated_at
    )


# ---------------------------------------------------------------- weekly rankings


def _weekly(spark, folder, as_of, report, days: int = 7):
    day = as_date(as_of)
    t = _tables(spark, folder)
    tx = _tx(t, _days_before(day, days), day, with_names=False)
    return report(tx, _names(t), day)


def top_merchants_by_volume(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _weekly(spark, folder, as_of, weekly.top_merchants_by_volume)


def top_merchants_by_count(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _weekly(spark, folder, as_of, weekly.top_merchants_by_count)


def new_top_merchants(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _weekly(spark, folder, as_of, weekly.new_top_merchants, days=1)


def consistent_top_merchants(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _weekly(spark, folder, as_of, weekly.consistent_top_merchants)


# ---------------------------------------------------------------- per-payment signals


def time_flags(spark: SparkSession, folder: str) -> DataFrame:
    return signals.time_flags(_tx(_tables(spark, folder), with_names=False))


def amount_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return signals.amount_patterns(_tx(_tables(spark, folder), with_names=False))


def trailing_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return signals.trailing_velocity(_tx(_tables(spark, folder), with_names=False))


def transaction_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return signals.transaction_cadence(_tx(_tables(spark, folder), with_names=False))


def high_frequency_days(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, threshold: int = 10) -> DataFrame:
    day = as_date(as_of)
    tx = _tx(_tables(spark, folder), _days_before(day, 30), day, with_names=False)
    return signals.high_frequency_days(tx, day, threshold=threshold)


# ---------------------------------------------------------------- merchant features


def _merchant_window(spark, folder, as_of, days: int) -> tuple[DataFrame, dt.date]:
    day = as_date(as_of)
    return _tx(_tables(spark, folder), _days_before(day, days), day, with_names=False), day


def large_payment_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, multiple: float = 3.0) -> DataFrame:
    tx, day = _merchant_window(spark, folder, as_of, 7)
    return merchant_features.large_payment_counts(tx, day, multiple)


def median_amount(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    tx, day = _merchant_window(spark, folder, as_of, 7)
    return merchant_features.median_amount(tx, day)


def merchant_flow_balance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    tx, day = _merchant_window(spark, folder, as_of, 30)
    return merchant_features.merchant_flow_balance(tx, day)


def merchant_lookback_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    tx, day = _merchant_window(spark, folder, as_of, 180)
    return merchant_features.merchant_lookback_metrics(tx, day)


def top_user_concentration(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    tx, day = _merchant_window(spark, folder, as_of, 30)
    return merchant_features.top_user_concentration(tx, day, k)


def merchant_monthly_stability(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 6) -> DataFrame:
    first, _ = month_bounds(month)
    tx = _tx(_tables(spark, folder), add_months(first, -months), first - dt.timedelta(days=1), with_names=False)
    return merchant_features.merchant_monthly_stability(tx, first, months)


def merchant_tenure(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, folder)
    return merchant_features.merchant_tenure(_merchants(t), as_date(as_of))


# ---------------------------------------------------------------- merchant investigation


def _investigation(spark, folder, as_of, merchants=None, days: int = merchant_review.LOOKBACK_DAYS, collation=None):
    day = as_date(as_of)
    t = _tables(spark, folder)
    tx = _tx(t, _days_before(day, days), day, with_names=False)
    return t, merchant_review.scope_merchants(tx, merchants, collation), day


def merchant_daily_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, merchants=None, collation=None) -> DataFrame:
    _, tx, day = _investigation(spark, folder, as_of, merchants, collation=collation)
    return merchant_review.merchant_daily_trends(merchant_review.merchant_day_base(tx, day), day)


def _merchant_dim(t: PaymentTables, merchants=None, collation=None) -> DataFrame:
    dim = _merchants(t)
    return merchant_review.scope_merchants(dim, merchants, collation)


def merchant_profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, merchants=None, collation=None) -> DataFrame:
    t, tx, day = _investigation(spark, folder, as_of, merchants, collation=collation)
    base = merchant_review.merchant_day_base(tx, day)
    return merchant_review.merchant_profile(_merchant_dim(t, merchants, collation), base, day)


def portfolio_profiles(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, tx, day = _investigation(spark, folder, as_of)
    base = merchant_review.merchant_day_base(tx, day)
    return merchant_review.portfolio_profiles(_merchant_dim(t), base, day)


def merchant_top_users(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, merchants=None, top: int = 20, collation=None) -> DataFrame:
    t, tx, day = _investigation(spark, folder, as_of, merchants, collation=collation)
    pairs = merchant_review.merchant_user_pairs(tx, day, paid_only=False)
    users = _users(t)
    return merchant_review.top_users(pairs, users, day, top, with_tier=True)


def portfolio_top_users(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    t, tx, day = _investigation(spark, folder, as_of)
    pairs = merchant_review.merchant_user_pairs(tx, day)
    users = _users(t)
    return merchant_review.top_users(pairs, users, day, top, with_tier=False)


def merchant_monthly_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, merchants=None, collation=None) -> DataFrame:
    _, tx, day = _investigation(spark, folder, as_of, merchants, collation=collation)
    return merchant_review.merchant_monthly_trends(tx, day)


def portfolio_monthly_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, tx, day = _investigation(spark, folder, as_of)
    return merchant_review.monthly_activity(tx, day)


def portfolio_daily_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, tx, day = _investigation(spark, folder, as_of, days=merchant_review.RECENT_DAYS)
    return merchant_review.portfolio_daily_trends(tx, day)


def merchant_risk_assessment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, merchants=None, collation=None) -> DataFrame:
    _, tx, day = _investigation(spark, folder, as_of, merchants, collation=collation)
    base = merchant_review.merchant_day_base(tx, day)
    return merchant_review.merchant_risk_assessment(base, tx, day)


def portfolio_risk_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, tx, day = _investigation(spark, folder, as_of)
    base = merchant_review.merchant_day_base(tx, day)
    return merchant_review.portfolio_risk_summary(base, tx, day)


# ---------------------------------------------------------------- user investigation


def _user_window(spark, folder, as_of, users=None, days: int = user_review.LOOKBACK_DAYS, collation=None):
    day = as_date(as_of)
    t = _tables(spark, folder)
    tx = _tx(t, _days_before(day, days), day, with_names=False)
    return t, user_review.scope_users(tx, users, collation), day


def user_profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, users=None, collation=None) -> DataFrame:
    t, tx, day = _user_window(spark, folder, as_of, users, collation=collation)
    dim = user_review.scope_users(_users(t), users, collation)
    return user_review.user_profile(dim, tx, day)


def user_daily_activity(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, users=None, collation=None) -> DataFrame:
    _, tx, day = _user_window(spark, folder, as_of, users, days=user_review.RECENT_DAYS, collation=collation)
    return user_review.user_daily_activity(tx, day)


def user_merchant_concentration(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, users=None, top: int = 10, collation=None) -> DataFrame:
    _, tx, day = _user_window(spark, folder, as_of, users, collation=collation)
    return user_review.user_merchant_concentration(tx, day, top)


def user_monthly_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, users=None, collation=None) -> DataFrame:
    _, tx, day = _user_window(spark, folder, as_of, users, collation=collation)
    return user_review.user_monthly_trends(tx, day)


def user_flagged_transactions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, users=None, collation=None) -> DataFrame:
    t, tx, day = _user_window(spark, folder, as_of, users, collation=collation)
    return user_review.user_flagged_transactions(tx, _merchant_dim(t), day)


def user_risk_assessment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, users=None, collation=None) -> DataFrame:
    t, tx, day = _user_window(spark, folder, as_of, users, collation=collation)
    return user_review.user_risk_assessment(tx, _merchant_dim(t), day)


# ---------------------------------------------------------------- monthly trends


def _monthly(spark, folder, month, months: int):
    first, last = month_bounds(month)
    t = _tables(spark, folder)
    tx = _tx(t, add_months(first, -months), last, with_names=False)
    return t, tx, first


def _growth_base(spark, folder, month, months: int = 6, top: int = 20) -> DataFrame:
    t, tx, first = _monthly(spark, folder, month, months)
    return monthly.merchant_growth_base(tx, _merchant_dim(t), first, months, top)


def monthly_top_merchants(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 6, top: int = 20) -> DataFrame:
    return monthly.monthly_top_merchants(_growth_base(spark, folder, month, months, top))


def abnormal_merchant_growth(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 6, top: int = 20) -> DataFrame:
    return monthly.abnormal_merchant_growth(_growth_base(spark, folder, month, months, top))


def volatile_merchants(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 6, top: int = 20) -> DataFrame:
    return monthly.volatile_merchants(_growth_base(spark, folder, month, months, top))


def merchant_rank_changes(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 6, top: int = 20) -> DataFrame:
    t, tx, first = _monthly(spark, folder, month, months)
    return monthly.merchant_rank_changes(tx, _merchant_dim(t), first, months, top)


def _channel_trends(spark, folder, month, months: int, top: int):
    t, tx, first = _monthly(spark, folder, month, months)
    return t, monthly.channel_trends(monthly.channel_base(tx, first, months, top))


def monthly_channel_trends(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 3, top: int = 20) -> DataFrame:
    t, trends = _channel_trends(spark, folder, month, months, top)
    return monthly.monthly_channel_trends(trends, _merchant_dim(t))


def monthly_channel_anomalies(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 3, top: int = 20) -> DataFrame:
    t, trends = _channel_trends(spark, folder, month, months, top)
    return monthly.monthly_channel_anomalies(trends, _merchant_dim(t))


def monthly_channel_health(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 3, top: int = 20) -> DataFrame:
    _, tx, first = _monthly(spark, folder, month, months)
    return monthly.monthly_channel_health(monthly.channel_base(tx, first, months, top))


# ---------------------------------------------------------------- flat export


def normalize_flat_export(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return normalize_export(t.export, t.rates)


def _export_week(spark, folder, as_of, days: int = flat_export.DAYS):
    day = as_date(as_of)
    t = _tables(spark, folder)
    rows = normalize_export(t.export, t.rates, DayRange.of(_days_before(day, days), day))
    return flat_export.week_successes(rows, day, days), day


def _channel_base(spark, folder, as_of, top: int):
    rows, day = _export_week(spark, folder, as_of)
    base = flat_export.channel_day_base(rows, flat_export.volume_cohort(rows, top))
    return base, flat_export.merchant_names(rows)


def channel_distribution(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    return flat_export.channel_distribution(*_channel_base(spark, folder, as_of, top))


def channel_anomalies(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    return flat_export.channel_anomalies(*_channel_base(spark, folder, as_of, top))


def channel_risk_summary(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, top: int = 20
) -> DataFrame:
    base, names = _channel_base(spark, folder, as_of, top)
    return flat_export.channel_risk_summary(base, names)


def daily_hash_sample(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, size: int = 10) -> DataFrame:
    rows, day = _export_week(spark, folder, as_of)
    return flat_export.daily_hash_sample(rows, day, size)


def audit_sample_summary(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, sample_size: int = 10, large_multiple: float = 3.0
) -> DataFrame:
    rows, day = _export_week(spark, folder, as_of)
    sample = flat_export.daily_hash_sample(rows, day, sample_size)
    return flat_export.audit_sample_summary(rows, sample, large_multiple)


def audit_sample_top_users(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, sample_size: int = 10, top: int = 20
) -> DataFrame:
    rows, day = _export_week(spark, folder, as_of)
    sample = flat_export.daily_hash_sample(rows, day, sample_size)
    return flat_export.audit_sample_top_users(rows, sample, top)


# ---------------------------------------------------------------- raw feeds and ingest


def payin_detail(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.payin_detail(read_table(spark, _tables(spark, folder).folder, "payin_orders", all_columns=True))


def payout_detail(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.payout_detail(read_table(spark, _tables(spark, folder).folder, "payout_orders", all_columns=True))


def check_raw_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return feeds.constraint_violations(
        {"payin_orders": t.payins, "payout_orders": t.payouts, "fx_rates": t.rates}
    )


def feed_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_load_summary(_tables(spark, folder).feed_lines)


def load_payin_feed_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load accepted files into the raw pay-in table under ``target`` (by default
    a new folder under the session's shared folder) and return that table. The
    rejected files are listed in a table beside it."""
    target = target or feeds.fresh_folder(shared_folder(spark), "payin_feeds")
    accepted, _ = feeds.load_payin_feed_files(_tables(spark, folder).feed_lines, target)
    return accepted


def rejected_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed file the loader rejects, with its first bad line and why."""
    return feeds.rejected_feed_files(feeds.parse_feed_lines(_tables(spark, folder).feed_lines))


def load_raw_feeds(
    spark: SparkSession, folder: str, target: str | None = None, prefix: str = "ods_", mode: str = "replace"
) -> DataFrame:
    """Write the feeds to ``target`` (by default a new folder under the
    session's shared folder) and return what was written."""
    target = target or feeds.fresh_folder(shared_folder(spark), "raw_feeds")
    return feeds.load_raw_feeds(spark, folder, target, prefix, mode)


def stream_transactions(
    spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Bring the streamed transaction table up to date and return it.

    Pass the same ``target`` and ``checkpoint`` to resume; by default a new
    pair is made under the session's shared folder.
    """
    if target is None:
        run = feeds.fresh_folder(shared_folder(spark), "stream_transactions")
        target, checkpoint = f"{run}/table", f"{run}/checkpoint"
    checkpoint = checkpoint or f"{target.rstrip('/')}_checkpoint"
    t = _tables(spark, folder)
    run_transaction_stream(
        spark, table_path(folder, "payin_orders"), table_path(folder, "payout_orders"), t.rates, target, checkpoint
    )
    return read_stored_transactions(spark, target)


def upsert_payin_orders(
    spark: SparkSession, folder: str, target: str | None = None, as_of=DEFAULT_AS_OF, recent_days: int | None = None
) -> DataFrame:
    """Merge the delivered pay-ins into a stored table with one current row per
    order, and return that table.

    A new table first takes in the history and then the last week. Later runs
    on the same ``target`` can merge the latest days alone (``recent_days``)."""
    t = _tables(spark, folder)
    table = PartedTable(spark, target or feeds.fresh_folder(shared_folder(spark), "payin_orders"), SCHEMAS["payin_orders"])
    recent = F.col("busi_date") >= F.lit(_days_before(as_of, recent_days or 7))
    for days in [recent] if recent_days else [~recent, recent]:
        upsert(table, t.payins.where(days), "trade_no", "update_time")
    return table.read()


def refresh_payment_rollup(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Add newly delivered payments to a stored table of activity per day,
    merchant and user, and return it. Pass the same ``target`` and
    ``checkpoint`` to go on from the last run."""
    if target is None:
        run = feeds.fresh_folder(shared_folder(spark), "payment_rollup")
        target, checkpoint = f"{run}/table", f"{run}/checkpoint"
    checkpoint = checkpoint or f"{target.rstrip('/')}_checkpoint"
    table, rates = PartedTable(spark, target, rollups.ROLLUP_SCHEMA), _tables(spark, folder).rates
    payins, payouts = table_path(folder, "payin_orders"), table_path(folder, "payout_orders")
    refresh_from_feeds(spark, payins, payouts, rates, rollups.payment_rollup(), table, checkpoint)
    return rollups.with_plain_amounts(table.read())


def stream_daily_kpis(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Bring the live figures per day and direction up to date and return them.
    Pass the same ``target`` and ``checkpoint`` to resume."""
    if target is None:
        run = feeds.fresh_folder(shared_folder(spark), "daily_kpis")
        target, checkpoint = f"{run}/table", f"{run}/checkpoint"
    checkpoint = checkpoint or f"{target.rstrip('/')}_checkpoint"
    rates = _tables(spark, folder).rates
    payins, payouts = table_path(folder, "payin_orders"), table_path(folder, "payout_orders")
    return daily_kpis(run_daily_kpi_stream(spark, payins, payouts, rates, target, checkpoint))


# ---------------------------------------------------------------- checkouts and gaps


def merchant_failure_reasons(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    t = _tables(spark, folder)
    return checkouts.merchant_failure_reasons(t.payins, t.rates, DayRange.of(_days_before(as_of, days), as_of))


def merchant_checkout_funnel(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180, pause_minutes: int = 30) -> DataFrame:
    payins = _tables(spark, folder).payins
    return checkouts.merchant_checkout_funnel(payins, DayRange.of(_days_before(as_of, days), as_of), dt.timedelta(minutes=pause_minutes))


def unconverted_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reconciliation.unconverted_volume(t.payins, t.payouts, t.rates)


def reconcile_flat_export(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    t = _tables(spark, folder)
    return reconciliation.reconcile_flat_export(t.export, t.payins, DayRange.of(_days_before(as_of, days - 1), as_of))


# ---------------------------------------------------------------- series


def merchant_seasonality(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return series.merchant_seasonality(_tx(_tables(spark, folder), None, as_of), as_date(as_of))


def merchant_volume_forecast(spark: SparkSession, folder: str, month=DEFAULT_MONTH, months: int = 12) -> DataFrame:
    """Volume expected in the month after ``month``."""
    first, last = month_bounds(month)
    return series.merchant_volume_forecast(_tx(_tables(spark, folder), add_months(first, 1 - months), last), first, months)


# ---------------------------------------------------------------- cases for review


def payment_anomaly_sample(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, size: int = 10) -> DataFrame:
    t = _tables(spark, folder)
    return screening.payment_anomaly_sample(t.payins, t.payouts, t.rates, as_date(as_of), size)


def blacklist_hits(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    t = _tables(spark, folder)
    tx = _tx(t, _days_before(as_of, days), as_of)
    return screening.blacklist_hits(t.payins, t.payouts, t.table("user_attributes"), t.table("blacklist"), tx, as_date(as_of))


def linked_users(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return screening.linked_users(t.payouts, t.table("user_attributes"))


# ---------------------------------------------------------------- dashboard watchlists


def merchant_watchlist(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, generated_at: dt.datetime = GENERATED_AT
) -> DataFrame:
    day = as_date(as_of)
    t = _tables(spark, folder)
    tx = _tx(t, _days_before(day, 180), day, with_names=False)
    return watchlists.merchant_watchlist(_merchant_dim(t), tx, day, generated_at)


def merchant_watchlist_flat(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, generated_at: dt.datetime = GENERATED_AT
) -> DataFrame:
    day = as_date(as_of)
    t = _tables(spark, folder)
    rows = normalize_export(t.export, t.rates, DayRange.of(None, day))
    return watchlists.merchant_watchlist_flat(rows, day, generated_at)


def user_watchlist(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, generated_at: dt.datetime = GENERATED_AT
) -> DataFrame:
    day = as_date(as_of)
    t = _tables(spark, folder)
    tx = _tx(t, _days_before(day, 180), day, with_names=False)
    return watchlists.user_watchlist(_users(t), tx, day, generated_at)


# ---------------------------------------------------------------- publishing

DASHBOARD_DATASETS = (
    "overview_board",
    "merchant_watchlist",
    "user_watchlist",
    "merchant_watchlist_flat",
    "daily_overview",
    "daily_channel_breakdown",
    "top_merchants_by_volume",
    "channel_risk_summary",
    "audit_sample_summary",
    "merchant_risk_assessment",
    "user_risk_assessment",
    "monthly_top_merchants",
    "monthly_channel_health",
)


def publish_dashboard_datasets(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    generated_at: dt.datetime = GENERATED_AT,
    datasets: tuple[str, ...] = DASHBOARD_DATASETS,
) -> DataFrame:
    """Refresh the dashboard datasets and report outputs as versioned tables
    under ``target`` (by default a new folder under the session's shared
    folder) and return what was published."""
    target = target or feeds.fresh_folder(shared_folder(spark), "dashboard")
    module = globals()
    dated = lambda job: {"generated_at": generated_at} if "generated_at" in inspect.signature(job).parameters else {}
    builders = {name: (lambda job=module[name]: job(spark, folder, **dated(job))) for name in datasets}
    return publish.publish_datasets(spark, builders, target, generated_at)
