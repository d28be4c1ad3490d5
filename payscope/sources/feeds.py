"""Raw feed handling: detail projections, constraint checks, CSV feed
parsing and loading of the raw tables.

CSV feed files arrive as text lines (one row per line with its file name and
1-based line number), so parsing, validation and loading all run as Spark
jobs over the lines: a file is accepted or rejected as a whole by a
per-file aggregate joined back to its lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.sources.tables import MONEY, PAYIN_CORE, TS, read_table, table_path

# --------------------------------------------------------------- detail layouts

# Pay-in detail layout, in output order, with the type of each column.
PAYIN_DETAIL = (
    ("busi_date", TS), ("trade_no", T.StringType()), ("out_trade_no", T.StringType()),
    ("merchant_no", T.StringType()), ("merchant_name", T.StringType()), ("app_id", T.StringType()),
    ("app_name", T.StringType()), ("method", T.StringType()), ("channel", T.StringType()),
    ("order_currency", T.StringType()), ("order_amount", MONEY), ("pay_currency", T.StringType()),
    ("pay_amount", MONEY), ("settle_currency", T.StringType()), ("settle_amount", MONEY),
    ("channel_order_status", T.StringType()), ("trade_status", T.StringType()), ("create_time", TS),
    ("update_time", TS), ("user_unique_identification", T.StringType()), ("region", T.StringType()),
    ("order_duration", T.LongType()), ("initial2progress_order_duraion", T.LongType()),
    ("progress2final_order_duraion", T.LongType()), ("initial2final_order_duraion", T.LongType()),
)

# Payout detail layout, in output order; merchant_id is the feed's merchant_no.
PAYOUT_DETAIL = (
    ("busi_date", TS), ("id", T.StringType()), ("merchant_id", T.StringType()), ("app_id", T.StringType()),
    ("transaction_id", T.StringType()), ("reference_id", T.StringType()), ("beneficiary_id", T.StringType()),
    ("username", T.StringType()), ("phone", T.StringType()), ("email", T.StringType()),
    ("country", T.StringType()), ("amount", MONEY), ("payout_currency", T.StringType()),
    ("arrival_amount", MONEY), ("arrival_account", T.StringType()), ("transaction_status", T.StringType()),
    ("method", T.StringType()), ("thirdparty_channel", T.StringType()),
    ("user_unique_identification", T.StringType()), ("arrival_unique_identification", T.StringType()),
    ("create_time", TS), ("update_time", TS), ("initial_time", TS), ("progress_time", TS),
    ("final_time", TS), ("order_final_duration", T.LongType()),
    ("order_final_duration_exclude_weekend", T.LongType()),
)


def _project(raw: DataFrame, layout, renames: dict[str, str] | None = None) -> DataFrame:
    """Select ``layout`` from ``raw``; a column the feed lacks is a typed NULL."""
    renames = renames or {}
    present = set(raw.columns)
    cols = []
    for name, dtype in layout:
        source = renames.get(name, name)
        if source in present:
            cols.append(F.col(source).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def payin_detail(raw: DataFrame) -> DataFrame:
    """Raw pay-ins on the 25-column detail layout; values pass through."""
    return _project(raw, PAYIN_DETAIL)


def payout_detail(raw: DataFrame) -> DataFrame:
    """Raw payouts on the 27-column detail layout; values pass through."""
    return _project(raw, PAYOUT_DETAIL, {"merchant_id": "merchant_no"})


# --------------------------------------------------------------- constraint checks

# Keys and required columns the raw schema declares, per table.
KEYS = {
    "payin_orders": ("trade_no",),
    "payout_orders": ("transaction_id",),
    "fx_rates": ("currency_code", "rate_date"),
}
REQUIRED = {
    "payin_orders": ("busi_date", "trade_no", "merchant_no", "create_time"),
    "payout_orders": ("busi_date", "transaction_id", "merchant_no", "create_time"),
    "fx_rates": ("currency_code", "to_usd_rate", "rate_date"),
}
CHECK_SCHEMA = "table_name string, check_name string, columns string, violating_rows bigint, duplicate_keys bigint"


def _key_expr(table: str, col: str) -> Column:
    # Rate currencies compare case-insensitively, as the rate lookup does.
    return F.upper(col) if table == "fx_rates" and col == "currency_code" else F.col(col)


def duplicate_key_check(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Rows whose key occurs more than once (every copy) and the number of
    such keys; one aggregation per key, then one global sum."""
    per_key = df.groupBy(*[_key_expr(table, c).alias(c) for c in key]).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.col("_n") > 1
    return per_key.agg(
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).cast("long").alias("violating_rows"),
        F.count_if(dup).cast("long").alias("duplicate_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit("duplicate_key").alias("check_name"),
        F.lit(",".join(key)).alias("columns"),
        "violating_rows",
        "duplicate_keys",
    )


def not_null_checks(df: DataFrame, table: str, required: tuple[str, ...]) -> DataFrame:
    """One row per required column with its NULL count, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in required])
    stacked = ", ".join(f"'{c}', `{c}`" for c in required)
    return counts.selectExpr(f"stack({len(required)}, {stacked}) as (columns, violating_rows)").select(
        F.lit(table).alias("table_name"),
        F.lit("not_null").alias("check_name"),
        "columns",
        F.col("violating_rows").cast("long"),
        F.lit(0).cast("long").alias("duplicate_keys"),
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and NOT NULL violations of the raw feeds and rates; every check is
    listed, with 0 where nothing violates it."""
    parts = []
    for name, df in tables.items():
        parts.append(duplicate_key_check(df, name, KEYS[name]))
        parts.append(not_null_checks(df, name, REQUIRED[name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------- CSV feed files

FEED_FIELDS = tuple(name for name, _ in PAYIN_CORE)
FEED_TYPES = dict(PAYIN_CORE)
RAW_PAYIN_TARGET = "ods_payin_orders"
# A quoted CSV field, with doubled quotes inside it.
QUOTED_FIELD = r'"(?:[^"]|"")*"'
# A byte-order mark at the start of a line.
BOM_PATTERN = "^\\x{FEFF}"


def _clean_line() -> Column:
    """The line with a byte-order mark removed from each file's first line."""
    return F.when(F.col("line_no") == 1, F.regexp_replace("line", BOM_PATTERN, "")).otherwise(F.col("line"))


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, honouring double-quoted fields."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


# The only accepted time layout, yyyy-MM-dd HH:mm:ss, split into its parts.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _parse_time(c: Column) -> Column:
    """Zone-less time from 'yyyy-MM-dd HH:mm:ss' text; NULL when the text has
    another layout or names an impossible date or time. Built from its parts,
    so no time zone is involved."""
    part = [F.regexp_extract(c, TIME_PATTERN, i) for i in range(1, 7)]
    as_int = [F.when(p != "", p.cast("int")) for p in part]
    return F.when(
        c.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(
            years=as_int[0], months=as_int[1], days=as_int[2], hours=as_int[3], mins=as_int[4], secs=as_int[5]
        ),
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Split every feed line into the 11 pay-in fields (as text), with its
    field count, typed values and per-line problems."""
    ddl = ", ".join(f"`{f}` string" for f in FEED_FIELDS)
    text = lines.withColumn("_line", _clean_line())
    parsed = text.withColumns(
        {
            "_fields": field_count(F.col("_line")),
            "_raw": F.from_csv(F.col("_line"), ddl, {"escape": '"', "mode": "PERMISSIVE"}),
        }
    )
    raw = {f: F.col("_raw").getField(f) for f in FEED_FIELDS}
    typed = {}
    for f in FEED_FIELDS:
        if FEED_TYPES[f] == TS:
            typed[f] = _parse_time(raw[f])
        elif FEED_TYPES[f] == MONEY:
            typed[f] = raw[f].try_cast(MONEY)
        else:
            typed[f] = raw[f]
    width_ok = F.col("_fields") == len(FEED_FIELDS)
    bad_time = F.lit(False)
    for f in ("busi_date", "create_time"):
        bad_time = bad_time | (raw[f].isNotNull() & typed[f].isNull())
    bad_amount = raw["pay_amount"].isNotNull() & typed["pay_amount"].isNull()
    missing = F.lit(False)
    for f in ("busi_date", "trade_no", "merchant_no", "create_time"):
        missing = missing | raw[f].isNull()
    problem = (
        F.when(~width_ok, F.concat(F.lit("expected 11 fields, found "), F.col("_fields").cast("string")))
        .when(bad_time, F.lit("unparseable time"))
        .when(bad_amount, F.lit("unparseable amount"))
        .when(missing, F.lit("missing required value"))
    )
    summary_bad = ~width_ok | _parse_time(raw["busi_date"]).isNull() | _parse_time(raw["create_time"]).isNull()
    return parsed.select(
        "file_name",
        "line_no",
        *[typed[f].alias(f) for f in FEED_FIELDS],
        F.col("_fields").alias("field_count"),
        problem.alias("problem"),
        summary_bad.alias("summary_bad"),
    )


def feed_load_summary(lines: DataFrame, target: str = RAW_PAYIN_TARGET) -> DataFrame:
    """Dry run: per file its line count, the field count of its first line,
    the lines with a wrong width or an unparseable business or creation
    time, and whether it would load. Nothing is written."""
    parsed = parse_feed_lines(lines)
    per = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("field_count", "line_no").cast("long").alias("columns"),
        F.count_if("summary_bad").alias("bad_lines"),
    )
    return per.select(
        "file_name",
        F.lit(target).alias("target"),
        "rows",
        "columns",
        "bad_lines",
        (F.col("bad_lines") == 0).alias("loadable"),
    )


def rejected_feed_files(parsed: DataFrame) -> DataFrame:
    """Each file with at least one bad line, with its first bad line."""
    bad = parsed.where(F.col("problem").isNotNull())
    return bad.groupBy("file_name").agg(
        F.min("line_no").alias("first_bad_line"),
        F.min_by("problem", "line_no").alias("problem"),
        F.count(F.lit(1)).alias("bad_lines"),
    )


def accepted_feed_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of every file without a bad line (whole files only)."""
    rejected = rejected_feed_files(parsed).select("file_name")
    return parsed.join(rejected, "file_name", "left_anti").select(*FEED_FIELDS, "file_name", "line_no")


def load_payin_feed_files(lines: DataFrame, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines into the typed raw pay-in table.

    Returns (accepted rows, rejected files). With ``target`` both are appended
    to tables in that folder, and these tables are returned. Files that a table
    already has are skipped, so loading them again adds nothing.
    """
    parsed = parse_feed_lines(lines)
    accepted, rejected = accepted_feed_rows(parsed), rejected_feed_files(parsed)
    if target is None:
        return accepted, rejected
    # the partition column is a date of its own: busi_date keeps its type
    day = F.to_date("busi_date")
    return (
        _append_files(accepted.withColumn("busi_day", day), f"{target}/{RAW_PAYIN_TARGET}", "busi_day").drop("busi_day"),
        _append_files(rejected, f"{target}/rejected_feed_files"),
    )


def _append_files(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Append the rows of files that the table at ``path`` lacks; the whole table."""
    spark, columns, schema = rows.sparkSession, rows.columns, rows.schema
    if _exists(spark, path):
        loaded = spark.read.schema(schema).parquet(path).select("file_name").distinct()
        rows = rows.join(loaded, "file_name", "left_anti").select(*columns)
    if partitions:  # rows of one day to one file, unless they are many
        rows = rows.hint("rebalance", *map(F.col, partitions))
    rows.write.mode("append").partitionBy(*partitions).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*columns)


# --------------------------------------------------------------- raw table loads

WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
FEEDS = ("payin_orders", "payout_orders")
LOAD_SCHEMA = "feed string, target string, mode string, rows_written bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def load_raw_feeds(
    spark: SparkSession,
    folder: str,
    target: str,
    prefix: str = "ods_",
    mode: str = "replace",
    feeds: tuple[str, ...] = FEEDS,
) -> DataFrame:
    """Write each present feed to ``target/<prefix><feed>`` with all columns
    and rows as given, under fail / replace / append.

    A missing feed is skipped; if none is present the load fails. Each write
    is one distributed Parquet job; the returned summary counts the rows of
    each feed.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    written = []
    for feed in feeds:
        source = table_path(folder, feed)
        if not _exists(spark, source):
            continue
        df = read_table(spark, folder, feed, all_columns=True)
        name = f"{prefix}{feed}"
        df.write.mode(WRITE_MODES[mode]).parquet(f"{target.rstrip('/')}/{name}")
        written.append((feed, name, mode, df.count()))
    if not written:
        raise FileNotFoundError(f"no feed found under {folder}")
    return spark.createDataFrame(written, LOAD_SCHEMA)


def fresh_folder(base: str, name: str) -> str:
    """A new folder name under ``base`` for one run."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV feed files under ``path`` as (file_name, line_no, line).

    Large files are read in splits by several tasks. A line's number is its
    place in its split plus the lines of the file's earlier splits, which are
    counted first, so it is the same however a file is split. Line ends may be
    LF or CRLF. The result feeds :func:`load_payin_feed_files` and
    :func:`feed_load_summary`.
    """
    block = F.col("_metadata.file_block_start")
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), block.alias("_block"), F.col("value").alias("line"))
    # ids rise by one from line to line of a task, which reads its splits one after the other
    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # one row per split
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    numbered = lines.join(splits, ["file_name", "_block"])
    number = (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("long")
    return numbered.select("file_name", number.alias("line_no"), F.regexp_replace("line", "\\r$", "").alias("line"))
