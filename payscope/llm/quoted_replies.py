"""Turn quoted replies into conversations without quotes.

Mail and forum messages repeat what they answer behind ``>`` marks. Quote levels
are parsed line by line and cut into passages: paragraphs of one level, and the
whole level, for quotes that lost their blank lines. A passage of the first level
was the own text of the message that is answered, a passage of the second level
was quoted there, and so on. The original is the earlier message with most of the
first-level passages; of equal ones, that with most of the deeper ones, and then
the latest. Links are then followed to the first message, which names the
conversation. Message ids give the order in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from payscope.session import stored

RANGE_BITS = 12
# Messages that share a passage with a reply are compared with it one by one, up
# to this number per passage. Those of more common passages are compared in groups.
COMMON = 20


def _passages(lines: Column) -> Column:
    """Level and hash of each passage. Passages that differ only in case and
    white space are equal."""

    def of_level(level: Column) -> Column:
        whole = F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["text"]).otherwise("")), "\n")
        plain = F.transform(
            F.concat(F.split(whole, r"\n\s*\n"), F.array(whole)),
            lambda text: F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")),
        )
        filled = F.array_distinct(F.filter(plain, lambda text: text != ""))
        return F.transform(filled, lambda text: F.struct(level.alias("level"), F.md5(text).alias("hash")))

    return F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda line: line["level"])), of_level))


def parsed(messages: DataFrame, id_col: str, role_col: str, body_col: str) -> DataFrame:
    """Own text of each message, and the passages of all its levels."""
    marks = lambda line: F.regexp_extract(line, r"^(?:[ \t]*>)*", 0)
    lines = F.transform(
        F.split(F.coalesce(F.col(body_col), F.lit("")), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(marks(line), "[^>]", "")).alias("level"),
            F.regexp_replace(line, r"^(?:[ \t]*>)+ ?", "").alias("text"),
        ),
    )
    rows = messages.select(F.col(id_col).cast("long").alias("id"), F.col(role_col).alias("role"), lines.alias("lines"))
    own = F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["text"])
    return rows.select(
        "id",
        "role",
        F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "").alias("text"),
        _passages(F.col("lines")).alias("passages"),
    )


def latest_before(rows: DataFrame) -> DataFrame:
    """For rows ``key``, ``id``, ``original``: the greatest original id below the
    row's id with the same key, as ``parent``, or null. Ids are cut into ranges, so that a
    passage that everyone quotes is spread over many tasks."""
    rows = rows.withColumn("range", F.shiftright("id", RANGE_BITS))
    source = F.when(F.col("original"), F.col("id"))
    inside = Window.partitionBy("key", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("key", "range").agg(F.max(source).alias("last"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("key", "range", F.max("last").over(earlier).alias("carried"))
    return (
        rows.withColumn("near", F.max(source).over(inside))
        .filter(~F.col("original"))
        .join(ranges, ["key", "range"])
        .select("key", "id", F.coalesce("near", "carried").alias("parent"))
    )


def _matches(passages: Column) -> list[Column]:
    """How many passages are own text of the original, and how many are deeper."""
    own = F.size(F.filter(passages, lambda p: p["level"] == 0))
    return [own.cast("long").alias("own"), (F.size(passages) - own).cast("long").alias("deeper")]


def by_common_passages(has: DataFrame, seeks: DataFrame) -> DataFrame:
    """Per reply the best earlier message, compared by common passages alone.

    ``has`` and ``seeks`` hold ``id`` and the sorted set ``passages``. Few sets
    are distinct, so sets are compared, and a reply then looks up the latest
    earlier message among all whose sets match its own equally well."""
    groups = has.groupBy(F.col("passages").alias("had")).agg(F.min("id").alias("begins"))
    sought = seeks.groupBy(F.col("passages").alias("sought")).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    own = lambda passages: F.explode(F.filter(passages, lambda p: p["level"] == 0)).alias("passage")
    pairs = (
        sought.select("*", own("sought"))
        .join(groups.select("*", own("had")), "passage")
        .filter("begins < last")
        .drop("passage")
        .distinct()
        .select("*", *_matches(F.array_intersect("sought", "had")))
        .withColumn("score", F.struct("own", "deeper"))
    )
    # what every reply of a set can have rules out all that matches less
    sure = F.max(F.when(F.col("begins") < F.col("first"), F.col("score"))).over(Window.partitionBy("sought"))
    pairs = stored(pairs.withColumn("sure", sure).filter("sure is null or score >= sure").select("sought", "had", "score"), "pairs")
    key = F.struct("sought", "score").alias("key")
    originals = has.withColumnRenamed("passages", "had").join(pairs, "had").select(key, "id", F.lit(True).alias("original"))
    replies = seeks.withColumnRenamed("passages", "sought").join(pairs.select("sought", "score").distinct(), "sought")
    found = latest_before(originals.unionAll(replies.select(key, "id", F.lit(False).alias("original"))))
    return found.filter("parent is not null").select("id", "key.score.own", "key.score.deeper", "parent")


def answered(rows: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of each message that answers a known one, from rows
    ``id``, ``passages``."""
    has = stored(rows.select("id", F.explode("passages").alias("passage")), "passages")
    seeks = has.filter("passage.level > 0").select(
        "id", F.struct((F.col("passage.level") - 1).alias("level"), F.col("passage.hash").alias("hash")).alias("passage")
    )
    common = stored(has.groupBy("passage").count().filter(F.col("count") > COMMON).select("passage"), "common")
    sets = lambda side: side.join(common, "passage").groupBy("id").agg(F.sort_array(F.collect_set("passage")).alias("passages"))
    common_has, common_seeks = stored(sets(has), "common_has"), stored(sets(seeks), "common_seeks")

    rare = has.join(common, "passage", "left_anti").withColumnRenamed("id", "parent")
    near = (
        seeks.join(rare, "passage")
        .filter("parent < id")
        .groupBy("id", "parent")
        .agg(F.count_if(F.col("passage.level") == 0).alias("own"), F.count_if(F.col("passage.level") > 0).alias("deeper"))
        .join(common_seeks.withColumnRenamed("passages", "sought"), "id", "left")
        .join(common_has.select(F.col("id").alias("parent"), F.col("passages").alias("had")), "parent", "left")
    )
    own, deeper = (F.coalesce(F.when(F.col("had").isNotNull() & F.col("sought").isNotNull(), c), F.lit(0)) for c in _matches(F.array_intersect("sought", "had")))
    near = near.select("id", (F.col("own") + own).alias("own"), (F.col("deeper") + deeper).alias("deeper"), "parent")
    found = near.filter("own > 0").unionAll(by_common_passages(common_has, common_seeks))
    return found.groupBy("id").agg(F.max(F.struct("own", "deeper", "parent"))["parent"].alias("parent"))


def conversations(
    messages: DataFrame, id_col: str = "message_id", role_col: str = "role", body_col: str = "body"
) -> DataFrame:
    """Per message ``conversation_id`` (its first message), ``message_id``,
    ``parent_id``, ``depth`` (replies from the first message to this one), ``role``,
    ``text`` and ``turn``, the text in chat format.

    Ids rise with time, so a conversation in the order of its ids has each reply
    after its parent. A message that quotes nothing, or nothing known, begins a
    conversation. Null bodies count as empty. Of rows that share an id, one with
    the greatest text stays. Rows without an id are left out: they have no place
    in time.
    """
    rows = parsed(messages, id_col, role_col, body_col).filter("id is not null")
    best = F.struct("text", "role", "passages")
    rows = stored(rows.groupBy("id").agg(F.max(best).alias("m")).select("id", "m.*"), "messages")
    links = stored(rows.select("id").join(answered(rows), "id", "left"), "links")

    # each round doubles the stretch to the ancestor that is known; rows that
    # have reached their first message leave the rounds
    start = F.coalesce("parent", "id").alias("root")
    paths = links.select("id", "parent", F.col("parent").alias("above"), start, F.col("parent").isNotNull().cast("long").alias("depth"))
    while paths.filter("above is not null").limit(1).count():
        upper = paths.select(F.col("id").alias("above"), F.col("above").alias("next"), F.col("root").alias("top"), F.col("depth").alias("more"))
        further = paths.filter("above is not null").join(upper, "above")
        further = further.select("id", "parent", F.col("next").alias("above"), F.col("top").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
        paths = stored(further.unionAll(paths.filter("above is null")), "paths")
    return (
        rows.join(paths, "id")
        .select(
            F.col("root").alias("conversation_id"),
            F.col("id").alias("message_id"),
            F.col("parent").alias("parent_id"),
            "depth",
            "role",
            "text",
            F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "text").alias("turn"),
        )
    )
