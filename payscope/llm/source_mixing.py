"""Mix sources to target weights by a budget that flows down a tree.

Leaves are the combinations of the level columns (for example domain, language,
source). A token budget is handed from the root to the leaves in proportion to
weights. No node gets more than it can give: its tokens times ``max_epochs``.
What a node cannot use goes to its siblings by their weights, and only what all
of them together cannot use is left to the relatives one level up.

A leaf with its budget gives whole epochs of its documents and then a prefix of
one more, in an order set by the seed, the epoch and the document id. The end of
the prefix is found in sums over ranges of that order, so no task orders a whole
leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from payscope.session import stored

RANGE_BITS = 12
MISSING = "(missing)"
BULK_SHARE = 0.25


def _weight(level: str, weights: dict[str, float]) -> Column:
    """The weight of each value of a level: 1 where none is set."""
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """Add ``budget`` to leaves that have ``capacity``."""
    out = leaves.withColumn("budget", F.lit(float(total)))
    for i, level in enumerate(levels):
        nodes = out.groupBy(*levels[: i + 1]).agg(F.sum("capacity").alias("_can"), F.first("budget").alias("_above"))
        nodes = nodes.withColumn("_weight", _weight(level, weights.get(level, {})))
        # Siblings with the least capacity for their weight are filled first. The
        # others share the remainder at one rate per weight.
        family = Window.partitionBy(F.lit(0), *levels[:i])
        order = family.orderBy(F.when(F.col("_weight") > 0, F.col("_can") / F.col("_weight")).otherwise(float("inf")), level)
        filled = F.coalesce(F.sum("_can").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_rate", F.when(waiting > 0, (F.col("_above") - filled) / waiting).otherwise(0.0))
        short = F.col("_can") <= F.col("_rate") * F.col("_weight")
        rate = F.max(F.when(~short, F.col("_rate"))).over(family)
        nodes = nodes.withColumn("_share", F.when(short, F.col("_can")).otherwise(F.greatest(rate, F.lit(0.0)) * F.col("_weight")))
        out = out.drop("budget").join(nodes.select(*levels[: i + 1], F.col("_share").alias("budget")), levels[: i + 1])
    return out


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    tokens: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows of ``docs`` as often as the mixture takes them, with ``_epoch`` from 1.

    ``levels`` names the tree's levels from the top, each a column of ``docs``;
    ``weights`` holds weights by level and value (1 where none is set). ``tokens``
    is the budget in words, by default as many as ``docs`` has. Null values of a
    level are one value of their own. Texts without words cost nothing and
    come with their leaf. Rows that share an id share their fate. A column
    ``_epoch`` of ``docs`` is replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    weights = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    tree = {n: F.coalesce(c.cast("string"), F.lit(MISSING)) for n, c in zip(names, levels.values())}
    cost = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("double")
    slim = docs.select(F.col(id_col).alias("_id"), cost.alias("_cost"), *[c.alias(n) for n, c in tree.items()])
    slim = stored(slim, "costs")

    leaves = slim.groupBy(*names).agg(F.sum("_cost").alias("_size"))
    leaves = stored(leaves.withColumn("capacity", F.col("_size") * max_epochs), "leaves")
    total = tokens if tokens is not None else leaves.agg(F.sum("_size")).first()[0] or 0
    plan = budgets(leaves, names, weights, total)
    # a hair above, so that rounding does not cost a whole epoch
    plan = plan.withColumn("_whole", F.when(F.col("_size") > 0, F.floor(F.col("budget") / F.col("_size") + 1e-9)).otherwise(1))
    plan = stored(
        plan.select(*names, F.col("_whole").cast("int"), (F.col("budget") - F.col("_whole") * F.col("_size")).alias("_rest")), "plan"
    )

    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_id")), 1)
    rows = slim.join(plan, names).withColumn("_order", order)
    rows = rows.withColumn("_range", F.shiftright("_order", 63 - RANGE_BITS))
    ranges = rows.groupBy(*names, "_range").agg(F.sum("_cost").alias("_sum"), F.first("_rest").alias("_rest"))
    so_far = Window.partitionBy(*names).orderBy("_range")
    ranges = ranges.withColumn("_until", F.sum("_sum").over(so_far)).filter("_until > _rest")
    last = ranges.groupBy(*names).agg(F.min("_range").alias("_range"), F.min_by(F.col("_until") - F.col("_sum"), "_range").alias("_before"))
    inside = Window.partitionBy(*names).orderBy("_order")
    ends = (
        rows.join(last, [*names, "_range"])
        .withColumn("_fits", F.col("_before") + F.sum("_cost").over(inside) <= F.col("_rest"))
        .groupBy(*names, "_range")
        .agg(F.max(F.when(F.col("_fits"), F.col("_order"))).alias("_end"))
        # nothing of this range fits: the prefix ends where the range begins
        .select(*names, F.coalesce("_end", F.shiftleft("_range", 63 - RANGE_BITS) - 1).alias("_end"))
    )
    plan = stored(plan.join(ends, names, "left"), "plan")

    chosen = docs.withColumns({**tree, "_id": F.col(id_col)}).join(plan, names).withColumn("_order", order)
    more = F.when(F.col("_rest") > 0, F.coalesce(F.col("_order") <= F.col("_end"), F.lit(True))).otherwise(False)
    times = F.least(F.col("_whole") + more.cast("int"), F.lit(max_epochs))
    chosen = chosen.withColumn("_times", times).filter("_times > 0")
    return chosen.select(*[c for c in docs.columns if c != "_epoch"], F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_epoch"))


def corpus_mix(docs: DataFrame) -> DataFrame:
    """The standing mixture of the corpus: sources that hold more than a quarter
    of the documents each, such as a crawl, get half of the budget together and
    all smaller ones the other half; English half of each, other languages equal
    parts of the rest. The budget is the size of the corpus."""
    sizes = docs.filter("source is not null").groupBy("source").count()
    # three sources at most
    bulk = [r.source for r in sizes.filter(F.col("count") > BULK_SHARE * docs.count()).collect()]
    domain = F.when(F.col("source").isin(bulk), "bulk").otherwise("curated")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mix(docs, levels, {"lang": {"en": 3.0}}, seed=11)


def corpus_mix_report(docs: DataFrame) -> DataFrame:
    """Every document of the mixture, once for each epoch that takes it."""
    return corpus_mix(docs).select("doc_id", "lang", "source", F.col("_epoch").alias("epoch"))
