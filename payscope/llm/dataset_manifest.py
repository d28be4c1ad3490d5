"""A Merkle tree over a dataset, to prove that a row is the one that was released.

Every group of rows (a source, say) has its own tree, in the order of the ids,
and the groups' roots are the leaves of one more tree. A row is verified with
the digests beside its way to the root, without the rest of the data.

Where a leaf stands is looked up, not sorted out: the ids of a group are a
bitmap, kept as its words of 64 ids that are not empty, and a directory of
popcounts over ranges of words tells how many ids come before a word. The
directory has a level for every 16 bits of the ids, so that no window holds
more than 65,536 rows, however many ids a group has or how sparse they are.

Leaves then go to arrays of 3**7 slots, which shrink by seven levels in one
step. The digests of full arrays are the leaves of the next step, so that the
steps are as few as the powers of 2,187 in the largest group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from payscope.llm.shard_permutation import numbered
from payscope.session import stored

ARITY = 3
LEVELS = 7
BLOCK = ARITY**LEVELS
PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the columns: ``-`` for null, else byte length, ``:`` and value."""
    fields = []
    for name in columns:
        value = F.col(name).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _tree(group: str) -> Column:
    """The group as a key that is never null and sorts as the group does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def _before(counts: DataFrame, levels: int = 4) -> DataFrame:
    """``tree``, ``word``, ``before`` (ids in earlier words) and ``n`` (ids in the tree)."""
    above = F.shiftright("word", 16)
    if levels == 1:
        every = Window.partitionBy("tree")
        own = every.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        return counts.select("tree", "word", F.coalesce(F.sum("ids").over(own), F.lit(0)).alias("before"), F.sum("ids").over(every).alias("n"))
    own = Window.partitionBy("tree", "above").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("above", above).withColumn("own", F.coalesce(F.sum("ids").over(own), F.lit(0)))
    ranges = counts.groupBy("tree", F.col("above").alias("word")).agg(F.sum("ids").alias("ids"))
    ranges = _before(ranges, levels - 1).withColumnRenamed("word", "above")
    return counts.join(ranges, ["tree", "above"]).select("tree", "word", (F.col("own") + F.col("before")).alias("before"), "n")


def ranked(ids: DataFrame) -> DataFrame:
    """The rows of ``ids`` (``tree``, ``id``: no pair twice) with ``rank``, from
    0 in each tree in the order of the ids, and ``n``, the ids of the tree."""
    word, bit = F.shiftright("id", 6), F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = stored(ids.groupBy("tree", word.alias("word")).agg(F.bit_or(bit).alias("bits")), "id-bitmaps")
    directory = _before(words.select("tree", "word", F.bit_count("bits").cast("long").alias("ids")))
    index = stored(words.join(directory, ["tree", "word"]), "id-directory")
    earlier = F.expr("~shiftleft(-1L, cast(id & 63 as int))")
    lower = F.bit_count(F.col("bits").bitwiseAND(earlier)).cast("long")
    return (
        ids.withColumn("word", word)
        .join(index, ["tree", "word"])
        .withColumn("rank", F.col("before") + lower)
        .drop("word", "bits", "before")
    )


def _shrink(digests: list[str], n: int) -> tuple[list[list[tuple[str, str]]], str]:
    """For every slot of one array the digests beside its way up, and the
    digest at the top; ``n`` is the size of the whole tree."""
    paths = [[] for _ in digests]
    span = 1
    for _ in range(LEVELS):
        if n == 1:
            break
        runs = [digests[i : i + ARITY] for i in range(0, len(digests), ARITY)]
        beside = [("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))]
        for i, path in enumerate(paths):
            path.append(beside[i // span])
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        span, n = span * ARITY, -(-n // ARITY)
    return paths, digests[0]


def _shrink_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by tree and rank, every array whole in one partition."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("tree", "id", "rank", "n", "digest")))

    for _, array in groupby(rows(), lambda r: (r[0], r[2] // BLOCK)):
        tree, ids, rank, n, digest = zip(*array)
        paths, top = _shrink(list(digest), n[0])
        steps = [step for path in paths for step in path]
        ends = [0]
        for path in paths:
            ends.append(ends[-1] + len(path))
        step = pa.StructArray.from_arrays(
            [pa.array([s[0] for s in steps], pa.string()), pa.array([s[1] for s in steps], pa.string())], ["before", "after"]
        )
        yield pa.RecordBatch.from_pydict(
            {
                "tree": pa.array(tree, pa.string()),
                "id": pa.array(ids, pa.int64()),
                "rank": pa.array(rank, pa.int64()),
                "n": pa.array(n, pa.int64()),
                "digest": pa.array(digest, pa.string()),
                "path": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), step),
                "root": pa.array([top] * len(ids), pa.string()),
            }
        )


def tree_paths(leaves: DataFrame, largest: int) -> DataFrame:
    """``tree``, ``id``, ``digest``, ``path`` and ``root`` of the leaves
    ``tree``, ``id``, ``rank``, ``n``, ``digest``; ``largest`` is the greatest ``n``.

    A path lists, from the leaf upwards, the digests before and after the node
    among those that are hashed with it.
    """
    block = F.floor(F.col("rank") / BLOCK).cast("long")
    arrays = leaves.select("tree", "id", "rank", "n", "digest").repartition("tree", block).sortWithinPartitions("tree", "rank")
    schema = f"tree string, id long, rank long, n long, digest string, path {PATH}, root string"
    arrays = stored(arrays.mapInArrow(_shrink_arrays, schema), "tree-nodes")
    if largest <= BLOCK:
        return arrays.select("tree", "id", "digest", "path", "root")
    tops = arrays.filter(F.col("rank") % BLOCK == 0).select(
        "tree", block.alias("id"), block.alias("rank"), F.ceil(F.col("n") / BLOCK).cast("long").alias("n"), F.col("root").alias("digest")
    )
    above = tree_paths(tops, -(-largest // BLOCK)).select("tree", F.col("id").alias("_block"), F.col("path").alias("_above"), F.col("root").alias("_root"))
    return (
        arrays.withColumn("_block", block)
        .join(above, ["tree", "_block"])
        .select("tree", "id", "digest", F.concat("path", "_above").alias("path"), F.col("_root").alias("root"))
    )


def manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """One row per group and id: ``tree`` (the group's key), ``id``, ``leaf``,
    ``subroot`` (of the group), ``root`` (of everything) and ``path``.

    Ids are integers. Rows without an id have no place in the tree. Rows of a
    group that share an id share a leaf: the least of their digests, so exact
    repeats change nothing. A group may be null. An empty table has no rows.
    """
    rows = docs.filter(F.col(id_col).isNotNull()).select(_tree(group_col).alias("tree"), F.col(id_col).cast("long").alias("id"), row_digest(columns).alias("digest"))
    rows = stored(rows.groupBy("tree", "id").agg(F.min("digest").alias("digest")), "leaves")
    leaves = stored(ranked(rows), "ranked-leaves")
    own = tree_paths(leaves, leaves.agg(F.max("n")).first()[0] or 0)
    groups = numbered(leaves.filter("rank = 0").select("tree"), ["tree"])
    count = groups.count()
    subroots = own.join(leaves.filter("rank = 0").select("tree", "id"), ["tree", "id"]).select("tree", F.col("root").alias("digest"))
    tops = groups.join(subroots, "tree").select(
        F.lit("").alias("tree"), F.col("row_number").alias("id"), F.col("row_number").alias("rank"), F.lit(count).cast("long").alias("n"), "digest"
    )
    above = tree_paths(tops, count).select(F.col("id").alias("row_number"), F.col("path").alias("_above"), F.col("root").alias("_root"))
    above = groups.join(above, "row_number").drop("row_number")
    return own.join(above, "tree").select(
        "tree", "id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("path", "_above").alias("path")
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]).cast("binary"), 256))


def verify(docs: DataFrame, released: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Every row of ``docs`` against the manifest ``released``: ``id``, the
    manifest's ``leaf``, ``subroot``, ``root`` and ``path``, ``folded_root``
    (from the row as it is now) and ``verified``. Rows that the manifest does not
    have are not verified, and their digests are null."""
    now = docs.select(_tree(group_col).alias("tree"), F.col(id_col).cast("long").alias("id"), row_digest(columns).alias("_now"))
    return (
        now.join(released, ["tree", "id"], "left")
        .withColumn("folded_root", folded(F.col("_now"), F.col("path")))
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
        .drop("tree", "_now")
    )


def verification_report(docs: DataFrame, released: DataFrame, columns: list[str]) -> DataFrame:
    """Digests of the released documents, and whether ``docs`` still has them."""
    beside = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return verify(docs, released, columns).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(beside, "").cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
