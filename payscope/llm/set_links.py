"""Groups of similar texts from an index of candidates, without all pairs.

An operator describes every text by index keys, of which similar texts share at
least one, and by a small sketch that tells most unlike pairs apart. From there:

* Texts with equal shingle sets are one node.
* The smallest node of a key is its head. Every node is compared with the heads of
  its keys, which connects most members of a group of near copies: the pairs
  are at most as many as the index entries.
* Where the other nodes of a head are still in different groups, they are
  compared with each other inside tasks, first by their sizes and sketches and then, where
  a node has a possible partner, by counting the common shingles of up to
  4,096 nodes at once. Tasks return nodes and links that join two groups,
  so that what they return grows with the nodes and not with their pairs. Larger
  sets of nodes are dealt to several tasks, so that every two nodes meet in one.

Links are decided on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.text_blocks import blocks, shingles
from payscope.operators.graph import connected_components
from payscope.session import stored

PART_NODES = 1 << 11
PART_SHINGLES = 1 << 19
_ROWS = 256

Possible = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def lower_ascii(column: pa.Array) -> pa.Array:
    """A to Z in lower case, every other character as it is."""
    return pa.array([None if t is None else t.lower() for t in column.cast(pa.large_binary()).to_pylist()], pa.large_binary())


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of every text."""
    found = []
    for block in blocks(lower_ascii(column)):
        runs, before = shingles(block, size)
        found += [np.unique(runs[a:b]) for a, b in zip(before[:-1], before[1:])]
    return found


def similar_components(sets: DataFrame, texts: DataFrame, size: int, percent: int, possible: Possible) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every row of ``sets``.

    ``sets`` has ``id``, ``n_shingles``, ``digest`` (null without shingles),
    ``sketch`` and ``keys``; ``texts`` has ``id`` and ``text``. ``possible`` gets
    the sketches (a row of bytes each) and sizes of pairs and is false where
    they cannot be similar.
    """
    equal = [F.first(c).alias(c) for c in ("n_shingles", "sketch", "keys")]
    nodes = sets.filter("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("node"), *equal)
    nodes = stored(nodes, "distinct-sets")
    index = nodes.select(F.explode("keys").alias("key"), "node", F.col("n_shingles").alias("n"))
    fits = F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m)")
    heads = index.groupBy("key").agg(F.min_by("n", "node").alias("m"), F.min("node").alias("head"), F.max("node").alias("last"))
    members = index.join(heads.filter("head < last").drop("last"), "key").filter("head < node")
    # nodes that share a key share its head; keys with one more node are done with it
    members = stored(members.select("key", "head", "node", "n", "m"), "index-members")
    tried = members.filter(fits).select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_verified(tried, nodes, texts, size, percent, possible), "links")
    groups = connected_components(links)

    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    rest = grouped.join(split.select("key"), "key", "left_semi").select("head", "node", "component", "n").distinct()
    rest = stored(_with_partner(stored(rest, "split-groups"), nodes, percent, possible), "split-groups")
    joined = stored(_links_within(rest, texts, size, percent), "joined-groups")
    if joined.limit(1).count():
        merged = connected_components(joined).withColumnRenamed("component", "merged")
        alone = merged.join(groups, "node", "left_anti").select("node", F.col("node").alias("component"))
        groups = (
            groups.unionAll(alone)
            .join(merged.select(F.col("node").alias("component"), "merged"), "component", "left")
            .select("node", F.coalesce("merged", "component").alias("component"))
        )
    by_set = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    whole = sets.select("id", "n_shingles", "digest").join(by_set, "digest", "left")
    return whole.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int, possible: Possible) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are as similar as asked."""

    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b")]
                keep = possible(*rows, batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda s: nodes.select(F.col("node").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    pairs = stored(pairs.mapInArrow(hopeful, "a long, b long"), "possible-pairs")
    ids = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")).distinct()
    texts = stored(texts.join(ids, "id", "left_semi"), "compared-texts")
    text = lambda s: texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
    both = pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def joining_links(sets: list[np.ndarray], groups: np.ndarray, sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of groups that a link between their sets joins, as few as connect
    them. Sets on the same non-negative side are not compared."""
    m, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # shingles of many sets are columns of a matrix, the others lists of their sets
    common = uses >= max(32, m // 16)
    column = np.cumsum(common) - 1
    table = np.zeros((m, int(common.sum())), dtype=np.float32)
    many = common[token]
    table[owner[many], column[token[many]]] = 1
    few = ~many & (uses[token] > 1)
    owner, token = owner[few], token[few]
    by_token = np.argsort(token, kind="stable")
    lists, first = owner[by_token], np.searchsorted(token[by_token], token)
    length = uses[token]
    groups, links = groups.copy(), []
    for a in range(0, m, _ROWS):
        b = min(a + _ROWS, m)
        both = (table[a:b] @ table.T).astype(np.int64)
        own = slice(*np.searchsorted(owner, [a, b]))
        n = length[own]
        if len(n):
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            other = lists[np.repeat(first[own], n) + inside]
            both += np.bincount(np.repeat(owner[own] - a, n) * m + other, minlength=(b - a) * m).reshape(b - a, m)
        alike = (both > 0) & ((100 + percent) * both >= percent * (sizes[a:b, None] + sizes[None, :]))
        alike &= (sides[a:b, None] != sides[None, :]) | (sides[None, :] < 0)
        for i in np.flatnonzero(alike.any(axis=1)):
            for other in np.unique(groups[alike[i]]):
                if other != groups[a + i]:
                    links.append((int(groups[a + i]), int(other)))
                    groups[groups == other] = groups[a + i]
    return links


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` (``head``, ``node``, ``component``, ``n``) dealt to tasks
    ``head``, ``x``, ``y``, so that every two nodes of a head meet."""
    parts = F.greatest(F.ceil(F.count("*") / PART_NODES), F.ceil(F.sum("n") / PART_SHINGLES)).cast("int")
    totals = members.groupBy("head").agg(parts.alias("parts"))
    return (
        members.join(totals, "head")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("head", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "node", "component", "n")
    )


def _together(dealt: DataFrame) -> DataFrame:
    return dealt.repartition("head", "x", "y").sortWithinPartitions("head", "x", "y")


def _starts(rows: pa.Table) -> np.ndarray:
    """Whether each row but the first begins a new group of ``head``, ``x`` and ``y``."""
    return np.any([np.diff(c, prepend=c[0]) for c in (rows[k].to_numpy() for k in ("head", "x", "y"))], axis=0)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are in order of ``head``, ``x`` and ``y``,
    in small tables that never end inside a group of these."""
    rest = None
    for batch in batches:
        for a in range(0, batch.num_rows, PART_NODES):
            part = pa.Table.from_batches([batch.slice(a, PART_NODES)])
            rest = pa.concat_tables([rest, part]) if rest else part
            starts = np.flatnonzero(_starts(rest))
            if len(starts):
                yield rest.slice(0, int(starts[-1]))
                rest = rest.slice(int(starts[-1]))
    if rest:
        yield rest


def have_partner(group: np.ndarray, component: np.ndarray, n: np.ndarray, sketches: np.ndarray, percent: int, possible: Possible) -> np.ndarray:
    """Whether each node can be similar to one of another component in its group.

    Nodes are compared with the next larger one of the group, then with the one
    after that, and so on, until these are too large to be similar."""
    order = np.lexsort((n, group))
    group, component, n = group[order], component[order], n[order]
    found = np.zeros(len(order), dtype=bool)
    a, step = np.arange(len(order)), 1
    while len(a):
        a = a[a + step < len(order)]
        a = a[(group[a] == group[a + step]) & (100 * n[a] >= percent * n[a + step])]
        b = a + step
        open_pairs = (component[a] != component[b]) & ~(found[a] & found[b])
        x, y = a[open_pairs], b[open_pairs]
        if len(x):
            near = possible(sketches[order[x]], sketches[order[y]], n[x], n[y])
            found[x[near]] = found[y[near]] = True
        step += 1
    return found[np.argsort(order)]


def _with_partner(members: DataFrame, nodes: DataFrame, percent: int, possible: Possible) -> DataFrame:
    """The members whose size and sketch allow a link to another component of their head."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            component, n = rows["component"].to_numpy(), rows["n"].to_numpy()
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(n), -1)
            found = have_partner(np.cumsum(_starts(rows)), component, n, sketches, percent, possible)
            yield from rows.select(["head", "node"]).filter(pa.array(found)).to_batches()

    dealt = _together(_dealt(members).join(nodes.select("node", "sketch"), "node"))
    found = dealt.select("head", "x", "y", "node", "component", "n", "sketch").mapInArrow(look, "head long, node long")
    return members.join(found.distinct(), ["head", "node"])


def _links_within(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between components of nodes that have the same head."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = (batch[c].to_pylist() for c in ("head", "x", "y", "part", "component"))
                yield from zip(*columns, shingle_sets(batch["text"], size))

        for (_, x, y), own in groupby(rows(), lambda r: r[:3]):
            own = list(own)
            sides = np.array([r[3] if x < y else -1 for r in own])
            links = joining_links([r[5] for r in own], np.array([r[4] for r in own]), sides, percent)
            if links:
                yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in links], pa.int64()), "b": pa.array([p[1] for p in links], pa.int64())})

    dealt = _together(_dealt(members).join(texts.withColumnRenamed("id", "node"), "node"))
    return dealt.select("head", "x", "y", "part", "component", "text").mapInArrow(compare, "a long, b long").distinct()
