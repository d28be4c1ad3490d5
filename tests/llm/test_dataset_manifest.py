"""The Merkle tree against one built level by level. The rows are made up for the test."""

import hashlib
import random

from payscope.llm.dataset_manifest import manifest, verify

SCHEMA = "doc_id long, source string, text string, id long, tree string"
COLUMNS = ["doc_id", "source", "text"]
H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """Root, and for every leaf the list of its siblings upwards."""
    paths = [[] for _ in nodes]
    spots = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, spots):
            path += [nodes[j] for j in range(i - i % 3, min(i - i % 3 + 3, len(nodes))) if j != i]
        spots = [i // 3 for i in spots]
        nodes = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {}
    for s in sources:
        mine = sorted(r for r in {(r[0], r[1], r[2] or "", r[2]) for r in rows if r[1] == s})
        leaves = [H(*(field(v) for v in (r[0], r[1], r[3]))) for r in mine]
        own[s] = mine, leaves, *tree(leaves)
    root, above = tree([own[s][2] for s in sources])
    return root, {
        (s, r[0]): (leaf, own[s][2], path + up)
        for s, up in zip(sources, above)
        for r, leaf, path in zip(own[s][0], own[s][1], own[s][3])
    }


def sample(seed):
    rng = random.Random(seed)
    ids = rng.sample(range(-(2**40), 2**40), 60) + list(range(5000)) + [2**63 - 1, -(2**63)]
    rows = [(i, "big" if k > 300 else rng.choice(["a", "é", "b", None, "", "z"]), rng.choice(["x\ny", "", None, "é" * 9]), 7, "t") for k, i in enumerate(ids)]
    return rows + [(10**12, "alone", "one\n", 7, "t")]


def test_matches_a_tree_built_level_by_level(spark):
    rows = sample(1)
    root, want = expected(rows)
    got = manifest(spark.createDataFrame(rows + rows[:9], SCHEMA), COLUMNS).collect()
    assert len(got) == len(want)
    for r in got:
        source = r.tree[1:] if r.tree else None
        siblings = "".join(step.before + step.after for step in r.path)
        assert (r.leaf, r.subroot, siblings) == (want[source, r.id][0], want[source, r.id][1], "".join(want[source, r.id][2]))
        assert r.root == root


def test_only_changed_rows_fail(spark):
    rows = sample(2)
    released = manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    now = [(i, s, t.replace("\n", "") if t else t, k, u) for i, s, t, k, u in rows] + [(None, "a", "x", 7, "t"), (-5, "a", "new", 7, "t")]
    got = {r.id: r.verified for r in verify(spark.createDataFrame(now, SCHEMA), released, COLUMNS).collect()}
    assert got == {i: "\n" not in (t or "") for i, s, t, *_ in rows} | {None: False, -5: False}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert verify(empty, manifest(empty, COLUMNS), COLUMNS).count() == 0
