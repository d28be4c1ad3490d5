"""Groups of similar texts, against a comparison of all pairs. The texts are
made up for the test."""

import random
import re

import numpy as np
import pytest

from payscope.llm.set_links import have_partner
from payscope.llm.similar_texts import keep_one_of_each_group, similar_groups

SCHEMA = "doc_id long, text string, id long, component string"


def brute_force(rows, size, percent):
    sets = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, label))


def sample(seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgÉ") for _ in range(4)) for _ in range(300)]
    line = " ".join(rng.choice(vocabulary) for _ in range(25))
    rows = []
    for i in range(60):
        rows.append(" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 120))) + "\n" + line)
    for base in (3, 4):  # chains of edits, whose ends are no longer similar
        words = rows[base].split(" ")
        for _ in range(70):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    long = [rng.choice(vocabulary) for _ in range(3000)]
    for _ in range(6):
        long[rng.randrange(3000)] = "edited"
        rows.append("\t".join(long))
    rows += [rows[7].upper(), rows[7], "", None, " \n", "one", "ONE", "one two", "two one", "É", "é"]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i, rows[k], 1, "x") for i, k in enumerate(order)]


@pytest.mark.parametrize("size,threshold", [(3, 0.9), (5, 0.8)])
def test_matches_all_pairs(spark, size, threshold):
    rows = sample(size)
    got = similar_groups(spark.createDataFrame(rows, SCHEMA), size=size, threshold=threshold).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, size, round(100 * threshold))


def test_one_of_each_group_stays_and_odd_rows_too(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text, 0, "a"), (2, text + " more", 0, "b"), (9, "other", 0, "c"), (None, text, 0, "d"), (7, None, 0, "e"), (8, None, None, None)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "id", "component"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "8", "9", "None"]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_nodes_of_like_size_are_compared_by_their_sketches():
    rng = np.random.default_rng(5)
    group, component, n = rng.integers(0, 12, 400), rng.integers(0, 30, 400), rng.integers(1, 60, 400)
    sketches = rng.integers(0, 4, (400, 1), dtype=np.uint8)
    asked = []

    def equal(a, b, n, m):
        asked.extend(zip(n.tolist(), m.tolist()))
        return (a == b).all(axis=1)

    found = have_partner(group, component, n, sketches, 80, equal)
    fits = 100 * np.minimum.outer(n, n) >= 80 * np.maximum.outer(n, n)
    pairs = np.equal.outer(group, group) & np.not_equal.outer(component, component) & fits
    assert found.tolist() == (pairs & (sketches == sketches.T)).any(axis=1).tolist()
    assert 0 < len(asked) <= np.triu(pairs).sum()
    assert all(100 * min(p) >= 80 * max(p) for p in asked)
