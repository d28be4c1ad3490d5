"""Near copies by sketches, against a comparison of all pairs. The texts are
made up for the test."""

import random

import numpy as np

from payscope.llm.odd_sketches import estimated_similarity, least_estimate, near_copies, near_copy_report, odd_sketches, samples
from payscope.llm.set_links import joining_links
from tests.llm.test_similar_texts import SCHEMA, brute_force, sample


def test_matches_all_pairs(spark):
    rows = sample(11)
    got = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 85)


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(1)
    for share in (0.85, 0.9, 0.97, 1.0):
        n = 2000
        both = round(2 * n * share / (1 + share))
        tokens = rng.integers(0, 1 << 63, 2 * n - both, dtype=np.uint64)
        pairs = [estimated_similarity(*np.split(odd_sketches(samples(np.concatenate([t[:n], t[n - both :]]), np.array([0, n, 2 * n]))), 2))[0]
                 for t in (tokens ^ np.uint64(rng.integers(1 << 62)) for _ in range(40))]
        assert abs(np.mean(pairs) - share) < 0.02
        assert min(pairs) > least_estimate(share)


def test_links_inside_a_group_match_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 62, 150, dtype=np.uint64)
    sets = []
    for i in range(700):
        own = base.copy()
        changed = rng.random(150) < rng.choice([0.02, 0.1, 0.4])
        own[changed] = rng.integers(0, 1 << 62, changed.sum(), dtype=np.uint64)
        sets.append(np.unique(own if i % 10 else own[:20]))
    label = np.arange(700)
    for i in range(700):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                label[label == label[i]] = label[j]
    links = joining_links(sets, np.arange(700), np.full(700, -1), 80)
    joined = np.arange(700)
    for a, b in links:
        assert joined[a] != joined[b]
        joined[joined == joined[a]] = joined[b]
    assert len(links) == 700 - len(set(label))
    assert all((joined == joined[i]).sum() == (label == label[i]).sum() for i in range(700))


def test_report_keeps_the_smallest_id(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text, 0, "a"), (2, text + " more", 0, "b"), (9, "other", 0, "c"), (7, None, 0, "e"), (None, text, 0, "d")]
    got = {r.doc_id: (r.component_id, r.kept) for r in near_copy_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {5: (2, False), 2: (2, True), 9: (9, True), 7: (7, True), None: (None, True)}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
