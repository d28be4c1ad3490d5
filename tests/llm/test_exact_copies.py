"""Exact copies against a dictionary. The texts are made up for the test."""

import hashlib
import random
import re

import pytest

from payscope.llm.exact_copies import OwnerTrie, drop_exact_copies, exact_copy_report

SCHEMA = "doc_id long, text string, keep_id string, id string"


def sample():
    rng = random.Random(3)
    texts = ["".join(rng.choice("aAbÉé ") for _ in range(rng.randint(0, 7))) for _ in range(500)]
    texts += [None, "", "x" * 100_000, "X" * 100_000, "x" * 99_999]
    return [(i, t, "k", None) for i, t in enumerate(texts)] + [(None, "aaaa", "k", None), (None, "only here", "k", None)]


def test_matches_a_dictionary(spark):
    rows = sample()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(lower(t), []).append(i)
    want = []
    for i, t, *_ in rows:
        own = groups[lower(t)]
        keep = max((x for x in own if x is not None), default=None)
        want.append((i, keep, len(own), i == keep, hashlib.sha256(lower(t).encode()).hexdigest()))
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, exact_copy_report(df).collect()), key=str) == sorted(want, key=str)
    kept = drop_exact_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((w[0] for w in want if w[3]), key=str)


def odd_shapes():
    """Texts that make tries wide, deep or lopsided."""
    rng = random.Random(8)
    short = [bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 8))) for _ in range(4000)]
    shared = b"x" * 5000
    return {
        "short": short,
        "common beginning": [shared[: rng.choice([10, 5000])] + t for t in short],
        "each one byte longer": [b"y" * n for n in range(1500)] + [b"y" * n + b"z" for n in range(1500)],
        "few and long": [bytes([n]) * 40_000 + bytes([m]) for n in range(60) for m in range(3)],
    }


@pytest.mark.parametrize("shape", odd_shapes())
def test_spilled_subtrees_keep_every_text(shape):
    trie, want = OwnerTrie(limit=60_000), {}
    for i, text in enumerate(odd_shapes()[shape]):
        trie.insert(text, i, 1, text)
        want[text] = (i, want.get(text, (0, 0))[1] + 1, text)
    assert trie.spills
    assert sorted(trie.entries()) == sorted(want.values())


def test_empty_table(spark):
    assert exact_copy_report(spark.createDataFrame([], SCHEMA)).count() == 0
