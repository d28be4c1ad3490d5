"""Mixtures: budgets by hand, and what comes out. The rows are made up."""

from collections import Counter

import pytest

from payscope.llm.source_mixing import budgets, corpus_mix_report, mix
from pyspark.sql import functions as F


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 30.0), ("b", "y", 20.0), ("c", "z", 1000.0)], "d string, s string, capacity double"
    )
    got = {(r.d, r.s): r.budget for r in budgets(leaves, ["d", "s"], {"d": {"c": 2.0}}, 400).collect()}
    # b can give 50 of its 100; a and c share the other 350 as 1 to 2
    third = 350 / 3
    want = {("a", "x"): 10, ("a", "y"): third - 10, ("b", "x"): 30, ("b", "y"): 20, ("c", "z"): 2 * third}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_documents_follow_the_weights(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 10 else "small", "_") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _epoch string")
    got = mix(df, {"source": F.col("source")}, {}, max_epochs=3).collect()
    words = Counter()
    for r in got:
        words[r.source] += len(r.text.split())
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len(text.split())
    assert words["small"] == 3 * size["small"]
    assert 0 <= size["big"] + size["small"] - 3 * size["small"] - words["big"] < 9
    times = Counter(r.doc_id for r in got if r.source == "small")
    assert set(times.values()) == {3}


def test_bulk_sources_get_half_whatever_their_name(spark):
    sources = ["web"] * 8 + ["books", "news"]
    df = spark.createDataFrame([(i, "a b c", "en", sources[i % 10]) for i in range(2000)], "doc_id long, text string, lang string, source string")
    got = Counter(r.source for r in corpus_mix_report(df).collect())
    assert got["web"] == got["books"] + got["news"] == 1000


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None, None, None), (2, "", "en", "src0"), (None, "a b", "en", "src0"), (3, "a b", None, "src1"), (3, "a b", None, "src1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert corpus_mix_report(df).count() >= 3
    assert corpus_mix_report(df.limit(0)).count() == 0
