"""Shards: every row once, sizes one apart, and reproducible."""

from collections import Counter

from payscope.llm.shard_permutation import permuted, shards
from pyspark.sql import functions as F


def test_it_is_a_permutation_at_every_size(spark):
    for n in (1, 2, 3, 5, 16, 17, 101, 1000):
        got = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 3)).collect()]
        assert sorted(got) == list(range(n))
    assert got != sorted(got)


def test_shards_and_slots(spark):
    rows = [(i // 2 if i % 50 else None, None if i % 7 == 0 else "é" * (i % 5), "x", i) for i in range(403)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    got = shards(df, 16, seed=1).collect()
    assert sorted(r.row_number for r in got) == list(range(403))
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    again = shards(df.repartition(5), 16, seed=1).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert [r.size for r in got if r.checksum == 0] == [1] * sum(1 for r in rows if not r[1])


def test_empty_table(spark):
    assert shards(spark.createDataFrame([], "doc_id long, text string"), 16).count() == 0
