"""Removal of repeated passages, against a brute-force version. The texts are
made up for the test."""

import hashlib
import random

from payscope.llm import repeated_passages
from payscope.llm.repeated_passages import PassageIndex, Suffixes, remove_repeated_passages, repeated_passage_report

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "doc_id long, text string, slice string, id string"


def brute_force(rows, length=50):
    texts = [(i if i is not None else 1 << 62, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, t in texts:
        for p in range(len(t) - length + 1):
            w = t[p : p + length]
            first[w] = min(first.get(w, i), i)
    out = []
    for (i, t), (doc, *_) in zip(texts, rows):
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < i:
                gone[p : p + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((doc, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def sample(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passage = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passage) if rng.random() < 0.5 else " ".join(word() for _ in range(30)) for _ in range(rng.randint(1, 6))]
        rows.append((i * 7 % 120, rng.choice(["", " "]).join(parts), "x", "y"))
    near = rows[3][1]
    rows += [(200 + i, near[: 40 + i] + "#" + near[41 + i :], None, None) for i in range(15)]
    rows += [(300, None, None, None), (301, "", None, None), (302, "a" * 49, None, None), (303, "a" * 130, None, None),
             (304, "a" * 51, None, None), (5, rows[5][1], None, None), (None, rows[7][1], None, None), (305, passage[0][:50], None, None)]
    return rows


def test_matches_brute_force_on_odd_rows(spark):
    for seed in (1, 2):
        rows = sample(seed)
        got = repeated_passage_report(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_small_slices_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 2000)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 5000)
    rows = sample(3)
    got = repeated_passage_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffixes_are_sorted_by_their_bytes():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 3, 3000).astype(np.uint8)  # with zero bytes, also at the ends
    starts, owners = rng.permutation(2990), rng.integers(0, 1000, 2990)
    found, place = Suffixes(data, starts, owners, 5).sort()
    text = lambda start: data[start : start + 5].tobytes()
    want = {}
    for start, owner in zip(starts, owners):
        want[text(start)] = min(want.get(text(start), owner), owner)
    assert [(text(s), o) for s, o in zip(found.starts, found.owners)] == sorted(want.items())
    assert all(text(found.starts[p]) == text(s) for s, p in zip(starts, place))


def cut_in_three_slices(rows):
    """Digest of what stays of each document, by the steps of the removal."""
    ids, texts = [r[0] for r in rows], [r[1].encode() for r in rows]
    table = pa.table({"slice": [i % 3 for i in ids], "id": ids, "text": texts})
    slices = [table.filter(pc.equal(table["slice"], i)) for i in range(3)]
    of = lambda replies, i: replies.filter(pc.equal(replies["slice"], i))
    replies = repeated_passages._answer_anchors(pa.concat_tables(map(repeated_passages._anchor_asker(50, 1), slices)))
    ask = repeated_passages._run_asker(50, 1)
    runs = pa.concat_tables(ask(s, of(replies, i)) for i, s in enumerate(slices))
    replies = pa.concat_tables([replies, repeated_passages._run_answerer(50)(runs)])
    cut = repeated_passages._cutter(50, 1, False)
    got = pa.concat_tables(cut(s, of(replies, i)) for i, s in enumerate(slices)).to_pylist()
    return {r["id"]: hashlib.sha256(r["kept"]).hexdigest() for r in got}


def test_equal_fingerprints_remove_nothing(monkeypatch):
    # nearly all anchors look equal here, so only the bytes can tell the texts apart
    monkeypatch.setattr(repeated_passages.Fingerprints, "windows", lambda self, n: np.zeros(max(len(self.sums) - n, 0), np.uint64))
    rows = sample(4)[:60]
    assert cut_in_three_slices(rows) == {doc: digest for doc, *_, digest in brute_force(rows)}


def test_later_documents_meet_the_levels_of_earlier_ones(monkeypatch):
    families = []

    class Watched(repeated_passages.Levels):
        def meet(self, batch):
            if not self.arrays:
                families.append([])
            least = super().meet(batch)
            sizes = [len(a.starts) for a in self.arrays]
            assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
            strings = np.concatenate([a.strings for a in self.arrays])
            assert len(np.unique(strings)) == len(strings) == sum(sizes)
            families[-1].append((batch.owners.min(), batch.owners.max(), len(sizes)))
            return least

    monkeypatch.setattr(repeated_passages, "Levels", Watched)
    monkeypatch.setattr(repeated_passages, "BATCH_WINDOWS", 100)
    rows = sample(7)[:120]
    assert cut_in_three_slices(rows) == {doc: digest for doc, *_, digest in brute_force(rows)}
    assert max(levels for family in families for *_, levels in family) > 2
    for family in families:
        assert all(before[1] <= after[0] for before, after in zip(family, family[1:]))


def test_batches_meet_what_came_before(spark, tmp_path):
    rows = [r for r in sample(5) if r[0] is not None]
    rng = random.Random(6)
    batches = [[] for _ in range(6)]
    for row in rows:
        batches[rng.choice([0, 0, 0, 1, 2, 3, 5])].append(row)  # one is empty
    open_index = lambda: PassageIndex(spark, str(tmp_path / "index"), expected_bytes=30 << 20)
    clean = lambda i: {
        (r.id, hashlib.sha256(r.kept).hexdigest()) for r in open_index().clean(spark.createDataFrame(batches[i], SCHEMA), i).collect()
    }
    # an id that rises with the batch says the same to the brute-force version
    shifted = [(i * 1000 + r[0], r[1]) for i, batch in enumerate(batches) for r in batch]
    want = {(doc, digest) for doc, *_, digest in brute_force(shifted)}
    got = [clean(i) for i in range(6)]
    assert {(i * 1000 + doc, digest) for i, batch in enumerate(got) for doc, digest in batch} == want
    version = open_index().table.version()
    assert len(version["parts"]) < 5
    assert clean(2) == got[2] and clean(5) == got[5]
    assert open_index().table.version() == version
