"""Packing: an exact round trip. The texts are made up for the test."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from payscope.llm.sequence_packing import WordTokenizer, pack, packing_report, repeats

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PLAIN = FILE.replace(".tiktoken", ".json")
SCHEMA = "doc_id long, text string, length string, id string"


def sample():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeé,.\n'1") for _ in range(rng.randint(1, 9)))
    texts = [rng.choice([" ", " ", "  ", "\n ", " \t"]).join(word() for _ in range(rng.choice([3, 40, 90, 300]))) for _ in range(300)]
    texts += [None, "", " ", "   ", "a  \n b", "x <|endoftext|> y", " lead", "trail ", "long " * 9000] + ["same text"] * 200
    return [(i, t, "x", None) for i, t in enumerate(texts)]


def test_words_give_the_ids_of_whole_texts():
    plain, words = Tokenizer.from_file(PLAIN), WordTokenizer(FILE)
    for _, text, *_ in sample():
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text or ""), words.type).tolist() == want


def test_every_id_lies_in_one_piece_and_sequences_are_full(spark):
    rows = sample()
    plain = Tokenizer.from_file(PLAIN)
    got = pack(spark.createDataFrame(rows, SCHEMA), FILE, length=256).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length > 0
        by_doc.setdefault(r.id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text, *_ in rows:
        own = sorted(by_doc[i], key=lambda r: r.start)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    totals = []
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        totals.append(sum(r.length for r in own))
    assert max(totals) == 256 and sum(t < 256 for t in totals) <= 1


def test_report_and_empty_table(spark):
    df = spark.createDataFrame([(3, None, None, None)], SCHEMA)
    assert packing_report(df, FILE).collect() == [(3, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0)]
    assert packing_report(df.limit(0), FILE).count() == 0


def test_repeats_use_up_a_histogram_made_of_combinations():
    rows = np.array([[6, 4, 0], [5, 5, 0], [7, 3, 0], [4, 3, 3]])
    histogram = np.zeros(11, dtype=np.int64)
    for row, times in zip(rows, (40, 10, 0, 30)):
        np.add.at(histogram, row[row > 0], times)
    assert repeats(rows, histogram).tolist() == [40, 10, 0, 30]
