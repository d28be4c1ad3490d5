"""Line rules and counts. The texts are made up for the test."""

import random
import re
import textwrap
from collections import Counter

from payscope.llm.line_quality import keep_clean_texts, line_quality_report

SCHEMA = "doc_id long, text string, kept string, n_chars int"
PROSE = " ".join(f"word{i % 37} follows word{i % 41}" for i in range(40)) + "."


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    twice = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))


def test_counts_match_a_plain_version(spark):
    rng = random.Random(5)
    pieces = ["a", "é", "b|", "\n", "\n", " ", " ", "\t", "\x0b", "*x", "漢字", "\xa0", "\r", "ab c ab c ", "line\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts + [None, "", "\n\n", "same\nsame", "same\nsame\n "])]
    got = line_quality_report(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == {r[0]: counts(r[1]) for r in rows}
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_failing_lines_go_and_documents_that_lose_too_much(spark):
    rows = [
        (1, f"Home | News | About\n{PROSE}\nAll rights reserved.", "x", 0),
        (2, PROSE.replace(" ", "!! ").upper(), "x", 0),
        (3, " | ".join(f"item{i}" for i in range(80)), "x", 0),
        (4, None, None, None),
        (5, PROSE, None, None),
    ]
    kept = {r.doc_id: r for r in keep_clean_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(kept) == {1, 5}
    assert kept[1].text == PROSE + "\n" and kept[1].kept == "x" and kept[1].n_chars == len(PROSE) + 1
    assert kept[5].text == PROSE


def test_empty_table(spark):
    assert line_quality_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_articles_that_mention_notices_stay(spark):
    article = f"{PROSE} They read the terms of service. {PROSE.upper()} All rights reserved."
    notice = "All rights reserved. See our privacy policy, our cookie policy, the terms of use and the terms of service, or go back to top."
    rows = [(1, article, "x", 0), (2, f"{PROSE}\n{notice}\nBack to top.", "x", 0)]
    got = {r.doc_id: r.text for r in keep_clean_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: article, 2: f"{PROSE}\n"}


def test_wrapped_prose_stays_whole(spark):
    wrapped = textwrap.fill(f"{PROSE[:-1]} and so they agreed to the terms of service of the new shop in the end.", 72)
    rows = [(1, f"A headline\n\n{wrapped}\n\nHome\nAbout us\nNews", "x", 0), (2, f"{wrapped}\n\n{wrapped.upper()}", "x", 0)]
    got = {r.doc_id: r.text for r in keep_clean_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: f"\n{wrapped}\n\n", 2: rows[1][1]}


# Letters and the end of a sentence; Thai has none. Words are drawn for the test.
SCRIPTS = {
    "Urdu": ("ابپتجدرسشکلمنوی", "۔"),
    "Amharic": ("ሀለመሰረቀበተነአከወደገ", "።"),
    "Armenian": ("աբգդեզէըթիլխկհմն", "։"),
    "Hindi": ("कखगचजटडतदनपबमरल", "।"),
    "French": ("abdeéèilmnoprstu", " \u00bb"),
    "Thai": ("กขคงจชดตทนบปมรลว", ""),
}


def test_prose_of_every_script_stays_and_menus_go(spark):
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(3, 8)))
    line = lambda letters, end: " ".join(word(letters) for _ in range(12)).replace(" ", " \u00ab ", end == " \u00bb") + end
    texts = ["\n".join(line(*script) for _ in range(12)) for script in SCRIPTS.values()]
    menus = ["Home About News Contact:", "Home \u00bb About \u00bb News", "Start \u203a Shop \u203a Cart \u203a", "Home \u00b7 Login \u00b7 Help.", "One \u2192 Two \u2192 Three!"]
    rows = [(i, f"{text}\n{menus[i % len(menus)]}", "x", 0) for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in keep_clean_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text + "\n" for i, text in enumerate(texts)}


def test_very_long_and_repeated_texts(spark):
    text = "\n".join(f"Sentence {i} of{i} a{i} long text says {i * 7} new{i} things." for i in range(60_000))
    got = keep_clean_texts(spark.createDataFrame([(1, text, "x", 0), (1, text, "x", 0)], SCHEMA)).collect()
    assert [r.text == text for r in got] == [True, True]
