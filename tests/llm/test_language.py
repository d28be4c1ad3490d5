"""Language recognition on held-out rows. The texts are made up for the test."""

import random

from payscope.llm.language import language_report, predict, train

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = {
    "en": "the of and with that this from have which there house water light",
    "de": "der und nicht eine mit für über schön Haus Wasser Licht Straße",
    "fr": "le des une avec pour être très maison eau lumière garçon où",
}


def sample():
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(5, 60))), lang, "x"))
    return rows


def test_held_out_rows_are_recognised(spark):
    rows = sample()
    truth = {r[0]: r[2] for r in rows}
    odd = [(1000, None, "en", "x"), (1001, "123 !?", "en", "x"), (1002, "", None, "x"), (None, "the house", None, "x")]
    got = language_report(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 90 and len(got) == len(rows) + 4
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if r.doc_id in (1000, 1001, 1002)} == {"und"}


def test_without_labels_and_empty(spark):
    df = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert df.select(predict(df, train(df)).alias("p")).first().p.lang == "und"
    assert language_report(df.limit(0)).count() == 0
