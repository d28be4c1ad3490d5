"""Main text of pages. The pages are made up for the test."""

import numpy as np

from payscope.llm.main_text import Forest, main_text_report, parse, train
from payscope.llm.page_examples import labelled_pages

PAGE = """<!doctype html><title>t</title><style>p{}</style><nav><a href=/>Home</a></nav>
<div class="cookie-banner"><p>We use cookies to improve this site, as you know.</p></div>
<article><h1>A &amp; B</h1><p>First <b>bold</b> para&shy;graph,<br>with a  line break and enough words to be read.
<p>Second one, unclosed; it has <a href="x">a link</a> and goes on for a while.<script>var a = "</p>";</script>
<div class=comments><h3>Comments</h3><p>Nice text, I liked to read it a lot.</p></div></article>
<footer>&copy; someone</footer>"""
SCHEMA = "page_id long, url string, html string, text string"


def test_held_out_pages():
    model = train(labelled_pages(160, seed=1), steps=200)
    forest = Forest([parse(p) for p in labelled_pages(80, seed=2)])
    states, _ = forest.marginals(model.weights, model.pair)
    assert ((states[:, 1] > 0.5) == forest.label).mean() > 0.98


def test_marginals_match_enumeration():
    forest = Forest([parse("<div><p>a</p><ul><li>b</ul></div>")])
    rng = np.random.default_rng(0)
    from payscope.llm.main_text import FEATURES

    weights, pair = rng.normal(size=FEATURES), rng.normal(size=(2, 2))
    n = len(forest.parent)
    score = np.bincount(forest.node, weights[forest.feature], n)
    total = np.zeros((n, 2))
    for code in range(1 << n):
        s = [(code >> i) & 1 for i in range(n)]
        p = np.exp(sum(score[i] * s[i] for i in range(n)) + sum(pair[s[forest.parent[i]], s[i]] for i in range(1, n)))
        for i in range(n):
            total[i, s[i]] += p
    states, _ = forest.marginals(weights, pair)
    assert np.allclose(states, total / total.sum(axis=1, keepdims=True))


def test_report_with_odd_pages(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", "x"), (4, "u", "<<p<a b='>", "x"), (1, "u", PAGE, "x")]
    rows += [(5, "u", "<article><p>" + "Long text here. " * 50_000 + "</article>", "x"), (6, "u", "<div>" * 3000, "x")]
    got = main_text_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 7
    by_id = {r.page_id: r for r in got}
    first, second, third = by_id[1].text.split("\n\n")
    assert first == "A & B" and second.startswith("First bold") and third.startswith("Second one")
    assert by_id[2].text == by_id[3].text == "" and by_id[5].n_chars == 16 * 50_000 - 1
    assert main_text_report(spark.createDataFrame([], SCHEMA)).count() == 0
