"""Labelled pages that the main-text model is trained on.

The pages are made up: common layouts, written as templates whose blanks are
filled with random words. ``data-main="1"`` marks the element that holds the
article and ``data-main="0"`` what does not belong to it inside; elements take
the mark of their parent if they have none.
"""

from __future__ import annotations

import random
import re

LAYOUTS = (
    """<html><head><title>{t}</title><script>var x="<p>";</script></head><body><nav><ul>{menu}</ul></nav><div class="ad">{s}</div>
    <article data-main="1"><h1>{t}</h1>{text}</article><footer>&copy; {t}</footer></body></html>""",
    """<html><body><header><a href="/">{t}</a><p>{s}</p></header><main data-main="1"><h1>{t}</h1><h2>{t}</h2>{text}<ul><li>{s}</li><li>{s}</li></ul>{text}
    <aside data-main="0"><h3>{t}</h3><ul>{menu}</ul></aside></main><aside class="sidebar"><h3>{t}</h3><p>{s}</p><ul>{menu}</ul></aside><footer><p>{s}</p><ul>{menu}</ul></footer></body></html>""",
    """<html><body><div id="header"><h1>{t}</h1><ul class="menu">{menu}</ul></div><div id="wrapper"><div class="post-content" data-main="1"><h2>{t}</h2>{text}
    <div class="share" data-main="0">{menu}</div></div><div id="comments"><h3>{t}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p><p>{p}</p></div>
    <form><label>{t}</label><textarea>{s}</textarea><button>{t}</button></form></div></div><div id="footer"><p>{s}</p></div></body></html>""",
    """<html><body><div class="cookie-notice"><p>{p}</p><button>{t}</button></div><nav class="breadcrumb">{menu}</nav><div class="container"><div class="article-body" data-main="1">
    {text}<blockquote><p>{p}</p></blockquote><div class="advert" data-main="0"><p>{s}</p></div>{text}<table><tr><td>{s}</td><td>{t}</td></tr></table></div>
    <div class="related"><h3>{t}</h3><ul>{menu}</ul><p>{s}</p></div></div><footer class="site-footer"><div>{s}</div></footer></body></html>""",
    """<html><body><section class="hero banner"><p>{s}</p></section><article data-main="1"><header><h1>{t}</h1></header><section>{text}</section><section><h2>{t}</h2>{text}</section>
    <figure><figcaption>{s}</figcaption></figure><section class="comments" data-main="0"><h3>{t}</h3><p>{p}</p><p>{p}</p></section>
    <form class="newsletter" data-main="0"><p>{s}</p><button>{t}</button></form></article><div class="popup notice"><p>{p}</p></div></body></html>""",
    """<html><body><table><tr><td class="nav">{menu}</td><td class="content" data-main="1"><h1>{t}</h1>{text}</td></tr></table><div class="copyright">&copy; {s}</div></body></html>""",
    """<html><body><div><ul>{menu}</ul></div><div data-main="1"><h1>{t}</h1>{text}<pre>{p}</pre></div><div><p>{t}</p><ul>{menu}</ul></div></body></html>""",
    """<html><body><article data-main="1"><p>{s}</p></article><div class="widget sidebar"><p>{p}</p></div><div role="alert" class="notice"><p>{s}</p></div><footer>{s}</footer></body></html>""",
)


def labelled_pages(count: int = 240, seed: int = 1) -> list[str]:
    rng = random.Random(seed)

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("aeiounrstlmd") for _ in range(rng.randint(2, 9))) for _ in range(n))

    def fill(match: re.Match) -> str:
        paragraph = lambda: f"{words(rng.randint(15, 90)).capitalize()}. {words(rng.randint(3, 30)).capitalize()}."
        return {
            "t": lambda: words(rng.randint(1, 8)).capitalize(),
            "s": lambda: words(rng.randint(3, 16)).capitalize() + rng.choice(["", ".", "."]),
            "p": paragraph,
            "text": lambda: "".join(
                f"<p>{paragraph() if rng.random() < 0.8 else words(rng.randint(2, 9)) + '.'}</p>" for _ in range(rng.randint(1, 8))
            ),
            "menu": lambda: "".join(f'<li><a href="/">{words(rng.randint(1, 3))}</a></li>' for _ in range(rng.randint(2, 7))),
        }[match[1]]()

    return [re.sub(r"\{(t|s|p|text|menu)\}", fill, LAYOUTS[i % len(LAYOUTS)]) for i in range(count)]
