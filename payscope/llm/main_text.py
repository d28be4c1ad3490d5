"""Extract the main text of web pages with a graphical model on the page tree.

Every block element is a node that belongs to the article or not. Node
potentials come from its tag, its class and id, and its own text; potentials
between parent and child say how membership is handed down. Sum-product
messages, first upward and then downward, give the exact probability of each
node, for all pages of a batch at once. Training maximises the likelihood of
labelled pages, whose gradient needs the same messages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.page_examples import labelled_pages

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
_NAMED = re.compile(r"""(class|id|role|data-main)\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "select", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split()
)
# an opening tag ends open elements of these kinds, up to the nearest of the others
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

TAGS = (
    "article main", "nav menu", "header", "footer", "aside", "form button fieldset", "p", "h1 h2 h3 h4 h5 h6",
    "ul ol dl", "li dt dd", "div section center", "table tbody thead tr", "td th", "figure figcaption", "blockquote pre", "html body",
)
NAMES = (
    r"\b(ads?|advert\w*|sponsor\w*|promo\w*|banner)\b", r"nav|menu|breadcrumb", r"sidebar|widget|related|recommend",
    r"comment|discussion|disqus|\brepl(y|ies)\b", r"cookie|consent|notice|alert|popup|modal|newsletter|subscri",
    r"foot|copyright|legal", r"\bhead(er)?\b|masthead|logo", r"share|social", r"content|article|post|entry|story|main|body",
)
_TAG_NUMBER = {tag: i for i, tags in enumerate(TAGS) for tag in tags.split()}
_NAMES = [re.compile(n, re.I) for n in NAMES]
_SIZES = (1, 25, 80, 200)
FEATURES = 1 + len(TAGS) + len(NAMES) + len(_SIZES) + 4
_name_features: dict[str, list[int]] = {}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    names: str = ""
    label: int = 0
    size: int = 0
    linked: int = 0
    last: str = ""


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)  # node and text, in page order


def parse(source: str) -> Page:
    """Block elements with their texts. Unclosed, stray and wrongly nested tags
    are taken as browsers mostly do; nothing is an error."""
    page = Page([Node("html", -1, 0)])
    stack, run, links = [0], [], 0
    at, end = 0, len(source)

    def text(piece: str) -> None:
        if piece:
            run.append(html.unescape(piece) if "&" in piece else piece)
            if links:
                page.nodes[stack[-1]].linked += len(piece)

    def close_run() -> None:
        words = " ".join("".join(run).split())
        run.clear()
        if words:
            node = page.nodes[stack[-1]]
            node.size, node.last = node.size + len(words), words[-1]
            page.texts.append((stack[-1], words))

    while at < end:
        found = _TAG.search(source, at)
        if not found:
            text(source[at:])
            break
        text(source[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag == "br":
            run.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            continue
        if tag in RAW:
            if not closing:
                stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                # without its end, a script runs to the end, other elements are ignored
                at = stop.end() if stop else end if tag in ("script", "style") else at
            continue
        close_run()
        links = 0
        if tag == "hr":
            continue
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if page.nodes[stack[i]].tag == tag:
                    del stack[i:]
                    break
            continue
        if page.nodes[stack[-1]].tag == "p" and len(stack) > 1:
            stack.pop()
        same, border = CLOSES.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1) if same else ():
            if page.nodes[stack[i]].tag in border:
                break
            if page.nodes[stack[i]].tag in same:
                del stack[i:]
                break
        parent = page.nodes[stack[-1]]
        node = Node(tag, stack[-1], parent.depth + 1, label=parent.label)
        if attributes and "=" in attributes:
            for name, value in _NAMED.findall(attributes):
                if name.lower() == "data-main":
                    node.label = int(value.strip("\"'") == "1")
                else:
                    node.names += " " + value.strip("\"'")
        page.nodes.append(node)
        stack.append(len(page.nodes) - 1)
    close_run()
    return page


def features(node: Node) -> list[int]:
    """Numbers of the features that a node has."""
    own = [0]
    if node.tag in _TAG_NUMBER:
        own.append(1 + _TAG_NUMBER[node.tag])
    if node.names:
        if node.names not in _name_features:
            if len(_name_features) > 50_000:
                _name_features.clear()
            _name_features[node.names] = [1 + len(TAGS) + i for i, n in enumerate(_NAMES) if n.search(node.names.replace("_", "-"))]
        own += _name_features[node.names]
    base = 1 + len(TAGS) + len(NAMES)
    own += [base + i for i, size in enumerate(_SIZES) if node.size >= size]
    base += len(_SIZES)
    if node.size:
        share = node.linked / node.size
        own.append(base + (0 if share == 0 else 1 if share < 0.5 else 2))
        if node.last in ".!?\"”»…":
            own.append(base + 3)
    return own


class Forest:
    """The trees of several pages as arrays, by depth."""

    def __init__(self, pages: list[Page]):
        first = np.cumsum([0] + [len(p.nodes) for p in pages])
        nodes = [(n, n.parent + int(f) if n.parent >= 0 else -1) for p, f in zip(pages, first) for n in p.nodes]
        self.first = first
        self.parent = np.array([p for _, p in nodes], dtype=np.int64)
        depth = np.array([n.depth for n, _ in nodes])
        self.levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]) if nodes else []
        own = [features(n) for n, _ in nodes]
        self.node = np.repeat(np.arange(len(own)), [len(o) for o in own])
        self.feature = np.array([f for o in own for f in o], dtype=np.int64)
        self.label = np.array([n.label for n, _ in nodes], dtype=np.int64)

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of both states of each node, and of both states of its
        parent and itself (zero for roots)."""
        n = len(self.parent)
        inside = np.zeros((n, 2))
        inside[:, 1] = np.bincount(self.node, weights[self.feature], n)
        up = np.zeros((n, 2))
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp(inside[level, None, 0] + pair[:, 0], inside[level, None, 1] + pair[:, 1])
            np.add.at(inside, self.parent[level], up[level])
        belief, joint = inside.copy(), np.zeros((n, 2, 2))
        for level in self.levels[1:]:
            above = belief[self.parent[level]] - up[level]
            both = above[:, :, None] + pair + inside[level][:, None, :]
            both -= both.max(axis=(1, 2), keepdims=True)
            belief[level] = np.logaddexp(both[:, 0], both[:, 1])
            # the same scale for both states keeps the messages below right
            joint[level] = np.exp(both) / np.exp(both).sum(axis=(1, 2), keepdims=True)
        belief -= belief.max(axis=1, keepdims=True)
        states = np.exp(belief)
        return states / states.sum(axis=1, keepdims=True), joint


@dataclass
class PageModel:
    weights: np.ndarray
    pair: np.ndarray

    def extract(self, sources: list[str | None]) -> list[str]:
        pages = [parse(s or "") for s in sources]
        forest = Forest(pages)
        if not pages:
            return []
        content = forest.marginals(self.weights, self.pair)[0][:, 1] > 0.5
        return ["\n\n".join(t for node, t in p.texts if content[f + node]) for p, f in zip(pages, forest.first)]


def train(pages: list[str], steps: int = 400, penalty: float = 0.02) -> PageModel:
    """Fit to pages with ``data-main`` marks (see ``page_examples``)."""
    forest = Forest([parse(p) for p in pages])
    child = forest.parent >= 0
    truth = np.zeros((2, 2))
    np.add.at(truth, (forest.label[forest.parent[child]], forest.label[child]), 1)
    seen = np.bincount(forest.feature, minlength=FEATURES) + 1.0
    weights, pair = np.zeros(FEATURES), np.zeros((2, 2))
    for step in range(steps):
        states, joint = forest.marginals(weights, pair)
        rate = 2.0 / (1 + step / 100)
        miss = forest.label - states[:, 1]
        weights += rate * (np.bincount(forest.feature, miss[forest.node], FEATURES) / seen - penalty * weights / 10)
        pair += rate * ((truth - joint.sum(axis=0)) / child.sum() - penalty * pair / 10)
    return PageModel(weights, pair)


def main_text(pages: DataFrame, model: PageModel, html_col: str = "html") -> Column:
    """A column with the main text of each page: its blocks in page order,
    joined by blank lines. Null or empty pages give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts: list[str] = []
        for start in range(0, len(sources), 200):
            texts += shared.value.extract(sources.slice(start, 200).to_pylist())
        return pa.array(texts, pa.string())

    return extract.asNondeterministic()(F.col(html_col))


def main_text_report(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length."""
    texts = pages.select("page_id", "url", main_text(pages, train(labelled_pages())).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
