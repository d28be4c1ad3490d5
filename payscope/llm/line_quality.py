"""Clean texts line by line and reject those that lose too much.

Rules look at one line at a time:

* *punctuation*: prose lines end with a closing mark of any script (or are long and
  hold a full stop, or are written in a script without one), and marks and symbols
  make up a small share of their characters;
* *navigation*: menus and link lists are held together by separators, dots or
  arrows, or are three or more capitalised words without the end of a sentence;
* *boilerplate*: rights, licence, cookie and sign-up notices. A phrase of these
  condemns a short line, or one that it makes up a large part of, not an article
  that mentions it.

Lines of text that was wrapped at a fixed width count as one for their end and for
boilerplate.

Failing lines are removed. A document is rejected when more than
``MAX_LOST`` of its characters went with them, or when it is too short or
repeats itself (see ``text_counts``).
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.text_blocks import Block, Fingerprints, blocks, shingles, words

MAX_LOST = 0.5
MAX_MARKS = 0.15
MAX_SEPARATORS = 0.25
MIN_WORDS = 50
# Bytes up to which one boilerplate phrase is enough, and the share of longer lines.
SHORT_LINE = 100
MAX_PHRASES = 0.2
# Characters of a line that can have been wrapped.
MIN_WRAPPED = 40

BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "cookie policy", "we use cookies",
    "accept cookies", "privacy policy", "terms of use", "terms of service", "terms and conditions",
    "subscribe to our", "sign up for our", "enable javascript", "skip to content", "back to top",
)
_SYMBOLS = np.isin(np.arange(256), list(b"[#*$%&|<>]"[1:-1]))
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_SEPARATORS = np.isin(np.arange(256), list(b"|<>~"))
_CLOSING = np.isin(np.arange(256), list(b".!?\"')]:;"))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\"')"))
_CAPITAL = np.isin(np.arange(256), list(range(65, 91)))
_SMALL = np.isin(np.arange(256), list(range(97, 123)))
# arrows and dots that stand between the items of a menu; a pair of quotes is none
_ITEM_MARKS = "\u00b7\u00bb\u203a\u2022\u2192\u25b8"
_OPENING = "\u00ab\u2039"
_ITEM_BYTES = re.compile("|".join([f"{mark}(?=\\s|$)" for mark in _ITEM_MARKS] + list(_OPENING)).encode())
# Thai and Lao mark no end of a sentence
_UNMARKED = range(0x0E00, 0x0F00)
_CHARACTER = np.ones(256, dtype=bool)
_CHARACTER[128:192] = False

_RESULT = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("text", pa.string())]
)
_RESULT_TYPE = T.StructType(
    [T.StructField(f.name, {pa.int64(): T.LongType(), pa.bool_(): T.BooleanType()}.get(f.type, T.StringType())) for f in _RESULT]
)


def _sums(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many flags are set between successive cuts."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[cuts])


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, and the words that lie in a
    3-word window which the text has twice or more (the first included)."""
    starts, ends, before = words(block)
    inside = np.zeros(len(block.data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    # words that touch at the border of two texts
    inside[starts] = True
    n_words = np.diff(before)
    runs, runs_before = shingles(block, 3)
    repeated = np.zeros(len(block), dtype=np.int64)
    for i in np.flatnonzero(n_words > 3):
        own = runs[runs_before[i] : runs_before[i + 1]]
        order = np.argsort(own)
        same = own[order][1:] == own[order][:-1]
        if same.any():
            twice = np.zeros(len(own) + 2, dtype=bool)
            at = np.concatenate((order[1:][same], order[:-1][same]))
            for j in range(3):
                twice[at + j] = True
            repeated[i] = twice.sum()
    return {
        "n_words": n_words,
        "word_chars": _sums(inside & _CHARACTER[block.data], block.offsets),
        "n_symbols": _sums(_SYMBOLS[block.data], block.offsets),
        "n_repeat_words": repeated,
    }


def wrapped_runs(
    block: Block, begin: np.ndarray, end: np.ndarray, first: np.ndarray, last: np.ndarray, closed: np.ndarray
) -> np.ndarray:
    """Where each run of lines begins that wrapping has made of one. A line goes on
    in the next if it has no closing mark and the next word would have made it
    wider than all lines around it, up to the next blank ones."""
    chars = np.concatenate(([0], np.cumsum(_CHARACTER[block.data], dtype=np.int64)))
    width = chars[last] - chars[first]
    apart = np.ones(len(begin), dtype=bool)
    apart[1:] = (begin[1:] != end[:-1]) | np.isin(begin[1:], block.offsets)
    around = np.flatnonzero(apart)
    widest = np.maximum.reduceat(width, around)[np.cumsum(apart) - 1]
    starts, ends, _ = words(block)
    word = chars[ends[np.searchsorted(starts, first)]] - chars[first]
    goes_on = ~closed[:-1] & (width[:-1] >= MIN_WRAPPED) & (width[:-1] + 1 + word[1:] > widest[:-1])
    apart[1:] |= ~goes_on
    return np.flatnonzero(apart)


def _closes(line: bytes) -> tuple[bool, bool]:
    """Whether a line that ends outside ASCII ends as prose does, and whether it
    does so with the end of a sentence."""
    last = line[-4:].decode(errors="ignore")[-1:]
    if last and ord(last) in _UNMARKED:
        return (len(line.decode(errors="ignore")) >= MIN_WRAPPED,) * 2
    kind = unicodedata.category(last) if last and last not in _ITEM_MARKS else ""
    # a closing quote can follow any word
    return kind in ("Po", "Pe", "Pf") or last == "\u00bb", kind == "Po"


def _menu_marks(data: np.ndarray) -> np.ndarray:
    """1 where an arrow or dot stands between items, -1 at opening quotes."""
    found = np.zeros(len(data), dtype=np.int64)
    for mark in _ITEM_BYTES.finditer(data.tobytes()):
        found[mark.start()] = -1 if mark[0].decode() in _OPENING else 1
    return found


def failing_lines(block: Block, begin: np.ndarray, end: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which lines break a rule. ``first`` and ``last`` delimit each line
    without its outer white space; lines are not blank."""
    data = block.data
    ink = data > 32
    total = lambda flags: np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    ink, marks, separators = total(ink), total(_MARKS[data]), total(_SEPARATORS[data])
    size = ink[last] - ink[first]
    tail = data[last - 1]
    closed = _CLOSING[tail]
    sentence = _SENTENCE_END[tail]
    for i in np.flatnonzero(tail >= 128):
        closed[i], sentence[i] = _closes(data[first[i] : last[i]].tobytes())
    dense = marks[last] - marks[first] > MAX_MARKS * size
    starts, _, _ = words(block)
    n_words = np.searchsorted(starts, end) - np.searchsorted(starts, begin)
    arrows = total(_menu_marks(data))
    menu = separators[last] - separators[first] + np.maximum(arrows[last] - arrows[first], 0) > MAX_SEPARATORS * n_words
    capitals = total(_CAPITAL[data[starts]] & _SMALL[data[np.minimum(starts + 1, len(data) - 1)]])
    capitals = capitals[np.searchsorted(starts, end)] - capitals[np.searchsorted(starts, begin)]
    menu |= (capitals == n_words) & (n_words >= 3) & ~sentence
    runs = wrapped_runs(block, begin, end, first, last, closed)
    run = np.searchsorted(runs, np.arange(len(begin)), side="right") - 1
    final = np.append(runs[1:], len(begin)) - 1
    # a long line with a full stop inside is prose that was cut
    stops = total(data == 46)
    cut_prose = (np.add.reduceat(n_words, runs) >= 10) & (stops[last[final]] > stops[first[runs]])
    phrases = np.zeros(len(runs), dtype=np.int64)
    text = data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = text.find(phrase.encode())
        while at >= 0:
            phrases[run[np.searchsorted(begin, at, side="right") - 1]] += len(phrase)
            at = text.find(phrase.encode(), at + 1)
    length = last[final] - first[runs]
    notice = (phrases > 0) & ((length <= SHORT_LINE) | (phrases > MAX_PHRASES * length))
    return dense | menu | (~(closed[final] | cut_prose) | notice)[run]


def clean_block(block: Block) -> dict[str, np.ndarray | list]:
    out: dict = text_counts(block)
    data, offsets = block.data, block.offsets
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:] = data == 10
    cut[offsets] = True
    cut = np.flatnonzero(cut)
    begin, end = cut[:-1], cut[1:]
    # white space at both ends, by way of the words
    starts, ends, _ = words(block)
    head, tail = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    filled = head < tail
    begin, end, head, tail = begin[filled], end[filled], head[filled], tail[filled]
    rows = np.searchsorted(offsets, begin, side="right") - 1
    fails = failing_lines(block, begin, end, starts[head], ends[tail - 1]) if len(begin) else np.zeros(0, bool)
    # equal lines: the newline at the end does not count
    stop = end - (data[end - 1] == 10)
    prints = Fingerprints(data).spans(begin, stop) if len(begin) else np.zeros(0, np.uint64)
    order = np.lexsort((prints, rows))
    again = (prints[order][1:] == prints[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    out["n_dup_lines"] = np.bincount(rows[order][1:][again], minlength=len(block)) if len(order) else np.zeros(len(block), np.int64)
    gone = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(gone, begin[fails], 1)
    np.add.at(gone, end[fails], -1)
    gone = np.cumsum(gone[:-1]) > 0
    ink = (data > 32) & _CHARACTER[data]
    lost, whole = _sums(gone & ink, offsets), _sums(ink, offsets)
    out["n_lost"] = lost
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    out["kept"] = ~out["base_failed"] & (lost <= MAX_LOST * whole)
    out["text"] = [
        data[a:b][~gone[a:b]].tobytes() if n else data[a:b].tobytes() for a, b, n in zip(offsets[:-1], offsets[1:], lost)
    ]
    return out


@F.arrow_udf(_RESULT_TYPE)
def line_quality(texts: pa.Array) -> pa.Array:
    """For each text its counts, the verdict and the text without failing lines."""
    parts = []
    for block in blocks(texts):
        out = clean_block(block)
        arrays = [pa.array(out[f.name], pa.binary()).cast(f.type) if f.name == "text" else pa.array(out[f.name], f.type) for f in _RESULT]
        parts.append(pa.StructArray.from_arrays(arrays, fields=list(_RESULT)))
    return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)


# a filter on the verdict must not run the function again
line_quality = line_quality.asNondeterministic()


def line_quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document. A null text counts as empty."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost"]
    rated = docs.select("doc_id", line_quality("text").alias("q"))
    return rated.select("doc_id", *[F.col(f"q.{n}").alias(n) for n in names])


def keep_clean_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines. All columns stay;
    a column ``n_chars`` is set to the new length. Repeated rows are judged alike."""
    rated = docs.withColumn("_quality", line_quality(text_col)).filter("_quality.kept")
    rated = rated.withColumn(text_col, F.col("_quality.text"))
    if "n_chars" in docs.columns:
        rated = rated.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return rated.select(*docs.columns)
