"""Recognise the language of texts with naive Bayes over hashed character n-grams.

Letters are taken in lower case; every run of other characters counts as
one blank. All grams of one to four characters are hashed into a fixed
number of features. Training counts features per language over all labelled
rows, in the tasks that read them; the matrix of log probabilities has a
fixed size per language and is broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.text_blocks import Block, blocks

FEATURE_BITS = 16
LONGEST = 4
UNKNOWN = "und"
_letters: list[np.ndarray] = []


def _folding() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    if not _letters:
        table = np.zeros(0x110000, dtype=np.uint32)
        for c in range(0x32000):
            if chr(c).isalpha():
                table[c] = ord(chr(c).lower()[0])
        _letters.append(table)
    return _letters[0]


def grams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all texts of a block, the text of each feature, and
    how many letters each text has."""
    lead = (block.data & 0xC0) != 0x80
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    before = np.concatenate(([0], np.cumsum(lead)))[block.offsets]
    letters = _folding()[points]
    row = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(before))
    n_letters = np.bincount(row[letters > 0], minlength=len(block))
    # one blank for each run of other characters
    keep = letters > 0
    keep[1:] |= (letters[:-1] > 0) | (row[1:] != row[:-1])
    letters, row = letters[keep], row[keep]
    features, rows = [], []
    code = np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, LONGEST + 1):
        code = code[: len(letters) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :] + np.uint64(n)
        hashed = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - FEATURE_BITS)
        inside = row[: len(code)] == row[n - 1 :]
        features.append(hashed[inside].astype(np.int32))
        rows.append(row[: len(code)][inside])
    return np.concatenate(features), np.concatenate(rows), n_letters


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # languages x features, log probabilities
    priors: np.ndarray

    def predict(self, block: Block) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text, and its probability with
        evidence averaged over about a hundred grams."""
        features, rows, n_letters = grams(block)
        if not self.languages:
            return [UNKNOWN] * len(block), np.zeros(len(block))
        scores = np.stack([np.bincount(rows, w[features], len(block)) for w in self.weights], axis=1)
        size = np.maximum(np.bincount(rows, minlength=len(block)), 1)[:, None]
        scores = scores * np.minimum(1, 100 / size) + self.priors * np.minimum(1, 10 / size)
        best = scores.argmax(axis=1)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        sure = np.where(n_letters > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, n_letters)], sure


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a label. Without any, all texts are
    ``und``. The driver receives one count per language and feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for block in blocks(batch["text"]):
                labels = np.array(batch["label"].slice(block.first, len(block)).to_pylist(), dtype=object)
                features, rows, _ = grams(block)
                for label in set(labels):
                    own = (labels == label)[rows]
                    found = np.bincount(features[own], minlength=1 << FEATURE_BITS)
                    counts[label] = counts.get(label, 0) + found
                    texts[label] = texts.get(label, 0) + int((labels == label).sum())
        yield pa.RecordBatch.from_pydict(
            {
                "label": pa.array(list(counts), pa.string()),
                "texts": pa.array([texts[k] for k in counts], pa.int64()),
                "counts": pa.array([c.astype(np.int64).tobytes() for c in counts.values()], pa.binary()),
            }
        )

    def add(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << FEATURE_BITS, dtype=np.int64), 0
        for batch in group:
            texts += sum(batch["texts"].to_pylist())
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"label": pa.array([key[0].as_py()], pa.string()), "texts": [texts], "counts": [total.tobytes()]})

    schema = "label string, texts long, counts binary"
    labelled = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).filter("label is not null")
    rows = labelled.mapInArrow(count, schema).groupBy("label").applyInArrow(add, schema).orderBy("label").collect()
    if not rows:
        return LanguageModel([], np.zeros((0, 1 << FEATURE_BITS)), np.zeros(0))
    counts = np.stack([np.frombuffer(r.counts, dtype=np.int64) for r in rows]) + 0.5
    texts = np.array([r.texts for r in rows], dtype=float)
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel([r.label for r in rows], weights, np.log(texts / texts.sum()))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A column ``struct<lang, score>`` for the texts of ``docs``. A null text,
    or one without letters, is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in blocks(texts):
            lang, sure = shared.value.predict(block)
            langs += lang
            scores.append(sure)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["lang", "score"]
        )

    return score.asNondeterministic()(F.col(text_col))


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document. A quarter of the rows, chosen by a
    checksum of their id, is held out from training."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    model = train(docs.filter(fold != 2))
    scored = docs.select("doc_id", (fold == 2).alias("held_out"), predict(docs, model).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
