"""Find groups of texts whose word shingles overlap strongly.

A similarity join on sets of word shingles by prefix filtering, with
combinations of tokens as index keys where single tokens are too common:

* One order of all shingles puts rare ones first. Two sets with Jaccard
  similarity ``t`` or more share a shingle among their first
  ``n - ceil(t * n) + 1``.
* A first pass counts shingles in a fixed table of buckets over all texts.
  Shingles of clearly overfull buckets form the *frequent* class, ordered by
  count; all others are *rare*.
* Rare shingles of the prefix are index keys by themselves. If a prefix reaches
  into the frequent class it is extended by ``c`` shingles, so that similar
  sets share at least ``c + 1`` of them. Frequent shingles fall into ``c``
  subclasses, so two of the shared ones are in the same: pairs from one subclass
  are the keys. ``c`` grows with the size class of the set, which keeps the
  number of pairs in proportion to the set.

Profiles (how many shingles of a set fall into each of 256 ranges) bound the
overlap of a pair from above, so the texts of most unlike pairs are never
compared. ``set_links`` makes groups of the candidates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.set_links import lower_ascii, similar_components
from payscope.session import stored
from payscope.llm.text_blocks import blocks, mix, shingles

COUNT_BITS = 20
_CHUNK = 1 << 14
_FULL = np.iinfo(np.uint16).max


def bucket_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall into each of 2**20 buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for block in blocks(lower_ascii(batch["text"])):
                runs, _ = shingles(block, size)
                total += np.bincount((runs >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            chunks = total.reshape(-1, _CHUNK)
            yield pa.RecordBatch.from_pydict(
                {"chunk": pa.array(range(len(chunks)), pa.int32()), "counts": [c.tobytes() for c in chunks]}
            )

    def add(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CHUNK, dtype=np.int64)
        for batch in group:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([key[0].as_py()], pa.int32()), "counts": [total.tobytes()]})

    schema = "chunk int, counts binary"
    parts = texts.select("text").mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema)
    total = np.zeros((1 << COUNT_BITS) // _CHUNK * _CHUNK, dtype=np.int64).reshape(-1, _CHUNK)
    for chunk, counts in parts.collect():  # 8 MB at any data size
        total[chunk] = np.frombuffer(counts, dtype=np.int64)
    return total.ravel()


def index_keys(tokens: np.ndarray, counts: np.ndarray, limit: float, t: float) -> np.ndarray:
    """The index keys of one set of shingles (sorted, distinct)."""
    n = len(tokens)
    prefix = n - math.ceil(t * n - 1e-9) + 1
    count = counts[(tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    frequent = count > limit
    rare = tokens[~frequent]
    keys = [rare[:prefix]]
    if len(rare) < prefix:
        common = tokens[frequent]
        common = common[np.argsort(count[frequent], kind="stable")]
        # a similar set can be larger by 1 / t and so be in the next size class
        for size in range(n.bit_length(), int(n / t + 1e-9).bit_length() + 1):
            if size == 1:
                keys.append(common)
                continue
            c = max(1, (1 << size) // 32)
            top = np.sort(common[: prefix + c - len(rare)])
            group = top % np.uint64(c)
            for g in range(c):
                own = top[group == g]
                i, j = np.triu_indices(len(own), 1)
                keys.append(mix(mix(own[i] + np.uint64(size)) ^ own[j]))
    return np.unique(np.concatenate(keys))


def profile(tokens: np.ndarray) -> bytes:
    """How many shingles of a set fall into each of 256 ranges."""
    counts = np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256)
    return np.minimum(counts, _FULL).astype(np.uint16).tobytes()


def overlap_possible(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these profiles can have enough shingles in common."""
    least = np.minimum(a.view(np.uint16), b.view(np.uint16))
    return ((100 + percent) * least.sum(axis=1, dtype=np.int64) >= percent * (n + m)) | (least.max(axis=1) == _FULL)


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component``: the smallest id that links
    reach from the document, itself included.

    Words are runs without ASCII white space, compared with A to Z in lower
    case. Two documents link when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``threshold`` (above 0.5, to two
    decimals). A text of fewer words has its whole word sequence as its only
    shingle. Null texts and texts without words link with nothing. Rows that
    share an id come out once each and count as one document with several
    texts; rows without an id are left out of groups and keep a null component. Other columns are ignored.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    percent = round(threshold * 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = bucket_counts(texts, size)
    limit = counts.mean() + 4 * math.sqrt(counts.mean()) + 16
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            for block in blocks(lower_ascii(batch["text"])):
                runs, before = shingles(block, size)
                sets = [np.unique(runs[a:b]) for a, b in zip(before[:-1], before[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": ids.slice(block.first, len(block)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        "sketch": pa.array([profile(s) for s in sets], pa.binary()),
                        "keys": pa.array(
                            [index_keys(s, shared.value, limit, threshold).view(np.int64) if len(s) else None for s in sets],
                            pa.list_(pa.int64()),
                        ),
                    }
                )

    sets = stored(
        texts.mapInArrow(describe, "id long, n_shingles long, digest binary, sketch binary, keys array<long>"), "shingle-sets"
    )
    return similar_components(sets, texts, size, percent, lambda *pair: overlap_possible(*pair, percent))


def similar_text_report(docs: DataFrame) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    groups = similar_groups(docs, size=3, threshold=0.9)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not near copies (5-word shingles, similarity 0.8)
    of one with a smaller id. Rows without an id stay."""
    groups = similar_groups(docs, id_col, text_col)
    copies = groups.filter("id != component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)
