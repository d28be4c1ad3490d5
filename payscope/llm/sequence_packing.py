"""Pack tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence give whole sequences first; what is left of
each document (its *rest*) is shorter. Rests are matched by length:

1. Shallow combinations of two or three lengths that fill a sequence exactly
   are enumerated.
2. Non-negative least squares finds how often to repeat each, so that the
   combinations use up the histogram of rest lengths.
3. Repeats are rounded down to what the histogram really holds. Rests of equal
   length are interchangeable, so a rest's number among its equals decides its
   combination, sequence and offset.
4. Rests that no combination takes are laid end to end and cut at sequence
   borders; only the last of these sequences has padding.

The histogram and the plan have a size given by the sequence length alone.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from payscope.session import stored

END = 1
CACHED_WORDS = 400_000


# how the byte-level vocabulary splits text into words
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class WordTokenizer:
    """Token ids of whole texts, remembering those of single words.

    ``path`` is a file of byte-level merge ranks. The split never joins what
    stands before a space with the space, so words with their leading space are
    encoded by themselves. Texts with two spaces in a row or the special token
    are encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokenizer = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.words: dict[str, bytes] = {}
        # half the bytes to store and shuffle, where ids allow it
        self.type = np.dtype("<u2" if len(ranks) < 1 << 16 else "<u4")
        self.code = "H" if self.type.itemsize == 2 else "I"

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned numbers of ``type``."""
        if "  " in text or SPECIAL in text:
            return np.array(self.tokenizer.encode(text, allowed_special="all"), dtype=self.type).tobytes()
        first, *rest = text.split(" ")
        known, encode, code = self.words, self.tokenizer.encode_ordinary, self.code
        if len(known) > CACHED_WORDS:
            known.clear()
        out = [array(code, encode(first)).tobytes()]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array(code, encode(" " + word)).tobytes()
            out.append(ids)
        return b"".join(out)


def combinations(length: int, histogram: np.ndarray) -> np.ndarray:
    """Rows of two or three rest lengths (0: none) that sum to ``length`` and
    occur, longest first. Of three, the smallest is one of the 32 commonest
    lengths up to a third of a sequence."""
    used = histogram > 0
    lengths = np.flatnonzero(used)
    pairs = lengths[lengths * 2 >= length]
    pairs = pairs[used[length - pairs]]
    out = [np.stack([pairs, length - pairs, np.zeros_like(pairs)], axis=1)]
    small = np.argsort(-histogram[: length // 3 + 1], kind="stable")[:32]
    for c in small[used[small]]:
        a = lengths[(lengths * 2 >= length - c) & (length - c - lengths >= c)]
        a = a[used[length - c - a]]
        out.append(np.stack([a, length - c - a, np.full_like(a, c)], axis=1))
    return np.concatenate(out)


def repeats(rows: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts x that minimise ``|A x - histogram|``, where
    column j of A counts the lengths of combination j, by accelerated projected
    gradients; then rounded down to whole numbers that the histogram holds."""
    n = len(histogram)
    if not len(rows):
        return np.zeros(0, dtype=np.int64)
    taken = rows > 0
    target = histogram.astype(float)

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(rows[taken], np.broadcast_to(x[:, None], rows.shape)[taken], n)

    def columns_of(r: np.ndarray) -> np.ndarray:
        return (r[rows] * taken).sum(axis=1)

    # rows and columns sums of A bound its largest singular value
    bound = max(np.bincount(rows[taken], minlength=n).max() * 3.0, 1.0)
    x = np.zeros(len(rows))
    ahead, t = x, 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - columns_of(lengths_of(ahead) - target) / bound)
        following = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, x, t = new + (t - 1) / following * (new - x), new, following
    left = histogram.astype(np.int64).copy()
    whole = np.zeros(len(rows), dtype=np.int64)
    # first what least squares asks for, then as often as lengths are left
    for wanted in (np.floor(x + 0.5).astype(np.int64), None):
        for j in np.argsort(-x, kind="stable"):
            own, each = np.unique(rows[j][taken[j]], return_counts=True)
            times = int((left[own] // each).min())
            if wanted is not None:
                times = min(times, int(wanted[j]))
            if times > 0:
                whole[j] += times
                left[own] -= times * each
    return whole


def _plan(length: int, histogram: np.ndarray) -> tuple[dict[int, np.ndarray], int]:
    """For each rest length the intervals of its numbering that a place in a
    combination takes: first number, first sequence, offset. And how many
    sequences the combinations fill."""
    rows = combinations(length, histogram)
    counts = repeats(rows, histogram)
    rows, counts = rows[counts > 0], counts[counts > 0]
    first = np.concatenate(([0], np.cumsum(counts)))
    taken = np.zeros(length + 1, dtype=np.int64)
    places: dict[int, list] = {}
    for row, sequence, times in zip(rows.tolist(), first.tolist(), counts.tolist()):
        offset = 0
        for size in row:
            if size:
                places.setdefault(size, []).append((int(taken[size]), sequence, offset))
                taken[size] += times
                offset += size
    for size, own in places.items():
        own.append((int(taken[size]), -1, 0))
    return {size: np.array(own, dtype=np.int64) for size, own in places.items()}, int(first[-1])


def _before(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows with equal ``keys``. Rows are
    ordered by ``bucket`` and ``at``; each bucket is summed by itself and then
    shifted by the totals of the buckets before it."""
    inside = Window.partitionBy(*keys, "bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "bucket").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_shift", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    return (
        rows.withColumn("_own", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, [*keys, "bucket"])
        .withColumn(name, F.col("_own") + F.col("_shift"))
        .drop("_own", "_shift")
    )


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``id``, ``start``, ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.

    A document's ids are those of its text and an end id; null counts as empty.
    Every id lies in one piece and no sequence is longer than ``length``.
    Repeated rows are packed each for itself. ``tokenizer`` is a rank file;
    by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(path)
        for batch in batches:
            out: list[tuple] = []
            size, width = 0, words.type.itemsize
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = words.ids(text or "") + END.to_bytes(width, "little")
                n = len(ids) // width
                for start in range(0, n, length):
                    out.append((doc, start, min(length, n - start), ids[width * start : width * (start + length)], n))
                size += len(ids)
                if size > 8 << 20:
                    yield _pieces(out)
                    out, size = [], 0
            if out:
                yield _pieces(out)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = texts.mapInArrow(cut, "id long, start long, length long, ids binary, doc_tokens long")
    pieces = stored(pieces.withColumn("at", F.monotonically_increasing_id()), "pieces")

    # numbers are given without the ids, which come back by the stored row number
    counts = pieces.groupBy("length").count().collect()  # at most one row per length
    histogram = np.zeros(length + 1, dtype=np.int64)
    for size, n in counts:
        histogram[size] = n
    whole = int(histogram[length])
    histogram[length] = 0
    places, packed = _plan(length, histogram)
    shared = docs.sparkSession.sparkContext.broadcast(places)

    # buckets hold about 100,000 rows, also of a very common length
    keys = pieces.select("at", "length", F.shiftright("at", 17).alias("bucket"), F.lit(1).alias("one"))
    keys = _before(keys, ["length"], "one", "number").drop("one")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence = np.full(len(sizes), -1, dtype=np.int64)
            offset = np.zeros(len(sizes), dtype=np.int64)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                if size == length:
                    sequence[own] = numbers[own]
                elif size in shared.value:
                    plan = shared.value[size]
                    i = np.searchsorted(plan[:, 0], numbers[own], side="right") - 1
                    fits = plan[i, 1] >= 0
                    sequence[own] = np.where(fits, whole + plan[i, 1] + numbers[own] - plan[i, 0], -1)
                    offset[own] = plan[i, 2]
            yield pa.RecordBatch.from_pydict(
                {"at": batch["at"], "length": batch["length"], "bucket": batch["bucket"], "sequence_id": sequence, "offset": offset}
            )

    placed = stored(
        keys.select("at", "length", "bucket", "number").mapInArrow(
            place, "at long, length long, bucket long, sequence_id long, offset long"
        ),
        "places",
    )
    loose = _before(placed.filter("sequence_id < 0").withColumn("all", F.lit(0)), ["all"], "length", "tokens_before")
    where = placed.filter("sequence_id >= 0").select("at", "sequence_id", "offset").unionAll(
        loose.select(
            "at",
            (F.floor(F.col("tokens_before") / length) + whole + packed).alias("sequence_id"),
            (F.col("tokens_before") % length).alias("offset"),
        )
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the pieces that cross the end of their sequence, and give the ids
        their full width."""
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                ids = np.frombuffer(r["ids"], f"<u{len(r['ids']) // r['length']}").astype("<u4").tobytes()
                room = length - r["offset"]
                out.append(r | {"length": min(room, r["length"]), "ids": ids[: 4 * room]})
                if r["length"] > room:
                    out.append(
                        r | {"start": r["start"] + room, "length": r["length"] - room, "ids": ids[4 * room :],
                             "sequence_id": r["sequence_id"] + 1, "offset": 0}
                    )
                if len(out) >= 2000:
                    yield pa.RecordBatch.from_pylist(out, schema=batch.schema)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=batch.schema)

    columns = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return pieces.join(where, "at").select(*[c.split()[0] for c in columns.split(", ")]).mapInArrow(split, columns)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, length, ids, total = zip(*rows)
    return pa.RecordBatch.from_pydict(
        {
            "id": pa.array(doc, pa.int64()),
            "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "doc_tokens": pa.array(total, pa.int64()),
        }
    )


def packing_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack(docs, tokenizer).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
