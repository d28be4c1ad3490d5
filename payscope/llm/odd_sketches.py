"""Find near copies by MinHash, with odd sketches to check the candidates.

Every set of word shingles is sampled by 240 MinHash values. Forty bands of six
values are the index keys: sets with Jaccard similarity 0.85 agree in none of
them once in 150 million pairs, more similar ones still more rarely.

The same values are folded into an odd sketch: each value flips one of 1,024
bits, so a bit tells whether an odd number of values fell on it. Values that
two sets have in common cancel out when their sketches are XORed, and the ones that
remain count the values that differ. For very similar sets these are few, which is where
such a sketch is most precise. Pairs whose count is beyond what
chance allows at the threshold are dropped, all others are decided on the full sets.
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

BANDS, ROWS = 40, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
_RANDOM = np.random.default_rng(20250301).integers(0, 1 << 63, (2, SAMPLES), dtype=np.uint64)
_MASKS, _FACTORS = _RANDOM[0], _RANDOM[1] * np.uint64(2) + np.uint64(1)


def samples(runs: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The MinHash values of texts that have shingles, one row each."""
    starts = before[:-1][np.diff(before) > 0]
    values = np.empty((SAMPLES, len(starts)), dtype=np.uint64)
    if len(starts):
        for i in range(SAMPLES):
            values[i] = np.minimum.reduceat((runs ^ _MASKS[i]) * _FACTORS[i], starts)
    return np.ascontiguousarray(values.T)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of every text."""
    bands = values.reshape(len(values), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + bands[:, :, row])
    return keys


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """Parity of the number of values on each bit, as bytes."""
    found = np.empty((len(values), SKETCH_BITS // 8), dtype=np.uint8)
    for a in range(0, len(values), 256):  # the counts of all texts at once would be large
        part = values[a : a + 256]
        bit = mix(part + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
        flat = np.arange(len(part))[:, None] * SKETCH_BITS + bit.astype(np.int64)
        counts = np.bincount(flat.ravel(), minlength=len(part) * SKETCH_BITS)
        found[a : a + 256] = np.packbits((counts & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)
    return found


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the sets behind pairs of sketches."""
    odd = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    left = np.maximum(1 - 2 * odd / SKETCH_BITS, 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS * np.log(left) / (4 * SAMPLES)


def least_estimate(threshold: float) -> float:
    """An estimate for similar sets is lower than this once in a billion pairs."""
    sampled = threshold * (1 - threshold) / SAMPLES
    collisions = 1 / SKETCH_BITS
    return threshold - 6 * math.sqrt(sampled + collisions / 4)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.85
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component``: the smallest id that links
    reach from the document, itself included.

    Words are runs without ASCII white space, compared with A to Z in lower
    case. Two documents link when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``threshold`` (0.85 or more, to two
    decimals). A text of fewer words has its whole word sequence as its only
    shingle. Null texts and texts without words link with nothing. Rows that
    share an id come out once each and count as one document with several
    texts; rows without an id are left out of groups and keep a null component.
    Other columns are ignored.
    """
    if not 0.85 <= threshold <= 1:
        raise ValueError("threshold must be at least 0.85 and at most 1")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(lower_ascii(batch["text"])):
                runs, before = shingles(block, size)
                sets = [np.unique(runs[a:b]) for a, b in zip(before[:-1], before[1:])]
                values = samples(runs, before)
                keys, sketches = iter(band_keys(values).view(np.int64)), iter(odd_sketches(values))
                rows = [(next(keys), next(sketches).tobytes()) if len(s) else (None, None) for s in sets]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["id"].slice(block.first, len(block)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        "sketch": pa.array([r[1] for r in rows], pa.binary()),
                        "keys": pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                    }
                )

    sets = texts.mapInArrow(describe, "id long, n_shingles long, digest binary, sketch binary, keys array<long>")
    least = least_estimate(threshold)
    return similar_components(
        stored(sets, "sketched-sets"), texts, size, round(100 * threshold), lambda a, b, n, m: estimated_similarity(a, b) >= least
    )


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Groups of documents that share 85 % of their 5-word shingles, of which
    the document with the smallest id is kept."""
    return near_copies(docs).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
