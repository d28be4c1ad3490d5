"""Whole texts as byte blocks, for vectorised work inside Arrow batches.

A batch of texts is handled in blocks of a few megabytes (a single longer text
is one block), so that the numpy arrays of a task stay small whatever the
batch holds. Spans of a block are compared by 64-bit fingerprints: a
polynomial over random byte codes, taken modulo 2**64, so that the
fingerprint of any span comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


@dataclass
class Block:
    """Texts number ``first``.. of a batch: their UTF-8 bytes end to end and
    the offsets where each begins (one more for the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of a string or binary column; null counts as empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            break
    else:
        return
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        part = offsets[start : stop + 1]
        yield Block(start, data[part[0] : part[-1]], part - part[0])
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= BLOCK_BYTES + 1:
            _powers[str(base)] = known
    return known[:n]


class Fingerprints:
    """Fingerprints of any spans of a byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=self.sums[1:])
        self.back = _power(_INVERSE, len(data) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Of every window of ``length`` bytes, by where it starts."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) of a
    block, and for each text the number of words before it (one more for the
    total). Texts are told apart even where no space lies between them."""
    inside = ~_SPACE[block.data]
    if not len(inside):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(len(block) + 1, dtype=np.int64)
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[block.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the runs of ``size`` words inside each text, in order,
    and for each text the number of runs before it. A text with fewer words
    has its whole word sequence as its only run; without words it has none."""
    starts, ends, before = words(block)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(block) + 1, dtype=np.int64)
    word = Fingerprints(block.data).spans(starts, ends)
    step = np.uint64(0x2545F4914F6CDD1D)
    runs = np.zeros(max(len(word) - size + 1, 0), dtype=np.uint64)
    for j in range(size):
        runs = runs * step + word[j : j + len(runs)]
    runs = mix(runs)
    counts = np.diff(before)
    full = np.maximum(counts - size + 1, 0)
    kept = np.zeros(len(word), dtype=bool)
    marks = np.zeros(len(word) + 1, dtype=np.int64)
    np.add.at(marks, before[:-1], full > 0)
    np.add.at(marks, before[:-1] + full, -(full > 0).astype(np.int64))
    kept = np.cumsum(marks[:-1]) > 0
    values = np.zeros(len(word), dtype=np.uint64)
    values[: len(runs)] = runs
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.uint64(counts[i])
        for w in word[before[i] : before[i + 1]]:
            short = mix(np.array([short * step + w]))[0]
        values[before[i]], kept[before[i]] = short, True
        full[i] = 1
    return values[kept], np.concatenate(([0], np.cumsum(full)))
