"""Remove passages that already stand in an earlier document.

Every run of ``length`` bytes that also begins somewhere in an earlier document
is removed, whatever the partitioning. Sorting all suffixes of all texts would
move far more data than the texts, so two exchanges between *slices* (about 2 MB
of documents, dealt by id) and *parts* (ranges of fingerprints) narrow them down:

1. Each window of ``length`` bytes has an anchor, its 20-byte piece with the
   least fingerprint. Neighbouring windows mostly share theirs and form a run.
   Equal windows have equal anchors, so only runs whose anchor another document
   has too can hold repeats.
2. The bytes of those runs are sent to the part of their anchor, each once per
   slice, however many of its documents have it. The part takes them in batches,
   earlier documents first. The windows of a batch, in the order of their bytes,
   are a suffix array. It is looked up in the arrays of the batches before; then
   what is new in it joins them. Arrays of like size are merged, so that there
   are only a few *levels*. The answer says for every window whether an earlier
   document has it.

Fingerprints only choose what is compared; bytes decide what is removed.

``PassageIndex`` keeps such levels on shared storage, so that documents that come
later are also cleaned of what all before them hold.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payscope.llm.text_blocks import Block, Fingerprints, blocks, mix
from payscope.session import stored
from payscope.sources.parted import PartedTable

SLICE_BYTES = 2 << 20
PART_BYTES = 8 << 20
ANCHOR_BYTES = 20
# A part is sorted in this many pieces, one after the other, to save memory.
CELLS = 16
# About as many windows of a piece are looked up, and then added, at a time.
BATCH_WINDOWS = 1 << 16
_NONE = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)

_ANCHORS = "part long, slice long, keys binary"
_RUNS = "part long, slice long, texts binary, sizes binary, owners binary, cells binary"
_REPLY = "step int, part long, slice long, bits binary"
_LEVEL = "part long, cell int, data binary, starts binary, owners binary"
_OUT = "id long, kept binary, spans array<struct<start:long,end:long>>, n_bytes long"


def _table(rows: list[tuple], names: str) -> pa.Table:
    types = {"step": pa.int32(), "part": pa.int64(), "slice": pa.int64(), "cell": pa.int32()}
    columns = list(zip(*rows)) or [()] * len(names.split())
    return pa.table({n: pa.array(c, types.get(n, pa.binary())) for n, c in zip(names.split(), columns)})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _distinct(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts that stand end to end in ``data``: the number of each distinct
    text, in the order of appearance, and where each number appears first."""
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    number = texts.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return number, np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1)) if len(number) else number


class Suffixes:
    """A suffix array: the distinct strings of ``length`` bytes that begin at
    ``starts`` in ``data``, sorted by their bytes, each with its least owner."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int):
        self.data, self.starts, self.owners, self.length = data, starts, owners, length

    @cached_property
    def strings(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=f"S{self.length}")
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        return np.ascontiguousarray(windows[self.starts]).view(f"S{self.length}").ravel()

    def sort(self) -> tuple[Suffixes, np.ndarray]:
        """Sorted and distinct, and the place of each old entry in the result."""
        order = np.argsort(self.strings, kind="stable")
        strings = self.strings[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = strings[1:] != strings[:-1]
        first, place = np.flatnonzero(new), np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        least = np.minimum.reduceat(self.owners[order], first) if len(first) else self.owners
        found = Suffixes(self.data, self.starts[order[first]], least, self.length)
        found.strings = strings[first]
        return found, place

    def find(self, strings: np.ndarray) -> np.ndarray:
        """The owner of each of ``strings``, if this array is sorted, and the
        largest number for those that it does not have."""
        if not len(self.starts):
            return np.full(len(strings), _NONE, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.strings, strings), len(self.starts) - 1)
        return np.where(self.strings[at] == strings, self.owners[at], _NONE)

    def row(self, part: int, cell: int) -> tuple:
        """To be stored, without the bytes that no string covers any more."""
        marks = np.zeros(len(self.data) + 1, dtype=np.int64)
        marks[self.starts] += 1
        marks[self.starts + self.length] -= 1
        covered = np.cumsum(marks[:-1]) > 0
        starts = (np.cumsum(covered) - 1)[self.starts]
        return part, cell, self.data[covered].tobytes(), starts.astype(np.uint32).tobytes(), self.owners.tobytes()

    @staticmethod
    def of_rows(rows: list[dict], length: int) -> Suffixes:
        """Stored arrays, one after the other."""
        data = [np.frombuffer(r["data"], np.uint8) for r in rows]
        before = np.cumsum([0, *map(len, data)])
        starts = [np.frombuffer(r["starts"], np.uint32) + b for r, b in zip(rows, before)]
        owners = [np.frombuffer(r["owners"], np.int64) for r in rows]
        return Suffixes(np.concatenate(data), np.concatenate(starts), np.concatenate(owners), length)


class Levels:
    """A family of suffix arrays over the same bytes. Each is more than twice as
    large as the next, and no string is in two of them. ``stored`` arrays are
    looked up too, but stay as they are."""

    def __init__(self, stored: list[Suffixes]):
        self.stored, self.arrays = stored, []

    def meet(self, batch: Suffixes) -> np.ndarray:
        """The earliest owner of each string of a sorted batch, if the batches came
        in the order of their owners. The strings that are new become a level."""
        least = np.full(len(batch.starts), _NONE, dtype=np.int64)
        for array in self.stored + self.arrays:
            least = np.minimum(least, array.find(batch.strings))
        new = least == _NONE
        if new.any():
            self._add(batch.starts[new], batch.owners[new], batch)
        return np.minimum(least, batch.owners)

    def _add(self, starts: np.ndarray, owners: np.ndarray, batch: Suffixes) -> None:
        like = []
        while self.arrays and len(self.arrays[-1].starts) <= 2 * (len(starts) + sum(len(a.starts) for a in like)):
            like.append(self.arrays.pop())
        starts = np.concatenate([*(a.starts for a in like), starts])
        owners = np.concatenate([*(a.owners for a in like), owners])
        self.arrays.append(Suffixes(batch.data, starts, owners, batch.length).sort()[0])


class _Slice:
    """The documents of one slice in the order of their ids, and their runs:
    from the first window of each to the window after its last."""

    def __init__(self, texts: pa.Table, length: int, parts: int):
        texts = texts.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = texts["slice"][0].as_py()
        self.length, self.parts = length, parts
        self.ids = texts["id"].to_numpy()
        self.block: Block = next(blocks(texts["text"], 1 << 62))
        offsets, count = self.block.offsets, len(self.block.data) - length + 1
        if count <= 0:
            self.starts = self.stops = self.run_ids = np.zeros(0, dtype=np.int64)
            self.anchors = np.zeros(0, dtype=np.uint64)
            return
        least, width, span = Fingerprints(self.block.data).windows(ANCHOR_BYTES), length - ANCHOR_BYTES + 1, 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < width:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        new = np.ones(count, dtype=bool)
        new[1:] = least[1:] != least[:-1]
        edges = np.concatenate((offsets, np.maximum(offsets[1:] - length + 1, offsets[:-1])))
        new[edges[edges < count]] = True
        starts = np.flatnonzero(new)
        stops = np.append(starts[1:], count)
        row = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + length <= offsets[row + 1]
        self.starts, self.stops, self.run_ids = starts[inside], stops[inside], self.ids[row[inside]]
        self.anchors = mix(least[self.starts])

    def part(self, anchors: np.ndarray) -> np.ndarray:
        return (((anchors >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)).astype(np.int64)

    def anchor_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys of the anchors, and the place of each run's."""
        keys = (self.part(self.anchors).astype(np.uint64) << np.uint64(32)) | (self.anchors & _LOW)
        return np.unique(keys, return_inverse=True)

    def keep_shared(self, replies: dict[tuple[int, int], bytes]) -> None:
        """Keep the runs whose anchor is not of one document alone."""
        keys, place = self.anchor_keys()
        shared = np.zeros(len(keys), dtype=bool)
        for part, a, b in _by_part((keys >> np.uint64(32)).astype(np.int64)):
            shared[a:b] = np.unpackbits(np.frombuffer(replies[1, part], np.uint8), count=b - a)
        first = np.full(len(keys), _NONE, dtype=np.int64)
        np.minimum.at(first, place, self.run_ids)
        shared[place[self.run_ids > first[place]]] = True
        kept = shared[place]
        self.starts, self.stops = self.starts[kept], self.stops[kept]
        self.run_ids, self.anchors = self.run_ids[kept], self.anchors[kept]

    def distinct_runs(self) -> None:
        """Order the runs by part and document, and number the distinct ones.
        The first of equal runs is of the earliest document."""
        part = self.part(self.anchors)
        order = np.lexsort((self.run_ids, part))
        self.starts, self.stops, self.run_ids = self.starts[order], self.stops[order], self.run_ids[order]
        self.anchors, part = self.anchors[order], part[order]
        self.sizes = self.stops - self.starts + self.length - 1
        self.run, self.first = _distinct(self.block.data[_ranges(self.starts, self.sizes)], self.sizes)
        self.parted = _by_part(part[self.first])


def _by_part(part: np.ndarray) -> list[tuple[int, int, int]]:
    """Each part with the begin and end of its stretch of the sorted ``part``."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    return [(int(part[a]), int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:])]


def _replies(table: pa.Table) -> dict[tuple[int, int], bytes]:
    return {(r["step"], r["part"]): r["bits"] for r in table.to_pylist()}


def _anchor_asker(length: int, parts: int):
    def ask(texts: pa.Table) -> pa.Table:
        s = _Slice(texts, length, parts)
        keys, _ = s.anchor_keys()
        low = (keys & _LOW).astype(np.uint32)
        rows = [(part, s.number, low[a:b].tobytes()) for part, a, b in _by_part((keys >> np.uint64(32)).astype(np.int64))]
        return _table(rows, "part slice keys")

    return ask


def _answer_anchors(asked: pa.Table) -> pa.Table:
    """A bit for each anchor: whether another slice has it."""
    rows = asked.to_pylist()
    keys = [np.frombuffer(r["keys"], np.uint32) for r in rows]
    every = np.sort(np.concatenate(keys))
    shared = np.append(np.unique(every[1:][every[1:] == every[:-1]]).astype(np.int64), _NONE)
    bits = [np.packbits(shared[np.searchsorted(shared, k)] == k).tobytes() for k in keys]
    return _table([(1, r["part"], r["slice"], b) for r, b in zip(rows, bits)], "step part slice bits")


def _send_runs(s: _Slice) -> pa.Table:
    s.distinct_runs()
    rows = []
    for part, a, b in s.parted:
        run = s.first[a:b]
        texts = s.block.data[_ranges(s.starts[run], s.sizes[run])]
        cells = (s.anchors[run] % np.uint64(CELLS)).astype(np.uint8)
        rows.append((part, s.number, texts.tobytes(), s.sizes[run].astype(np.uint32).tobytes(), s.run_ids[run].tobytes(), cells.tobytes()))
    return _table(rows, "part slice texts sizes owners cells")


def _run_asker(length: int, parts: int):
    def ask(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(texts):
            return _table([], "part slice texts sizes owners cells")
        s = _Slice(texts, length, parts)
        s.keep_shared(_replies(replies))
        return _send_runs(s)

    return ask


class _Part:
    """The runs that all slices sent to one part."""

    def __init__(self, asked: pa.Table, length: int):
        self.length, self.part = length, asked["part"][0].as_py()
        self.slices = asked["slice"].to_pylist()
        whole = lambda name, kind: [np.frombuffer(v.as_buffer(), kind) for v in asked[name]]
        sizes = whole("sizes", np.uint32)
        self.counts = [len(s) for s in sizes]
        self.sizes = np.concatenate(sizes).astype(np.int64)
        self.data, self.owners = np.concatenate(whole("texts", np.uint8)), np.concatenate(whole("owners", np.int64))
        self.run, first = _distinct(self.data, self.sizes)
        self.begins, self.cells = (np.cumsum(self.sizes) - self.sizes)[first], np.concatenate(whole("cells", np.uint8))[first]
        self.windows = self.sizes[first] - length + 1
        self.least = np.full(len(first), _NONE, dtype=np.int64)
        np.minimum.at(self.least, self.run, self.owners)

    def batches(self, cell: int) -> list[np.ndarray]:
        """The distinct runs of a cell, those of earlier documents first."""
        runs = np.flatnonzero(self.cells == cell)
        runs = runs[np.argsort(self.least[runs], kind="stable")]
        number = np.cumsum(self.windows[runs]) // BATCH_WINDOWS
        return np.split(runs, np.flatnonzero(np.diff(number)) + 1)

    def suffixes(self, runs: np.ndarray) -> Suffixes:
        """All windows of some distinct runs, not yet sorted."""
        starts = _ranges(self.begins[runs], self.windows[runs])
        return Suffixes(self.data, starts, np.repeat(self.least[runs], self.windows[runs]), self.length)

    def answer(self, stored=lambda cell: []) -> pa.Table:
        """A bit for each window of each run: whether a document before the
        run's own has it. ``stored`` may give more suffix arrays for a cell."""
        before = np.cumsum(self.windows) - self.windows
        owner = np.empty(self.windows.sum(), dtype=np.int64)
        for cell in range(CELLS):
            levels = Levels(stored(cell))
            for runs in self.batches(cell):
                found, place = self.suffixes(runs).sort()
                owner[_ranges(before[runs], self.windows[runs])] = levels.meet(found)[place]
        rows, at = [], 0
        for number, count in zip(self.slices, self.counts):
            run, own = self.run[at : at + count], self.owners[at : at + count]
            older = owner[_ranges(before[run], self.windows[run])] < np.repeat(own, self.windows[run])
            rows.append((2, self.part, number, np.packbits(older).tobytes()))
            at += count
        return _table(rows, "step part slice bits")


def _run_answerer(length: int):
    return lambda asked: _Part(asked, length).answer()


def _level_scanner(length: int, batch: int):
    """Answer a batch from its own runs and the levels of earlier batches."""

    def answer(asked: pa.Table, levels: pa.Table) -> pa.Table:
        if not len(asked):
            return _table([], "step part slice bits")
        cells = levels["cell"].to_pylist()

        def stored_arrays(cell: int) -> list[Suffixes]:
            arrays = [Suffixes.of_rows(levels.slice(i, 1).to_pylist(), length) for i, c in enumerate(cells) if c == cell]
            for array in arrays:
                array.owners = np.where(array.owners < batch, np.iinfo(np.int64).min, _NONE)
            return arrays

        return _Part(asked, length).answer(stored_arrays)

    return answer


def _leveller(length: int, batch: int):
    """The suffix arrays of a new batch."""

    def build(asked: pa.Table) -> pa.Table:
        part, rows = _Part(asked, length), []
        for cell in range(CELLS):
            found = part.suffixes(np.flatnonzero(part.cells == cell))
            if len(found.starts):
                found.owners = np.full(len(found.starts), batch, dtype=np.int64)
                rows.append(found.sort()[0].row(part.part, cell))
        return _table(rows, "part cell data starts owners")

    return build


def _merger(length: int):
    """One suffix array from those of several levels. They are sorted already,
    and the stable sort only merges such stretches."""

    def merge(levels: pa.Table) -> pa.Table:
        rows = levels.to_pylist()
        merged, _ = Suffixes.of_rows(rows, length).sort()
        return _table([merged.row(rows[0]["part"], rows[0]["cell"])], "part cell data starts owners")

    return merge


def _cut(s: _Slice, replies: dict[tuple[int, int], bytes]) -> pa.Table:
    s.distinct_runs()
    windows = s.stops - s.starts
    of_first = windows[s.first]
    bits = [np.unpackbits(np.frombuffer(replies[2, part], np.uint8), count=of_first[a:b].sum()) for part, a, b in s.parted]
    older = np.concatenate([np.zeros(0, dtype=np.uint8), *bits]).astype(bool)
    # what a run of an earlier document in the slice has is repeated as a whole
    again = np.repeat(s.run_ids > s.run_ids[s.first][s.run], windows)
    repeated = older[_ranges((np.cumsum(of_first) - of_first)[s.run], windows)] | again
    begin = _ranges(s.starts, windows)[repeated]
    marks = np.zeros(len(s.block.data) + 1, dtype=np.int32)
    marks[begin] += 1
    marks[begin + s.length] -= 1
    gone = np.cumsum(marks[:-1]) > 0
    ids, kept, spans, sizes, offsets = [], [], [], [], s.block.offsets
    for i, doc in enumerate(s.ids):
        own = gone[offsets[i] : offsets[i + 1]]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
        ids.append(int(doc))
        spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
        kept.append(s.block.data[offsets[i] : offsets[i + 1]][~own].tobytes())
        sizes.append(len(own))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    columns = {"id": (ids, pa.int64()), "kept": (kept, pa.binary()), "spans": (spans, span), "n_bytes": (sizes, pa.int64())}
    return pa.table({name: pa.array(values, kind) for name, (values, kind) in columns.items()})


def _cutter(length: int, parts: int, all_sent: bool):
    def cut(texts: pa.Table, replies: pa.Table) -> pa.Table:
        s, known = _Slice(texts, length, parts), _replies(replies)
        if not all_sent:
            s.keep_shared(known)
        return _cut(s, known)

    return cut


def _sliced(docs: DataFrame, id_col: str, text_col: str, length: int):
    """The texts grouped into slices, and their number of bytes."""
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES}")
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NONE - 1)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // SLICE_BYTES + 1
    return texts.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices))).groupBy("slice"), total


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """Per document: ``id``, ``kept`` (the bytes that stay, joined), ``spans``
    (removed byte ranges, maximal and in order) and ``n_bytes``.

    Documents with smaller ids are earlier. Null texts count as empty. Rows that
    share an id are one age: neither removes anything from the other. Rows
    without an id come last. Other columns of ``docs`` are ignored. ``length`` is
    at least 20.
    """
    by_slice, total = _sliced(docs, id_col, text_col, length)
    parts = total // PART_BYTES + 1
    # The steps form one plan, in which Spark shuffles the texts, and what the
    # slices ask, only once.
    asked = by_slice.applyInArrow(_anchor_asker(length, parts), _ANCHORS)
    replies = asked.groupBy("part").applyInArrow(_answer_anchors, _REPLY)
    runs = by_slice.cogroup(replies.groupBy("slice")).applyInArrow(_run_asker(length, parts), _RUNS)
    replies = replies.unionAll(runs.groupBy("part").applyInArrow(_run_answerer(length), _REPLY))
    out = by_slice.cogroup(replies.groupBy("slice")).applyInArrow(_cutter(length, parts, False), _OUT)
    return out.withColumn("id", F.when(F.col("id") < _NONE - 1, F.col("id")))


class PassageIndex:
    """What all batches of documents so far hold, stored under ``path``.

    The index is a family of levels, each a suffix array in ``parts`` parts. A new
    batch is compared with every level and then becomes a level itself. Levels of
    like size are merged into one of the next size, so that there are never more
    than the logarithm of all bytes, and a text is rewritten as often at most.

    Since later batches are unknown, all windows are indexed, which takes several
    times the space of the texts. ``expected_bytes`` is about what all batches
    will hold; it sets the number of parts. An index that exists keeps the
    settings that it was made with. One job at a time may add to it.
    """

    def __init__(self, spark: SparkSession, path: str, expected_bytes: int = 1 << 30, length: int = 50):
        self.table = PartedTable(spark, path, StructType.fromDDL(_LEVEL))
        made_with = {"parts": expected_bytes // PART_BYTES + 1, "length": length}
        self.settings = self.table.version()["settings"] or made_with

    def clean(self, docs: DataFrame, batch: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The result of ``remove_repeated_passages`` for a batch, if all documents
        of batches with smaller numbers came before it. The batch is then part
        of the index. Batches are numbered upwards; one that is given again has the
        same result and changes nothing."""
        length, parts = self.settings["length"], self.settings["parts"]
        by_slice, total = _sliced(docs, id_col, text_col, length)
        runs = stored(by_slice.applyInArrow(lambda texts: _send_runs(_Slice(texts, length, parts)), _RUNS), "runs")
        by_part = runs.groupBy("part")
        replies = by_part.cogroup(self.table.read().groupBy("part")).applyInArrow(_level_scanner(length, batch), _REPLY)
        out = by_slice.cogroup(replies.groupBy("slice")).applyInArrow(_cutter(length, parts, True), _OUT)
        out = stored(out.withColumn("id", F.when(F.col("id") < _NONE - 1, F.col("id"))), "cleaned")
        if not self.table.has_merged("batches", batch):
            self._add(by_part.applyInArrow(_leveller(length, batch), _LEVEL), batch, total.bit_length())
        return out

    def _add(self, level: DataFrame, batch: int, size: int) -> None:
        levels, like = self.table.version()["parts"], set()
        while str(size) in levels:
            like.add(str(size))
            size += 1
        if like:
            both = level.unionAll(self.table.read(like))
            level = both.groupBy("part", "cell").applyInArrow(_merger(self.settings["length"]), _LEVEL)
        self.table.replace(level, F.lit(size), ("batches", batch), self.settings, leave_out=like)


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document how much the removal takes and the SHA-256 of the rest."""
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return remove_repeated_passages(docs).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
