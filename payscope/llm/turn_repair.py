"""Repair the structure of damaged conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. Damaged ones are edited: keep a turn, give it another
role, delete it or insert an empty one. Blank turns and repeats of an earlier
turn must go, and a kept turn that breaks off costs extra. Of the cheapest edits, those whose
letters (D, I, K, R) come first in the alphabet are taken.

The cheapest way on from each of four states (nothing yet, after a system, a
user's or an assistant's turn) is a Viterbi recursion from the last turn to the
first. It runs over all conversations in parallel, in chunks of equal size that
pay no regard to where conversations begin:

* A chunk that lies inside one long conversation starts from a speculative cost
  vector. Fix-up passes rerun it from the vector that its successor really has,
  but only until old and new vectors differ by a constant, because the turns
  before that are decided alike. Passes end when no chunk's start is in doubt.
* Forward, each chunk is a map from the state it is entered in to the state
  it leaves. Maps are composed in doubling steps.
* With costs and entry states known, every chunk traces its edits by itself.

A turn is one byte in these steps. The texts are moved once, to be put together.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.shard_permutation import numbered
from payscope.session import stored

CHUNK = 1 << 16
BATCH = 1024
SPACE = " \t\n\x0b\x0c\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DELETE, REROLE, INSERT, BROKEN_OFF = 4, 3, 3, 3
NEXT_SPEAKER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = bytes([0, 2 * INSERT, INSERT, 0])
MUST_GO = 0
Reader = Iterator[pa.RecordBatch]


def kept_state(initial: str, state: int) -> int | None:
    """The state after a turn that keeps its role, if it may stand here."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    speaker = {"u": USER, "a": ASSISTANT}.get(initial)
    return speaker if speaker == NEXT_SPEAKER[state] else None


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of what can be done with a turn."""
    found = [("D", DELETE, state)]
    if symbol != MUST_GO:
        initial, extra = "sua-"[(symbol - 1) // 2], BROKEN_OFF * ((symbol - 1) % 2)
        kept = kept_state(initial, state)
        if kept is not None:
            found.append(("K", extra, kept))
        found.append(("R", REROLE + extra, NEXT_SPEAKER[state]))
    return found


def _costs(after: bytes, symbol: int) -> list[int]:
    """Cost to go from each state before a turn, by the costs after it."""
    own = [min(cost + after[to] for _, cost, to in _choices(symbol, state)) for state in range(4)]
    for _ in range(2):  # an inserted turn can follow another
        own = [min(own[state], INSERT + own[NEXT_SPEAKER[state]]) for state in range(4)]
    return own


@lru_cache(maxsize=None)
def costs_before(after: bytes, symbol: int) -> bytes:
    """The same less the least cost: vectors that differ by a constant are equal."""
    own = _costs(after, symbol)
    return bytes(c - min(own) for c in own)


@lru_cache(maxsize=None)
def edits_of(after: bytes, symbol: int, state: int) -> tuple[str, int]:
    """The first letters in the alphabet among the cheapest, and the next state."""
    costs, letters = _costs(after, symbol), ""
    while True:
        ways = [(letter, to) for letter, cost, to in _choices(symbol, state) if cost + after[to] == costs[state]]
        if INSERT + costs[NEXT_SPEAKER[state]] == costs[state]:
            ways.append(("I", NEXT_SPEAKER[state]))
        letter, state = min(ways)
        letters += letter
        if letter != "I":
            return letters, state


def trace(symbols: bytes, after: bytes, state: int) -> tuple[list[str], int]:
    """The edits of successive turns of one conversation, and the state they leave."""
    vectors = []
    for symbol in reversed(symbols):
        vectors.append(after)
        after = costs_before(after, symbol)
    edits = []
    for symbol in symbols:
        letters, state = edits_of(vectors.pop(), symbol, state)
        edits.append(letters)
    return edits, state


def first_costs(symbols: bytes, after: bytes, known: tuple[bytes, bytes] | None = None) -> bytes:
    """Costs before the first turn. ``known`` is an earlier vector for the end
    and its result, which holds again once both runs are equal."""
    old = known[0] if known else None
    for symbol in reversed(symbols):
        if after == old:
            return known[1]
        after = costs_before(after, symbol)
        old = old and costs_before(old, symbol)
    return after


def _tables(rows: Callable[..., Iterator[tuple]], **types: pa.DataType) -> Callable[[Reader], Reader]:
    """Turn a generator of rows over rows into one over Arrow batches."""

    def run(batches: Reader) -> Reader:
        source = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = rows(source)
        while held := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.values())], names=list(types))

    return run


def _pack(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Chunks of successive turns: symbols, and where conversations begin."""
    for chunk, turns in groupby(rows, lambda r: r[0]):
        symbols, starts, first, last = bytearray(), bytearray(), None, None
        for _, _, key, symbol in turns:
            starts.append(key != last)
            symbols.append(symbol)
            first, last = key if first is None else first, key
        inner = starts.find(1, 1) < 0
        yield chunk, bytes(symbols), bytes(starts), first, last, inner, first_costs(symbols if inner else symbols[: starts.find(1, 1)], AT_END)


def _settled(chunks: DataFrame) -> DataFrame:
    """The chunks with ``after``, the costs at their ends as they really are."""
    following = chunks.select((F.col("chunk") - 1).alias("chunk"), F.col("first").alias("next_first"))
    chunks = chunks.join(following, "chunk", "left").withColumn("goes_on", F.coalesce(F.col("last") == F.col("next_first"), F.lit(False)))
    chunks = stored(chunks.drop("next_first", "first", "last"), "turn-chunks")
    heads = chunks.select("chunk", "inner", "goes_on", F.lit(AT_END).alias("assumed"), "head")

    def rerun(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk, symbols, assumed, head, after in rows:
            yield chunk, after, first_costs(symbols, after, (assumed, head))

    fix = _tables(rerun, chunk=pa.int64(), assumed=pa.binary(), head=pa.binary())
    while True:
        real = heads.select((F.col("chunk") - 1).alias("chunk"), F.col("head").alias("after"))
        doubt = heads.filter("inner and goes_on").join(real, "chunk").filter("after != assumed").select("chunk", "assumed", "head", "after")
        if not doubt.limit(1).count():
            break
        doubt = chunks.select("chunk", "symbols").join(doubt, "chunk")
        fixed = doubt.mapInArrow(fix, "chunk long, assumed binary, head binary").withColumnsRenamed({"assumed": "a", "head": "h"})
        heads = heads.join(fixed, "chunk", "left").select(
            "chunk", "inner", "goes_on", F.coalesce("a", "assumed").alias("assumed"), F.coalesce("h", "head").alias("head")
        )
        heads = stored(heads, "chunk-heads")
    after = F.when(F.col("goes_on"), F.col("after")).otherwise(F.lit(AT_END)).alias("after")
    return chunks.join(real, "chunk", "left").select("chunk", "symbols", "starts", "goes_on", after)


def _entered(chunks: DataFrame) -> DataFrame:
    """``chunk`` and ``entry``, the state in which a chunk's first turn is met."""

    def leave(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk, symbols, starts, after in rows:
            cut = starts.rfind(1)
            if cut > 0:  # a conversation that begins in this chunk
                yield chunk, [trace(symbols[cut:], after, NOTHING)[1]] * 4
            else:
                yield chunk, [trace(symbols, after, state)[1] for state in range(4)]

    run = _tables(leave, chunk=pa.int64(), exits=pa.list_(pa.int32()))
    maps = chunks.filter("goes_on").select("chunk", "symbols", "starts", "after").mapInArrow(run, "chunk long, exits array<int>")
    maps, step = stored(maps, "chunk-exits"), 1
    while maps.filter("array_min(exits) < array_max(exits)").limit(1).count():
        earlier = maps.select((F.col("chunk") + step).alias("chunk"), F.col("exits").alias("earlier"))
        # without an earlier chunk the conversation begins here
        before = F.coalesce("earlier", F.array(*[F.lit(NOTHING)] * 4))
        maps = maps.join(earlier, "chunk", "left").select("chunk", F.transform(before, lambda s: F.get("exits", s)).alias("exits"))
        maps, step = stored(maps, "chunk-exits"), 2 * step
    return maps.select((F.col("chunk") + 1).alias("chunk"), F.get("exits", F.lit(NOTHING)).alias("entry"))


def _turn_edits(turns: DataFrame, size: int) -> DataFrame:
    """``row_number`` and ``edits`` of the turns ``row_number``, ``key``, ``symbol``."""
    chunk = F.floor(F.col("row_number") / size).cast("long").alias("chunk")
    pack = _tables(
        _pack, chunk=pa.int64(), symbols=pa.binary(), starts=pa.binary(), first=pa.string(), last=pa.string(), inner=pa.bool_(), head=pa.binary()
    )
    packed = turns.select(chunk, "row_number", "key", "symbol").repartition("chunk").sortWithinPartitions("row_number")
    packed = packed.mapInArrow(pack, "chunk long, symbols binary, starts binary, first string, last string, inner boolean, head binary")
    chunks = stored(_settled(stored(packed, "turn-chunks")), "settled-chunks")

    def follow(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk, symbols, starts, goes_on, after, state in rows:
            cuts = [0, *(i for i in range(1, len(starts)) if starts[i]), len(starts)]
            for a, b in zip(cuts, cuts[1:]):
                ends = b < len(starts) or not goes_on
                edits, state = trace(symbols[a:b], AT_END if ends else after, state)
                if ends:
                    edits[-1] += "I" * (AT_END[state] // INSERT)
                    state = NOTHING
                for i, letters in enumerate(edits, chunk * size + a):
                    yield i, letters

    whole = chunks.join(_entered(chunks), "chunk", "left").select(
        "chunk", "symbols", "starts", "goes_on", "after", F.coalesce("entry", F.lit(NOTHING)).alias("entry")
    )
    return whole.mapInArrow(_tables(follow, row_number=pa.int64(), edits=pa.string()), "row_number long, edits string")


def _key(conv_col: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(conv_col).cast("string")), F.lit(""))


def _with_edits(chats: DataFrame, conv_col: str, size: int) -> DataFrame:
    """All turns in order, each conversation in one partition: an edit (without
    text) comes before the turn that it belongs to."""
    text = F.coalesce("text", F.lit(" "))
    turns = chats.select(
        _key(conv_col).alias("key"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        text.alias("text"),
    )
    order = ["key", "turn", "role", "digest"]
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    small = turns.select(*order, (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    small = stored(numbered(small, order), "ordered-turns")
    # the first of equal turns; the others find no row here
    first = small.groupBy("key", "role", "digest").agg(F.min("row_number").alias("row_number")).select("row_number", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("truncated"), "truncated").otherwise("")
    small = small.join(first, "row_number", "left").withColumn("fault", fault)
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    kind = F.when(kind == 0, 4).otherwise(kind)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(2 * kind - 1 + (F.col("fault") == "truncated").cast("int"))
    small = stored(small.select("row_number", *order, "fault", symbol.cast("int").alias("symbol")), "judged-turns")
    edits = small.join(_turn_edits(small, size), "row_number").select(*order, "row_number", "fault", "edits", F.lit(None).cast("string").alias("text"))
    none = F.lit(None)
    texts = turns.select(*order, none.cast("long").alias("row_number"), none.cast("string").alias("fault"), none.cast("string").alias("edits"), "text")
    both = edits.unionAll(texts).repartition("key")
    return both.sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "digest", F.col("row_number").asc_nulls_last()).drop("digest", "row_number")


def _paired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Key, turn, role, text, fault and edits of every turn."""
    waiting = deque()
    for key, turn, role, fault, edits, text in rows:
        if text is None:
            waiting.append((fault, edits))
        else:
            yield key, turn, role, text, *waiting.popleft()


def _sound_turns(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of the turns that one conversation has after its repair."""
    state = NOTHING
    for _, _, role, text, _, edits in rows:
        for letter in edits:
            if letter == "K":
                state = kept_state(role[:1], state)
                yield role, text, letter
            elif letter != "D":
                state = NEXT_SPEAKER[state]
                yield ROLES[state], text if letter == "R" else "", letter


def repaired_conversations(chats: DataFrame, conv_col: str = "conv_id", chunk_turns: int = CHUNK) -> DataFrame:
    """``chats`` (``turn``, ``role``, ``text`` and a conversation's id) after
    the repair: the id, ``position`` from 0, ``role``, ``text`` and ``edit``
    (K kept, R given another role, I inserted).

    Turns are taken by number, unknown ones first; equal numbers by role. Roles
    count by their first letter. A null text is blank, a null role is none of
    the three. Rows without a conversation are one of their own. Other columns
    are left out. Conversations of which nothing remains have no rows.
    """

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(_paired(rows), lambda r: r[0]):
            for position, (role, text, letter) in enumerate(_sound_turns(turns)):
                yield key, position, role, text, letter

    run = _tables(repair, key=pa.string(), position=pa.int64(), role=pa.string(), text=pa.string(), edit=pa.string())
    sound = _with_edits(chats, conv_col, chunk_turns).mapInArrow(run, "key string, position long, role string, text string, edit string")
    conv = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(chats.schema[conv_col].dataType)
    return sound.select(conv.alias(conv_col), "position", "role", "text", "edit")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(chats: DataFrame, conv_col: str = "conv_id", chunk_turns: int = CHUNK) -> DataFrame:
    """Per conversation: missing turn numbers, faults, neighbouring roles that
    cannot follow each other, the cost and letters of the repair, and a
    checksum of the repaired turns. Turns are read one after the other, so a
    conversation of any length needs little memory."""

    def summarise(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(_paired(rows), lambda r: r[0]):
            count = dict.fromkeys(COUNTS, 0)
            letters, lines = [], hashlib.sha256()

            def counted() -> Iterator[tuple]:
                first = last = before = None
                for row in turns:
                    _, turn, role, _, fault, edits = row
                    if fault:
                        count[fault] += 1
                    if turn is not None:
                        first = turn if first is None else first
                        count["gaps"] += 0 if last is None or turn == last else turn - last - 1
                        last = turn
                    if before is not None and before + role[:1] not in ("su", "ua", "au"):
                        count["illegal"] += 1
                    before = role[:1]
                    count["cost"] += DELETE * edits.count("D") + REROLE * edits.count("R") + INSERT * edits.count("I")
                    if fault == "truncated" and "D" not in edits:
                        count["cost"] += BROKEN_OFF
                    letters.append(edits)
                    yield row

            for i, (role, text, _) in enumerate(_sound_turns(counted())):
                lines.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield key, *count.values(), "".join(letters), lines.hexdigest()

    types = {"key": pa.string(), **dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}
    schema = ", ".join(f"{name} {'long' if t == pa.int64() else 'string'}" for name, t in types.items())
    report = _with_edits(chats, conv_col, chunk_turns).mapInArrow(_tables(summarise, **types), schema)
    conv = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(chats.schema[conv_col].dataType)
    return report.select(conv.alias(conv_col), *COUNTS, "audit", "repaired_sha256")
