"""Find documents with equal texts and choose one of each.

Every distinct text of an Arrow batch goes, once, to the task that owns its
length and content hash. There the whole byte strings are inserted into a
compressed radix (Patricia) trie, so that only truly equal texts meet. The
node where a text ends keeps the id that stays and the number of rows. The
small table of owners is then joined to the documents by digest.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIE_BYTES = 256 << 20
NODE_BYTES = 500
SPILL_BUFFER = 64 << 10
_NO_ID = -(1 << 63)


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Node:
    __slots__ = ("label", "children", "entry", "spill")

    def __init__(self, label: bytes):
        self.label, self.children, self.entry, self.spill = label, {}, None, None


class Spill:
    """The texts below one node, in a temporary file that is open only while it
    is written or read."""

    def __init__(self, folder: str):
        self.path, self.waiting, self.size = os.path.join(folder, uuid.uuid4().hex), [], 0

    def add(self, text: bytes, owner: int, rows: int, digest: bytes) -> None:
        self.waiting.append((text, owner, rows, digest))
        self.size += len(text) + NODE_BYTES
        if self.size > SPILL_BUFFER:
            with open(self.path, "ab") as file:
                pickle.dump(self.waiting, file)
            self.waiting, self.size = [], 0

    def read(self) -> Iterator[tuple]:
        if os.path.exists(self.path):
            with open(self.path, "rb") as file:
                end = os.fstat(file.fileno()).st_size
                while file.tell() < end:
                    yield from pickle.load(file)
        yield from self.waiting


class OwnerTrie:
    """Byte strings with their owners. Beyond ``limit`` bytes of labels and
    nodes, subtrees move to temporary files. Texts that belong there follow
    them without the bytes that lead there, and each file becomes a trie of its own
    at the end."""

    def __init__(self, limit: int = TRIE_BYTES, folder: tempfile.TemporaryDirectory | None = None):
        self.root, self.limit, self.held, self.folder, self.spills = Node(b""), limit, 0, folder, []

    def insert(self, text: bytes, owner: int, rows: int, digest: bytes) -> None:
        node, at = self.root, 0
        while node.spill is None and at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += len(child.label) + NODE_BYTES
                node, at = child, len(text)
                break
            same = _common(child.label, text[at : at + len(child.label)])
            if same < len(child.label):
                upper = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + same
        if node.spill:
            node.spill.add(text[at:], owner, rows, digest)
            return
        owned, count, _ = node.entry or (owner, 0, digest)
        node.entry = (max(owned, owner), count + rows, digest)
        if self.held > self.limit:
            self._spill()

    def _sizes(self) -> dict[int, int]:
        """Bytes of the subtree of every node."""
        order, sizes = [self.root], {}
        for node in order:
            order += node.children.values()
        for node in reversed(order):
            sizes[id(node)] = len(node.label) + NODE_BYTES + sum(sizes[id(c)] for c in node.children.values())
        return sizes

    def _spill(self) -> None:
        """Move subtrees of at most half the bytes to files, until half is left.
        They hang below the last node that has more than half, so a beginning
        that all texts share is neither written nor met again."""
        sizes, node = self._sizes(), self.root
        while heavy := [c for c in node.children.values() if sizes[id(c)] > self.held // 2 and c.children]:
            node = heavy[0]
        if self.folder is None:
            self.folder = tempfile.TemporaryDirectory()
        for child in sorted(node.children.values(), key=lambda c: -sizes[id(c)]):
            if self.held <= self.limit // 2:
                break
            if child.spill is None:
                # a long label of few texts goes along, all but its first byte
                keep = len(child.label) if 2 * len(child.label) < sizes[id(child)] else 1
                self._move(child, child.label[keep:])
                child.label = child.label[:keep]
                self.held -= sizes[id(child)] - keep - NODE_BYTES

    def _move(self, top: Node, begin: bytes) -> None:
        """Write all texts below ``top`` to a new file, ``begin`` before each."""
        spill = Spill(self.folder.name)
        for node, text in _walk(top):
            if node.spill:
                for rest, *entry in node.spill.read():
                    spill.add(begin + text + rest, *entry)
                self.spills.remove(node.spill)
            elif node.entry:
                spill.add(begin + text, *node.entry)
        top.children, top.entry, top.spill = {}, None, spill
        self.spills.append(spill)

    def entries(self) -> Iterator[tuple[int, int, bytes]]:
        """Owner, number of rows and digest of every text."""
        trie, spills = self, []
        while True:
            for node, _ in _walk(trie.root, paths=False):
                if node.entry:
                    yield node.entry
            trie.root = Node(b"")
            spills += trie.spills
            if not spills:
                return
            trie = OwnerTrie(self.limit, self.folder)
            for text, *entry in spills.pop().read():
                trie.insert(text, *entry)


def _walk(top: Node, paths: bool = True) -> Iterator[tuple[Node, bytes]]:
    """All nodes with the bytes that lead from ``top`` to them."""
    stack = [(top, b"")]
    while stack:
        node, text = stack.pop()
        yield node, text
        stack += [(child, text + child.label if paths else b"") for child in node.children.values()]


def _normal(text: bytes | None) -> bytes:
    return (text or b"").lower()


def _distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[bytes, list] = {}
        for owner, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
            entry = found.setdefault(_normal(text), [_NO_ID, 0])
            entry[0], entry[1] = max(entry[0], _NO_ID if owner is None else owner), entry[1] + 1
        yield pa.RecordBatch.from_pydict(
            {
                "text": pa.array(list(found), pa.binary()),
                "length": pa.array([len(t) for t in found], pa.int64()),
                "content": pa.array([hashlib.blake2b(t, digest_size=8).digest() for t in found], pa.binary()),
                "owner": pa.array([e[0] for e in found.values()], pa.int64()),
                "rows": pa.array([e[1] for e in found.values()], pa.int64()),
            }
        )


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = OwnerTrie()
    for batch in batches:
        for text, owner, rows in zip(batch["text"], batch["owner"].to_pylist(), batch["rows"].to_pylist()):
            text = text.as_py()
            trie.insert(text, owner, rows, hashlib.sha256(text).digest())
    entries = list(trie.entries())
    yield pa.RecordBatch.from_pydict(
        {
            "sha256": pa.array([e[2].hex() for e in entries], pa.string()),
            "keep_id": pa.array([None if e[0] == _NO_ID else e[0] for e in entries], pa.int64()),
            "group_size": pa.array([e[1] for e in entries], pa.int64()),
        }
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        digests = [hashlib.sha256(_normal(t.as_py())).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.string())], names=["id", "sha256"])


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``keep_id`` (the largest id among rows with
    the same text), ``group_size`` (how many rows) and ``sha256`` of the text
    with A to Z in lower case.

    Texts are equal when identical after lower-casing A to Z. Null counts as
    empty. A row without an id stays only where no row of its text has one.
    Rows that repeat both id and text are one document and share the verdict.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    owners = (
        texts.mapInArrow(_distinct_texts, "text binary, length long, content binary, owner long, rows long")
        .repartition("length", "content")
        .mapInArrow(_owners, "sha256 string, keep_id long, group_size long")
    )
    return texts.mapInArrow(_digests, "id long, sha256 string").join(owners, "sha256")


def exact_copy_report(docs: DataFrame) -> DataFrame:
    """Each document with the one that stays for its text."""
    return text_owners(docs).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    gone = text_owners(docs, id_col, text_col).filter("id is null and keep_id is not null or id != keep_id")
    # an id can repeat with different texts: the digest says which row goes
    gone = gone.select(F.col("id").alias("_id"), F.col("sha256").alias("_sha256")).distinct()
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.sha2(lower.cast("binary"), 256) == F.col("_sha256"))
    return docs.join(gone, same, "left_anti")
