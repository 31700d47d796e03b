"""Conversation prefix trie: which openings conversations share, and what sharing them saves.

The trie is built by truncation peeling.  Starting with the longest conversations, the last turn
is stripped; what then reads alike is one node, together with the conversations that end there.
So every node is found and summed up in one pass, from the leaves to the root.

Spark sorts the conversations by their turns, longer before shorter, so that those with a common
opening are neighbours, and each task peels its own stretch in that order.  Only nodes at the
edges of a stretch can have members in others.  They are handed over in pieces, two paths for
each task, and peeled together in the same way at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import column_words, ready_workers
from tidewater.session import work_dir

#: Ids of ended conversations that a node holds before it hands them on as a piece.
HELD_ENDS = 50_000
#: A parent with more than this share of all nodes is joined by a broadcast; there are fewer than its inverse.
WIDE = 0.001
_BATCH = 10_000

_ROWS = pa.schema([
    ("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("first_end", pa.int64()), ("ends", pa.string()), ("whole", pa.bool_())])
_KIND = ("key binary, parent binary, depth long, words long, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, first_end long, ends string, whole boolean")


class Node:
    """A sequence of turns with what is known so far about the conversations that start with it."""

    __slots__ = ("key", "parent", "depth", "words", "least", "n_convs", "n_children", "n_leaves", "saved", "ends", "edge")

    def __init__(self, key: bytes, parent: bytes | None, depth: int, words: int, edge: bool):
        self.key, self.parent, self.depth, self.words, self.edge = key, parent, depth, words, edge
        self.clear()

    def clear(self) -> None:
        self.least, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends = None, 0, 0, 0, 0, []

    def add(self, least: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int) -> None:
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    def piece(self) -> tuple:
        """All that is known, as a row to be completed elsewhere; the node starts anew."""
        row = (self.key, self.parent, self.depth, self.words, self.least, self.n_convs, self.n_children, self.n_leaves,
               self.saved, self.ends[0] if self.ends else None, ",".join(map(str, self.ends)), False)
        self.clear()
        return row

    def finished(self, ends_sha256: str) -> tuple:
        """The row of a node that has all its members."""
        self.n_leaves = self.n_leaves if self.n_children else 1
        self.saved += (self.n_convs - 1) * self.words
        return (self.key, self.parent, self.depth, self.words, self.least, self.n_convs, self.n_children, self.n_leaves,
                self.saved, None, ends_sha256, True)

    def into(self, parent: Node) -> None:
        parent.add(self.least, self.n_convs, 1, self.n_leaves, self.saved)


def peel(conversations: Iterator[tuple[int, list[bytes], list[int]]]) -> Iterator[tuple]:
    """Rows of nodes from a sorted stretch of conversations: id, digests of the turns, words of the turns."""
    nodes, path, first = [Node(b"", None, 0, 0, True)], [], True

    def strip() -> tuple:
        node, parent = nodes.pop(), nodes[-1] if nodes else None
        if node.edge:
            if parent:
                parent.edge = True
            return node.piece()
        row = node.finished(sha256(",".join(map(str, node.ends)).encode()).hexdigest())
        node.into(parent)
        return row

    for conv_id, turns, words in conversations:
        shared, most = 0, min(len(path), len(turns))
        while shared < most and path[shared] == turns[shared]:
            shared += 1
        while len(nodes) > shared + 1:
            yield strip()
        for turn, n_words in zip(turns[shared:], words[shared:]):
            above = nodes[-1]
            nodes.append(Node(blake2b(above.key + turn, digest_size=16).digest(), above.key, above.depth + 1, n_words, first))
        nodes[-1].ends.append(conv_id)
        nodes[-1].add(conv_id, 1, 0, 0, 0)
        if len(nodes[-1].ends) >= HELD_ENDS:
            nodes[-1].edge = True
            yield nodes[-1].piece()
        path, first = turns, False
    if not first:
        for node in nodes:  # the next stretch may go on with them
            node.edge = True
        while nodes:
            yield strip()


def join_pieces(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of the nodes that come in pieces, which are sorted by the first conversation that ends there."""
    nodes: dict[bytes, Node] = {}
    digests: dict[bytes, object] = {}
    for key, parent, depth, words, least, n_convs, n_children, n_leaves, saved, _, ends, _ in pieces:
        node = nodes.setdefault(key, Node(key, parent, depth, words, True))
        node.add(least, n_convs, n_children, n_leaves, saved)
        if ends:
            if key in digests:
                digests[key].update(b"," + ends.encode())
            else:
                digests[key] = sha256(ends.encode())
    for node in sorted(nodes.values(), key=lambda n: -n.depth):
        yield node.finished(digests.get(node.key, sha256()).hexdigest())
        if node.parent is not None:
            node.into(nodes[node.parent])


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ROWS)], schema=_ROWS)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ROWS)], schema=_ROWS)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow by number, null first;
    turns with one number follow in a fixed order.  Null roles and texts are empty, and rows without
    a ``conv_id`` are left out.  ``conversations`` may list more ids: those without turns end at the root.

    Returned are ``conv_id`` (the least member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children, below or the node itself), ``saved_tokens``
    (words that all but one member need not process again, over all nodes below and itself) and
    ``ends_sha256`` (of the ids of the members with no more turns, ascending).  No conversations, no nodes.
    A conversation's turns must fit a row as digests, 24 bytes each.
    """
    ready_workers(spark)
    work_dir(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.left(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256), F.lit(32)))
    paths = (turns.where("conv_id is not null")
             .select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("key"), F.size(column_words(text)).alias("words")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select("conv_id", F.col("t.key").alias("path"), F.col("t.words").alias("words")))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        paths = ids.join(paths, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.array().cast("array<binary>")).alias("path"),
            F.coalesce("words", F.array().cast("array<int>")).alias("words"))
    order = [F.desc("path"), F.asc("conv_id")]
    rows = (paths.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(lambda batches: _batches(peel(_tuples(batches))), _KIND).checkpoint())
    joined = (rows.where("not whole").repartition(1).sortWithinPartitions("first_end")
              .mapInArrow(lambda batches: _batches(join_pieces(_tuples(batches))), _KIND))
    return _with_parents(rows.where("whole").unionByName(joined).checkpoint()).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.col("ends").alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with ``parent_conv_id``; parents of very many nodes meet them without a shuffle."""
    parents = nodes.where("n_children > 0").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = F.col("n_children") > WIDE * nodes.count()
    found = nodes.join(F.broadcast(parents.where(wide).drop("n_children")), "parent", "left")
    open_ = F.col("parent_conv_id").isNull() & F.col("parent").isNotNull()
    return found.where(~open_).unionByName(
        found.where(open_).drop("parent_conv_id").join(parents.where(~wide).drop("n_children"), "parent"))
