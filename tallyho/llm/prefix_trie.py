"""The tree of shared conversation openings.

Conversations that begin with the same turns share a path from the root.  A
turn is reduced to 16 bytes, a digest and its number of words, so a
conversation is a short string and the tree is a trie of such strings.

Each task takes a sorted range of conversations and keeps them in a z-fast
trie: chains of single children are one node, stored in a hash table under the
part of its string whose length is the *two-fattest* number between its parent's
length and its own.  A new conversation finds the node where it leaves the trie
by a binary search over such lengths.  After each batch, subtrees that later
conversations of the range can't reach are written out turn by turn.

Neighbouring ranges share only nodes on the path of the first or last
conversation of each.  What a range knows about those is merged by the same trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_arrow
from tallyho.session import work_path

#: Bytes of a turn: 12 of its digest, 4 for its number of words.
TURN_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids sent at once for a node that several ranges share.
IDS_AT_ONCE = 400
ROWS_AT_ONCE = 10_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, parent_key string, key string"
)
#: What one range knows about a node that others may share.
SHARED = "path binary, first_id long, ids string, ends long, least long, convs long, children long, leaves long, saved long"


def two_fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node and the sums over those of its subtrees that are written out."""

    __slots__ = ("path", "parent", "children", "ends", "least", "convs", "finished", "leaves", "saved", "digest", "ids", "waiting")

    def __init__(self, path: bytes, parent: Node | None):
        self.path, self.parent = path, parent
        self.children: dict[bytes, Node] = {}  # those still in the trie, by their first turn
        self.ends = self.convs = self.finished = self.leaves = self.saved = 0
        self.least: int | None = None
        self.digest = None
        self.ids: list[str] = []
        self.waiting: list[tuple] = []  # rows of children that lack this node's id

    def add(self, ends: int, least: int | None, convs: int, children: int, leaves: int, saved: int) -> None:
        self.ends += ends
        self.convs += convs
        self.finished += children
        self.leaves += leaves
        self.saved += saved
        if self.least is None or least is not None and least < self.least:
            self.least = least

    def add_ids(self, ids: str) -> None:
        """Continue the digest of the conversations that end here."""
        if self.digest is None:
            self.digest = hashlib.sha256(ids.encode())
        else:
            self.digest.update(b"," + ids.encode())

    @property
    def key(self) -> str:
        return hashlib.md5(self.path).hexdigest()


class ZFastTrie:
    """Compacted nodes by their handles."""

    def __init__(self):
        self.root = Node(b"", None)
        self.handles = {b"": self.root}

    def _handle(self, node: Node) -> bytes:
        if node.parent is None:
            return b""
        low, high = len(node.parent.path) // TURN_BYTES, len(node.path) // TURN_BYTES
        return node.path[: two_fattest(low, high) * TURN_BYTES]

    def exit_node(self, path: bytes) -> Node:
        """The node on whose way from its parent ``path`` ends or leaves the trie."""
        node, low, high = self.root, 0, len(path) // TURN_BYTES
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[: middle * TURN_BYTES])
            if found is None:
                high = middle - 1
            else:
                node, low = found, len(found.path) // TURN_BYTES
        if len(node.path) < len(path) and path.startswith(node.path):
            node = node.children.get(path[len(node.path) : len(node.path) + TURN_BYTES], node)
        return node

    def insert(self, path: bytes) -> Node:
        """The node of exactly ``path``, new or not."""
        node = self.exit_node(path)
        shared = _shared_turns(node.path, path) * TURN_BYTES
        if shared < len(node.path):
            node = self._split(node, shared)
        if shared < len(path):
            node = self._attach(Node(path, node))
        return node

    def _attach(self, node: Node) -> Node:
        start = len(node.parent.path)
        node.parent.children[node.path[start : start + TURN_BYTES]] = node
        self.handles[self._handle(node)] = node
        return node

    def _split(self, node: Node, length: int) -> Node:
        """A new node above ``node`` for the first ``length`` bytes of its path."""
        del self.handles[self._handle(node)]
        upper = self._attach(Node(node.path[:length], node.parent))
        node.parent = upper
        self._attach(node)
        return upper

    def remove(self, node: Node) -> None:
        """Forget a node without children."""
        del self.handles[self._handle(node)]
        if node.parent is not None:
            start = len(node.parent.path)
            del node.parent.children[node.path[start : start + TURN_BYTES]]


def _shared_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES : middle * TURN_BYTES] == b[low * TURN_BYTES : middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _finish(trie: ZFastTrie, node: Node) -> Iterator[tuple]:
    """Rows of a whole node, one for each turn on the way from its parent; its parent gets the sums."""
    trie.remove(node)
    top = 0 if node.parent is None else len(node.parent.path) // TURN_BYTES + 1
    depth, saved = len(node.path) // TURN_BYTES, node.saved
    leaves, children = node.leaves if node.finished else 1, node.finished
    ends, key = (node.digest or hashlib.sha256()).hexdigest(), node.key
    for row in node.waiting:
        yield (*row[:2], node.least, *row[3:])
    while True:
        if depth:
            words = int.from_bytes(node.path[depth * TURN_BYTES - 4 : depth * TURN_BYTES], "big")
            saved += (node.convs - 1) * words
        row = (node.least, depth, node.least if depth > top else None, node.convs, children, leaves, saved, ends, None, key)
        if depth == top:
            break
        yield row
        depth, children, ends, key = depth - 1, 1, hashlib.sha256().hexdigest(), None
    if node.parent is None:
        yield row
    else:
        node.parent.add(0, node.least, node.convs, 1, leaves, saved)
        node.parent.waiting.append(row)


def _share(trie: ZFastTrie, node: Node) -> Iterator[tuple]:
    """What this range knows about a node that other ranges may share."""
    trie.remove(node)
    sums = (node.ends, node.least, node.convs, node.finished, node.leaves, node.saved)
    for start in range(0, max(len(node.ids), 1), IDS_AT_ONCE):
        ids = node.ids[start : start + IDS_AT_ONCE]
        yield (node.path, int(ids[0]) if ids else None, ",".join(ids) if ids else None, *sums)
        sums = (0, None, 0, 0, 0, 0)


def _write_out(trie: ZFastTrie, first: bytes | None, last: bytes | None, done: bool) -> Iterator[tuple[tuple | None, tuple | None]]:
    """Rows ``(node, shared)`` of every node that no later conversation can reach.

    ``first`` and ``last`` are the first conversation of the range and the
    latest one; None if no other range shares any node.
    """
    for node in sorted(trie.handles.values(), key=lambda node: node.path, reverse=True):  # children before parents
        if not done and last.startswith(node.path):
            continue
        if first is not None and (first.startswith(node.path) or last.startswith(node.path)):
            for row in node.waiting:
                yield (*row[:8], node.key, row[9]), None
            for row in _share(trie, node):
                yield None, row
        else:
            for row in _finish(trie, node):
                yield row, None


def _columns(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    fields, some = _columns(schema), []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), fields)], schema=fields)

    for row in rows:
        some.append(row)
        if len(some) == ROWS_AT_ONCE:
            yield batch()
            some.clear()
    if some:
        yield batch()


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one sorted range of conversations."""
    no_node, nothing_shared = (None,) * len(_columns(NODE)), (None,) * len(_columns(SHARED))

    def rows() -> Iterator[tuple]:
        trie, first, last = ZFastTrie(), None, None
        for batch in batches:
            for path, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
                if first is None:
                    first = path
                if path != last:
                    node, last = trie.insert(path), path
                node.add(1, conv_id, 1, 0, 0, 0)
                node.add_ids(str(conv_id))
                node.ids.append(str(conv_id))
            if last is not None:
                yield from _write_out(trie, first, last, done=False)
        if last is not None:
            yield from _write_out(trie, first, last, done=True)

    flat = ((*(node or no_node), *(shared or nothing_shared)) for node, shared in rows())
    yield from _batches(flat, f"{NODE}, {SHARED}")


def _merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that ranges share, from what each of them knows, sorted by path and id."""
    trie, any_rows = ZFastTrie(), False
    for batch in batches:
        for row in batch.to_pylist():
            any_rows = True
            node = trie.insert(row["path"])
            node.add(*(row[c] for c in ("ends", "least", "convs", "children", "leaves", "saved")))
            if row["ids"] is not None:
                node.add_ids(row["ids"])
    if any_rows:
        yield from _batches((node for node, _ in _write_out(trie, None, None, done=True)), NODE)


def conversation_paths(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """``conv_id, path``: each conversation as a string of 16 bytes a turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), 1, 24)
    turn = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 8, "0"))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.struct(F.col(order_col).alias("place"), turn.alias("bytes")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("conv_id")), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["bytes"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row for each distinct opening: the first ``depth`` turns of one or more conversations.

    ``turns`` has a row for each turn, put in order by ``order_col`` (nulls
    first, ties by content); ``conversations`` may name further ids, which have no
    turns.  A null role or text counts as empty; rows without an id belong to
    no conversation and are left out; other columns are ignored.  No
    conversations give no rows.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below, itself included), ``saved_tokens`` (words
    that need no second reading when openings are shared, over the whole
    subtree) and ``ends_sha256`` (digest of the ids, in order and joined by
    commas, of conversations that end here).  One conversation's turns, at 16 bytes each,
    must fit in a task; their texts need not.
    """
    spark = turns.sparkSession
    paths = conversation_paths(turns, conversations, id_col, order_col, role_col, text_col)
    in_ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranges, merged = work_path(spark, "openings"), work_path(spark, "shared-openings")
    map_arrow(in_ranges.select("path", "conv_id"), _range_nodes, f"{NODE}, {SHARED}").write.parquet(ranges)
    found = spark.read.parquet(ranges)
    # Two paths for each range, so one task can merge them.  Digests of ids need them in one sequence anyway.
    shared = found.where("path is not null").select(*_columns(SHARED).names)
    map_arrow(shared.repartition(1).sortWithinPartitions("path", "first_id"), _merged_nodes, NODE).write.parquet(merged)
    common = spark.read.parquet(merged)
    parents = common.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_id"))
    nodes = found.where("depth is not null")
    below = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent_id"))
    columns = _columns(NODE).names[:8]
    whole = nodes.where("parent_key is null").select(*columns)
    return whole.unionByName(below.select(*columns)).unionByName(common.select(*columns)).withColumnRenamed("conv_id", id_col)
