"""The trie of all conversation prefixes: who shares which opening turns, and what sharing saves.

Conversations are told apart by the hashes of their prefixes. Each task inserts its own, batch by
batch, into a z-fast trie: a compacted trie whose nodes are found by the hash of their prefix at one chosen
depth, so that a conversation's exit node takes a number of lookups that grows with the logarithm of its
length. A batch leaves as one row per prefix with sums over the batch's conversations; rows of
the same prefix from different batches are then added up. However many conversations share an
opening, each batch sends one row for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm.common import attach_groups, written
from ringtally.session import ship_package

#: Turns that a task gathers in one trie before it sends the trie's prefixes on.
TRIE_TURNS = 200_000
ROOT = b"\0" * 16
PREFIXES = "conv_id bigint, prefixes array<binary>, sizes array<bigint>"
PARTIAL = "node binary, parent binary, depth bigint, above bigint, conv_id bigint, a bigint, b bigint, ends bigint"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the greatest power of two divides."""
    return high & -(1 << (low ^ high).bit_length() - 1)


class Node:
    """The prefixes of depths above ``top`` up to ``end``, which the same conversations share."""

    __slots__ = ("prefixes", "sizes", "parent", "top", "end", "least", "a", "b", "ends")

    def __init__(self, prefixes: list[bytes], sizes: list[int], parent: Node | None, top: int, end: int):
        self.prefixes, self.sizes, self.parent, self.top, self.end = prefixes, sizes, parent, top, end
        self.least, self.a, self.b, self.ends = None, 0, 0, 0


class ZFastTrie:
    """Compacted trie of conversations, given as the hashes of their prefixes (depth 0 first) and the bytes up to each."""

    def __init__(self):
        self.root = Node([ROOT], [0], None, -1, 0)
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}

    def exit_node(self, prefixes: list[bytes]) -> tuple[Node, int]:
        """The node where a conversation leaves the trie, and the depth up to which they agree."""
        node, low, high = self.root, 0, len(prefixes) - 1
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(prefixes[depth])
            if found is None:
                high = depth - 1
            elif found.end < len(prefixes) and found.prefixes[found.end] == prefixes[found.end]:
                node, low = found, found.end
            else:
                return found, self._agree(found, prefixes, depth)
        below = self.edges.get(prefixes[node.end + 1]) if node.end + 1 < len(prefixes) else None
        return (node, node.end) if below is None else (below, self._agree(below, prefixes, node.end + 1))

    @staticmethod
    def _agree(node: Node, prefixes: list[bytes], low: int) -> int:
        """The greatest depth of the node, from ``low`` on, at which the conversation has the same prefix."""
        high = min(node.end, len(prefixes) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.prefixes[middle] == prefixes[middle] else (low, middle - 1)
        return low

    def _place(self, node: Node) -> None:
        self.handles[node.prefixes[two_fattest(node.top, node.end)]] = node
        self.edges[node.prefixes[node.top + 1]] = node

    def insert(self, conv_id: int, prefixes: list[bytes], sizes: list[int], a: int, b: int) -> None:
        node, depth = self.exit_node(prefixes)
        if depth < node.end:
            upper = Node(node.prefixes, node.sizes, node.parent, node.top, depth)
            node.parent, node.top = upper, depth
            self._place(upper)
            self._place(node)
            node = upper
        if depth < len(prefixes) - 1:
            node = Node(prefixes, sizes, node, depth, len(prefixes) - 1)
            self._place(node)
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        node.a, node.b, node.ends = node.a + a, node.b + b, node.ends + 1

    def rows(self) -> Iterator[tuple]:
        """One row per prefix, with the sums over all conversations that start with it."""
        nodes = sorted({id(n): n for n in self.edges.values()}.values(), key=lambda n: -n.end)
        for node in nodes:
            above = node.parent
            above.a, above.b = above.a + node.a, above.b + node.b
            above.least = node.least if above.least is None else min(above.least, node.least)
        for node in [self.root, *nodes]:
            for d in range(node.top + 1, node.end + 1):
                yield (node.prefixes[d], node.prefixes[d - 1] if d else None, d, node.sizes[d - 1] if d else 0,
                       node.least, node.a, node.b, node.ends if d == node.end else 0)


def _hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's turns as hashes of its prefixes and the bytes up to each."""
    for batch in batches:
        prefixes, sizes = [], []
        for turns in batch.column(1).to_pylist():
            chain, total = [ROOT], [0]
            for turn in turns:
                chain.append(hashlib.blake2b(chain[-1] + turn["digest"], digest_size=16).digest())
                total.append(total[-1] + turn["size"])
            prefixes.append(chain)
            sizes.append(total)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prefixes, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
                                         ["conv_id", "prefixes", "sizes"])


def _insert_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PARTIAL.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 6]

    def leave(trie: ZFastTrie) -> pa.RecordBatch:
        columns = zip(*trie.rows())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    trie, held = ZFastTrie(), 0
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            trie.insert(*row)
            held += len(row[1])
            if held >= TRIE_TURNS:
                yield leave(trie)
                trie, held = ZFastTrie(), 0
    if held:
        yield leave(trie)


def _prefix_sums(conversations: DataFrame) -> DataFrame:
    """Per prefix: sums of ``a`` and ``b`` over the conversations that start with it, the smallest id, and how many end there."""
    return conversations.select("conv_id", "prefixes", "sizes", "a", "b").mapInArrow(_insert_all, PARTIAL).groupBy(
        "node", "parent", "depth", "above").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("a", "b", "ends")])


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids of one node, in order, as comma-joined text with the run's first id."""
    for batch in batches:
        nodes, ids = (c.to_pylist() for c in batch.columns)
        starts = [i for i in range(len(ids)) if i == 0 or nodes[i] != nodes[i - 1]]
        ends = [*starts[1:], len(ids)]
        yield pa.RecordBatch.from_arrays([
            pa.array([nodes[s] for s in starts], pa.binary()), pa.array([ids[s] for s in starts], pa.int64()),
            pa.array([",".join(map(str, ids[s:e])) for s, e in zip(starts, ends)], pa.string())], ["node", "first", "ids"])


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order; one piece is in memory at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == node:
                digest.update(b"," + piece.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                         ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _end_digests(conversations: DataFrame) -> DataFrame:
    """Per prefix at which conversations end: SHA-256 of their ids, ascending and comma-joined.

    The ids are dealt by range, so that the ids of one prefix are turned into text by many tasks;
    only the text's hash, which has to be taken in order, is made in one.
    """
    ends = conversations.select(F.element_at("prefixes", -1).alias("node"), "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _id_pieces, "node binary, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(
        _digest_pieces, "node binary, ends_sha256 string")


def prefix_nodes(spark: SparkSession, turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; ``conv_ids`` may name conversations without a turn as well. Returns
    conv_id (smallest of the conversations that start so), depth, parent_conv_id (conv_id of the sequence one
    turn shorter), n_convs, n_children, n_leaves (sequences below, or the row's own, that no conversation continues),
    saved_tokens (bytes that are stored once instead of once per conversation, in the row's last text and all
    below it) and ends_sha256 (SHA-256 of the ids of the conversations that end there).

    Turns are ordered by ``turn``, null first; turns of equal number by a hash of role and text. A repeated
    row is another turn. A null role or text counts as empty. Rows without a conv_id are left out, and
    other columns ignored. Without any conversation there is no row. Turns are equal when the MD5 hashes of their role and
    text are. A conversation's hashes, 24 bytes a turn, have to fit one task; its texts need not.
    """
    ship_package(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    found = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conv_ids is not None:
        found = found.unionByName(conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = found.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    conversations = written(spark, ordered.mapInArrow(_hash_prefixes, PREFIXES), "conversation-prefixes")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    nodes = written(spark, _prefix_sums(conversations.withColumns({"a": one, "b": none})).select(
        "node", "parent", "depth", "above", "conv_id", F.col("a").alias("n_convs"), "ends"), "prefixes")

    # A prefix belongs to its smallest conversation, and so do all longer ones on that conversation's way down. What lies
    # above the first one of its own, a conversation shares with a smaller one.
    owners = nodes.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max((F.col("ends") == F.col("n_convs")).cast("long")).alias("leaf"))
    below = _prefix_sums(conversations.join(owners, "conv_id", "left").select(
        "conv_id", "prefixes", "sizes", F.coalesce("shared", F.element_at("sizes", -1)).alias("a"), F.coalesce("leaf", none).alias("b")))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    whole = (nodes.join(below.select("node", F.col("a").alias("all_shared"), F.col("b").alias("n_leaves")), "node")
             .join(children, "node", "left").join(_end_digests(conversations), "node", "left").join(owners.drop("leaf"), "conv_id")
             .select("node", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves",
                     (F.col("all_shared") - F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
                     F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
    whole = written(spark, whole, "prefix-nodes")
    parents = whole.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                    F.col("n_children").alias("siblings"))
    root = whole.filter("parent is null").withColumns({"parent_conv_id": F.lit(None).cast("long"), "siblings": none})
    return attach_groups(whole.filter("parent is not null"), parents, ["parent"], "siblings").unionByName(root).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
