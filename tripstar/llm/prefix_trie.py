"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node. Its key is a 127-bit hash of
those turns, so equal nodes found by different tasks have equal keys.

Each task puts its conversations into a z-fast trie. That keeps one compacted node
for every stretch of turns without a branch, in a table by the key at the node's
handle: of the depths it covers, the one divisible by the largest power of two. A
fat binary search over depths then finds where a conversation leaves the trie in
a logarithmic number of lookups. Before a trie grows too large, its nodes are
expanded to one row per depth, and Spark sums up the rows of all tries. So a
beginning that very many conversations share costs a row for each trie, not for
each conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.storage import stored, then_none

#: Turns that one trie holds at most, but for its last conversation.
LARGEST_TRIE = 200_000
#: Keys are values of a polynomial in BASE modulo this prime.
PRIME, BASE = 2**127 - 1, 0x5DEECE66D1B54A32D192ED03A3F0B7C9 % (2**127 - 1)
NO_TURNS = bytes(16)


def handle_depth(above: int, bottom: int) -> int:
    """The number in (above, bottom] with the most trailing zero bits."""
    return bottom & -1 << (above ^ bottom).bit_length() - 1


class _Node:
    """Keys and words of the turns at depths above + 1 to bottom."""

    __slots__ = ("above", "ended", "keys", "least", "n", "parent", "words")

    def __init__(self, above: int, keys: list, words: list, parent: _Node | None):
        self.above, self.keys, self.words, self.parent = above, keys, words, parent
        self.n, self.least, self.ended = 0, None, []

    @property
    def bottom(self) -> int:
        return self.above + len(self.keys)

    def count(self, n: int, member) -> None:
        self.n += n
        self.least = member if self.least is None else min(self.least, member)


class ZFastTrie:
    """Conversations as paths of keys, one for each turn. The root stands for the
    first ``depth`` turns, which have the key."""

    def __init__(self, depth: int = 0, key: bytes = NO_TURNS):
        self.root, self.handles, self.tops, self.size = _Node(depth - 1, [key], [0], None), {}, {}, 0

    def _enter(self, node: _Node) -> None:
        self.handles[node.keys[handle_depth(node.above, node.bottom) - node.above - 1]] = node
        self.tops[node.keys[0]] = node

    def exit_node(self, path: list) -> tuple[_Node, int]:
        """The node at which the path ends or leaves the trie, and the depth up
        to which it agrees."""
        start, node = self.root.bottom, self.root
        low, high = start, start + len(path)
        while low < high:
            depth = handle_depth(low, high)
            if found := self.handles.get(path[depth - start - 1]):
                node, low = found, found.bottom
            else:
                high = depth - 1
        while True:
            agreed, most = (start, start) if node is self.root else (node.above + 1, min(node.bottom, start + len(path)))
            while agreed < most:
                depth = (agreed + most + 1) // 2
                if node.keys[depth - node.above - 1] == path[depth - start - 1]:
                    agreed = depth
                else:
                    most = depth - 1
            # The search may end one node early, where no handle lies in reach.
            below = self.tops.get(path[agreed - start]) if agreed == node.bottom < start + len(path) else None
            if below is None:
                return node, agreed
            node = below

    def insert(self, path: list, words: list, member, ends: bool) -> None:
        """Add the member's turns below the root."""
        depth = self.root.bottom
        node, agreed = self.exit_node(path)
        if agreed < node.bottom:
            at = agreed - node.above
            del self.handles[node.keys[handle_depth(node.above, node.bottom) - node.above - 1]]
            upper = _Node(node.above, node.keys[:at], node.words[:at], node.parent)
            node.above, node.keys, node.words, node.parent = agreed, node.keys[at:], node.words[at:], upper
            self._enter(upper)
            self._enter(node)
            node = upper
        if agreed < depth + len(path):
            node = _Node(agreed, path[agreed - depth :], words[agreed - depth :], node)
            self._enter(node)
            self.size += len(node.keys)
        node.count(1, member)
        if ends:
            node.ended.append(member)

    def expanded(self):
        """A row for each depth of each node: key, up (the key before), depth,
        words, least member, members and those that end there. The root has none
        unless it stands for no turns."""
        for node in sorted(self.tops.values(), key=lambda node: -node.above):
            node.parent.count(node.n, node.least)
            ups = [node.parent.keys[-1], *node.keys]
            for i, key in enumerate(node.keys, 1):
                yield key, ups[i - 1], node.above + i, node.words[i - 1], node.least, node.n, node.ended if i == len(node.keys) else []
        if self.root.bottom == 0:
            yield NO_TURNS, None, 0, 0, self.root.least, self.root.n, self.root.ended


def _pieces(batches):
    """Each conversation's turns in this partition: id, digests, words and
    whether they are the partition's last."""
    held, digests, words = None, [], []
    for batch in then_none(batches):
        for member, digest, n in zip(*(batch.column(c).to_pylist() for c in ("id", "digest", "words"))) if batch else [(None, None, None)]:
            if held is not None and member != held:
                yield held, digests, words, batch is None
                digests, words = [], []
            held = member
            digests.append(digest)
            words.append(n)


def _partial_nodes(turns: DataFrame) -> DataFrame:
    """The expanded nodes of all tries. ``turns``: id, digest and words, sorted
    by id and place over all partitions."""
    def follow(value: int, digest: bytes) -> int:
        return (value * BASE + int.from_bytes(digest, "little") + 1) % PRIME

    def edges(batches):
        first, n = None, 0
        for member, digests, _, last in _pieces(batches):
            first, n = member if first is None else first, n + 1
            if last:
                value = 0
                for digest in digests:
                    value = follow(value, digest)
                row = TaskContext.get().partitionId(), first, member, n == 1, len(digests), value.to_bytes(16, "little")
                yield pa.RecordBatch.from_pylist([dict(zip(("part", "first", "last", "single", "n", "value"), row))])

    kind = turns.schema["id"].dataType
    schema = T.StructType().add("part", "long").add("first", kind).add("last", kind).add("single", "boolean").add("n", "long").add("value", "binary")
    begun, unfinished, before = {}, set(), None
    for part, first, last, single, n, value in sorted(map(tuple, turns.mapInArrow(edges, schema).collect())):  # one row for each partition
        value = int.from_bytes(value, "little")
        if before and before[1] == first:
            begun[part] = before[2:]
            unfinished.add(before[0])
            if single:
                n, value = before[2] + n, (before[3] * pow(BASE, n, PRIME) + value) % PRIME
        before = part, last, n, value

    rows = pa.schema([("key", pa.binary()), ("up", pa.binary()), ("depth", pa.int64()), ("words", pa.int64())])

    def grow(batches):
        part, kinds = TaskContext.get().partitionId(), None
        depth, value = begun.get(part, (0, 0))
        trie = ZFastTrie(depth, value.to_bytes(16, "little"))

        def flush():
            columns = list(zip(*trie.expanded()))
            arrays = [pa.array(c, k) for c, k in zip(columns, [*rows.types, kinds, pa.int64(), pa.list_(kinds)])]
            return pa.RecordBatch.from_arrays(arrays, [*rows.names, "least", "n", "ended"])
        for member, digests, words, last in _pieces(batches):
            kinds = kinds or pa.scalar(member).type
            path = []
            for digest in digests:
                value = follow(value, digest)
                path.append(value.to_bytes(16, "little"))
            trie.insert(path, words, member, not (last and part in unfinished))
            if last or trie.root.bottom or trie.size >= LARGEST_TRIE:
                yield flush()
                trie = ZFastTrie()
            value = 0

    schema = T.StructType().add("key", "binary").add("up", "binary").add("depth", "long").add("words", "long").add("least", kind).add("n", "long")
    return turns.mapInArrow(grow, schema.add("ended", T.ArrayType(kind)))


def _listed(ends: DataFrame) -> DataFrame:
    """For each key the SHA-256 of its ids, ascending and joined by commas. The
    ids are joined in pieces first, wherever they are; only the digest itself
    needs a key's pieces one after the other."""
    def join(batches):
        for batch in batches:
            texts = {}
            for key, member in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(key, []).append(member)
            yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array([m[0] for m in texts.values()], batch.column(1).type), pa.array([",".join(map(str, m)) for m in texts.values()])], ["key", "first", "text"])

    def digest(batches):
        held, state = None, None
        for batch in then_none(batches):
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()) if batch else [(None, "")]:
                if key == held:
                    state.update(b"," + text.encode())
                    continue
                if held is not None:
                    done.append((held, state.hexdigest()))
                held, state = key, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])

    kind = T.StructType().add("key", "binary").add("first", ends.schema["id"].dataType).add("text", "string")
    joined = ends.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(join, kind)
    return joined.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, columns: list[str], deepest: int, folder: str) -> DataFrame:
    """Sum up columns over each node's subtree. Each turn doubles how far down
    the sums reach and how far up each node's ``up`` points."""
    for turn in range(deepest.bit_length()):
        below = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(*(F.sum(c).alias(f"more_{c}") for c in columns))
        above = nodes.select(F.col("key").alias("up"), F.col("up").alias("next"))
        sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns]
        nodes = stored(nodes.join(below, "key", "left").join(above, "up", "left").select("key", F.col("next").alias("up"), *sums), f"{folder}/sums-{turn}")
    return nodes.drop("up")


def prefix_nodes(
    turns: DataFrame, folder: str, order: list[str], members: DataFrame | None = None, id_column: str = "conv_id",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of first turns, from none upwards.

    Turns are compared by role and text (null: empty) and ordered by the columns
    ``order``, nulls first; turns equal in these come in a fixed order.
    ``members`` may name conversations without turns, which only the root has.
    Rows without an id belong to no conversation and are left out; repeated rows
    are repeated turns. Other columns are ignored; no conversations give no rows.

    Returns conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in the subtree,
    itself included), saved_tokens (words that sharing saves in the subtree: each
    node's last turn counts once less than it has members) and ends_sha256 (a
    digest of the members with exactly these turns).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    narrow = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), *(F.col(c).alias(f"by_{i}") for i, c in enumerate(order)), digest.alias("digest"), F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("long").alias("words"),
    )
    place = ["id", *(f"by_{i}" for i in range(len(order))), "digest"]
    ordered = narrow.repartitionByRange(*place).sortWithinPartitions(*place).select("id", "digest", "words").checkpoint()
    partial = stored(_partial_nodes(ordered), f"{folder}/partial")

    root, ends = F.lit(NO_TURNS), partial.select("key", F.explode("ended").alias("id"))
    if members is not None:
        silent = members.select(F.col(id_column).alias("id")).where("id is not null").distinct().join(ends, "id", "left_anti")
        silent = stored(silent.select(root.alias("key"), "id"), f"{folder}/silent")
        ends = ends.union(silent)
        partial = partial.drop("ended").unionByName(silent.select("key", F.lit(None).cast("binary").alias("up"), F.lit(0).alias("depth"), F.lit(0).alias("words"), F.col("id").alias("least"), F.lit(1).alias("n")))
    nodes = partial.groupBy("key", "up", "depth", "words").agg(F.min("least").alias("conv_id"), F.sum("n").alias("n_convs"))
    nodes = stored(nodes, f"{folder}/nodes")

    # Below a node with one member there is one leaf and nothing shared.
    children = nodes.groupBy(F.col("up").alias("key")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    shared = nodes.where("n_convs > 1")
    own = shared.join(children, "key", "left").select(
        "key", "up", F.coalesce("single", F.lit(1)).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(stored(own, f"{folder}/own"), ["n_leaves", "saved_tokens"], deepest, folder)
    parents = shared.select(F.col("key").alias("up"), F.col("conv_id").alias("of_parent"))
    joined = nodes.join(children, "key", "left").join(sums, "key", "left").join(_listed(ends), "key", "left").join(parents, "up", "left")
    return joined.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("of_parent", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
