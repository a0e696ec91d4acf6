"""The prefix trie of conversations: which of them start alike, how far, and what sharing saves.

Conversations are sorted by their turns, so those with a common start are
neighbours. The number of turns that two neighbours share is an edge between them.
Taken from the deepest edge to the shallowest, every edge that joins two components
makes a branching node (or extends one of the same depth) over both.

The sorted rows lie in partitions by range. Each builds its own forest in that way.
Only the starts of its first and last conversation can go on in other partitions.
So each forest contracts to the nodes along these two, and one short table of them,
whose size depends on the number of partitions, merges across the boundaries.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.llm.text import stored, text_or_empty

# Bytes that stand for one turn in a path.
TURN_BYTES = 16
# Ids that are written as one piece of a member list.
PIECE = 1024
BATCH = 20_000
NO_ENDS = hashlib.sha256().hexdigest()

# kind: 'node' is finished, 'open' may go on in other partitions, 'ends' is a piece of an open node's member list.
# part and side tell an open node; on a finished node, they tell its parent if that is open.
_FOREST = {
    "kind": ("string", pa.string()),
    "conv_id": ("long", pa.int64()),
    "depth": ("int", pa.int32()),
    "parent_conv_id": ("long", pa.int64()),
    "n_convs": ("long", pa.int64()),
    "n_children": ("long", pa.int64()),
    "n_leaves": ("long", pa.int64()),
    "saved_tokens": ("long", pa.int64()),
    "ends_sha256": ("string", pa.string()),
    "part": ("int", pa.int32()),
    "side": ("int", pa.int32()),
    "turn_key": ("binary", pa.binary()),
    "turn_size": ("long", pa.int64()),
    "piece": ("long", pa.int64()),
    "text": ("string", pa.string()),
}
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_paths(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: conv_id, path (16 bytes for every turn in order) and sizes (code points of each text).

    Turns with the same number are ordered by role and text; a null number comes
    first. A null role or text counts as empty. Rows without a conversation are left out.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turn = F.struct(
        place.alias("place"),
        F.md5(F.concat(F.md5("role"), "text")).alias("key"),
        F.char_length("text").alias("size"),
    )
    listed = rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select(
        "conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes")
    )


def common_turns(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    apart = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return (8 * size - apart.bit_length()) // (8 * TURN_BYTES)


class Forest:
    """The trie of one partition's conversations, given in order. Unbranched runs of nodes are one node here.

    Nodes 0, 1, ... are the distinct conversations; branching nodes follow.
    """

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.paths: list[bytes] = []
        self.sizes: list[list[int]] = []
        self.members: list[array] = []
        for batch in batches:
            for name, path, sizes in zip(*(x.to_pylist() for x in batch.columns)):
                if not self.paths or path != self.paths[-1]:
                    self.paths.append(path)
                    self.sizes.append(list(accumulate(sizes, initial=0)))
                    self.members.append(array("q"))
                self.members[-1].append(name)
        count = len(self.paths)
        self.depth = [len(x) // TURN_BYTES for x in self.paths]
        self.least = [min(x) for x in self.members]
        self.convs = [len(x) for x in self.members]
        self.some = list(range(count))  # one conversation below each node
        self.parent = [-1] * count
        self.side = [0 if i == 0 else 1 if i == count - 1 else None for i in range(count)]
        # Sums over the finished children.
        self.children, self.leaves, self.saved = [0] * count, [0] * count, [0] * count
        self.merge()

    def merge(self) -> None:
        edges = [(common_turns(a, b), i) for i, (a, b) in enumerate(zip(self.paths, self.paths[1:]))]
        leader = list(range(len(self.paths)))
        top = list(range(len(self.paths)))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = i = leader[leader[i]]
            return i

        for depth, i in sorted(edges, key=lambda edge: (-edge[0], edge[1])):
            left, right = find(i), find(i + 1)
            node = top[left]
            if self.depth[node] > depth:
                node = self.branch(node, depth)
            self.attach(top[right], node)
            leader[right] = left
            top[left] = node

    def branch(self, child: int, depth: int) -> int:
        """A new node of this depth over `child`."""
        node = len(self.depth)
        for values, value in (
            (self.depth, depth), (self.least, self.least[child]), (self.convs, 0), (self.some, self.some[child]),
            (self.parent, -1), (self.side, None), (self.children, 0), (self.leaves, 0), (self.saved, 0),
        ):
            values.append(value)
        self.attach(child, node)
        return node

    def attach(self, child: int, node: int) -> None:
        self.parent[child] = node
        self.convs[node] += self.convs[child]
        self.least[node] = min(self.least[node], self.least[child])
        if self.side[child] is None:
            self.children[node] += 1
            self.leaves[node] += max(self.leaves[child], 1)
            self.saved[node] += self.saved_to(child, self.depth[node])
        elif self.side[node] is None or self.side[child] < self.side[node]:
            self.side[node] = self.side[child]

    def saved_to(self, node: int, depth: int) -> int:
        """What sharing saves below `depth` on the way to a finished node and in all of its subtree."""
        sizes = self.sizes[self.some[node]]
        return self.saved[node] + (self.convs[node] - 1) * (sizes[self.depth[node]] - sizes[depth])

    def ends(self, node: int) -> str:
        return hashlib.sha256(",".join(map(str, self.members[node])).encode()).hexdigest()

    def rows(self, part: int) -> Iterator[tuple]:
        """Every node of the trie, with unbranched runs written out, in the columns of the forest table."""
        for node, parent in enumerate(self.parent):
            above = self.depth[parent] if parent >= 0 else -1
            own, convs, least = node < len(self.paths), self.convs[node], self.least[node]
            sizes, path = self.sizes[self.some[node]], self.paths[self.some[node]]
            side = self.side[node]
            for depth in range(self.depth[node], above, -1):
                last = depth == self.depth[node]
                if side is not None:
                    sums = (self.children[node], self.leaves[node], self.saved[node]) if last else (0, 0, 0)
                    key = path[(depth - 1) * TURN_BYTES : depth * TURN_BYTES] if depth else b""
                    size = sizes[depth] - sizes[depth - 1] if depth else 0
                    yield "open", least, depth, None, convs, *sums, None, part, side, key, size, None, None
                    continue
                to_open = depth == above + 1 and self.side[parent] is not None
                yield (
                    "node", least, depth,
                    None if to_open else self.least[parent] if depth == above + 1 else least,
                    convs, self.children[node] if last else 1, max(self.leaves[node], 1), self.saved_to(node, depth - 1),
                    self.ends(node) if own and last else NO_ENDS,
                    part if to_open else None, self.side[parent] if to_open else None, None, None, None, None,
                )
            if own and side is not None:
                for at in range(0, len(self.members[node]), PIECE):
                    text = ",".join(map(str, self.members[node][at : at + PIECE]))
                    yield "ends", None, self.depth[node], *[None] * 6, part, side, None, None, at, text


def tables(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows in batches."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names)


def part_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest(batches)
    yield from tables(forest.rows(TaskContext.get().partitionId()), [t for _, t in _FOREST.values()], list(_FOREST))


def merge_open(table: pa.Table) -> pa.Table:
    """Merges the open nodes of all partitions.

    Returns every given row's part, side and depth with its node's smallest
    conversation; the first row of each node also has the node's figures.
    """
    rows = table.sort_by([(x, "ascending") for x in ("part", "side", "depth")]).to_pylist()
    nodes, stack, out = [], [], []
    for row in rows:
        depth = row["depth"]
        if depth >= len(stack) or stack[depth]["turn_key"] != row["turn_key"]:
            del stack[depth:]
            node = row | {"parent": stack[-1] if stack else None, "first": len(out)}
            stack.append(node)
            nodes.append(node)
        else:
            node = stack[depth]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += row[name]
        out.append((row, node))
    for node in reversed(nodes):
        node["n_leaves"] = max(node["n_leaves"], 1)
        node["saved_tokens"] += (node["n_convs"] - 1) * node["turn_size"]
        if node["parent"]:
            node["parent"]["n_children"] += 1
            for name in ("n_leaves", "saved_tokens"):
                node["parent"][name] += node[name]
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    records = [
        {x: row[x] for x in ("part", "side", "depth")}
        | {"conv_id": node["conv_id"], "parent_conv_id": node["parent"] and node["parent"]["conv_id"]}
        | {x: node[x] if node["first"] == i else None for x in figures}
        for i, (row, node) in enumerate(out)
    ]
    names = ["part", "side", "depth", "conv_id", "parent_conv_id", *figures]
    return pa.Table.from_pylist(records, pa.schema([(x, _FOREST[x][1]) for x in names]))


def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its pieces in order; a list is never held whole."""

    def rows() -> Iterator[tuple]:
        node, digest = None, None
        for batch in batches:
            for conv_id, depth, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "depth", "text"))):
                if (conv_id, depth) != node:
                    if node:
                        yield *node, digest.hexdigest()
                    node, digest = (conv_id, depth), hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
        if node:
            yield *node, digest.hexdigest()

    names = ["conv_id", "depth", "ends_sha256"]
    return tables(rows(), [_FOREST[x][1] for x in names], names)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct start of the conversations in `paths` (see `turn_paths`), the empty one included.

    - conv_id: the smallest conversation that starts so; with depth, it tells the node.
    - depth: number of turns. parent_conv_id: conv_id of the node one turn shorter, null for the root.
    - n_convs, n_children, n_leaves: conversations that start so, next turns, and childless nodes of the subtree.
    - saved_tokens: code points that need no storing or computing again if every start is kept once,
      summed over the subtree.
    - ends_sha256: digest of the ids of conversations that end here, ascending and comma-joined.

    Ids should not repeat. The turn digests of one conversation, 20 bytes for each
    turn, must fit in a task. An empty table gives an empty result.
    """
    ordered = paths.select("conv_id", "path", "sizes").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in _FOREST.items())
    forest = stored(ordered.mapInArrow(part_forest, schema), "prefix_forest")

    names = ["part", "side", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    opened = forest.where("kind = 'open'").groupBy("kind").applyInArrow(
        merge_open, ", ".join(f"{x} {_FOREST[x][0]}" for x in names)
    )
    opened = stored(opened, "boundary_nodes")
    where = opened.select("part", "side", "depth", F.col("conv_id").alias("node"))

    pieces = forest.where("kind = 'ends'").select("part", "side", "depth", "piece", "text").join(where, ["part", "side", "depth"])
    pieces = pieces.select(F.col("node").alias("conv_id"), "depth", "part", "piece", "text")
    ends = pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part", "piece")
    ends = ends.mapInArrow(hash_pieces, "conv_id long, depth int, ends_sha256 string")
    boundary = opened.where("n_convs is not null").join(ends, ["conv_id", "depth"], "left")
    boundary = boundary.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    nodes = forest.where("kind = 'node'")
    below = where.select("part", "side", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    linked = nodes.where("part is not null").join(below, ["part", "side", "depth"]).withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("part is null").select(_RESULT).union(linked.select(_RESULT)).union(boundary.select(_RESULT))


def conversation_trie(turns: DataFrame, **columns) -> DataFrame:
    """The prefix trie of a table with one row per turn; see `turn_paths` and `prefix_trie`."""
    return prefix_trie(stored(turn_paths(turns, **columns), "turn_paths"))
