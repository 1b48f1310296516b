"""The trie of conversation prefixes, to see what a prompt cache would share.

Each distinct sequence of first turns is a node, from the root, which every
conversation passes, down to whole conversations. Conversations are sorted by
their turns and dealt into shards of neighbouring ones. All nodes lie within one
shard, except those on the path of a conversation at which two shards part. These
splitter paths form a small skeleton that every task knows. A task finishes all
other nodes on its own in one pass over its sorted conversations, with one open
node per turn in memory. For skeleton nodes it gives partial totals, which are
added up afterwards.

A turn stands as a 128-bit hash of its role and text, and the length of its text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.session import store_table

TURN_BYTES = 20
#: Conversations looked at per shard to place the shards' borders.
SAMPLED_PER_SHARD = 20
PIECE_IDS = 8192
_NONE = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
# skeleton: the skeleton node that a row is a part of. above: the skeleton node above a finished one.
_PART = f"{NODE}, skeleton int, above int, place long, ends string"
_PART_SCHEMA = pa.schema([(f.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.split()[1]])
                          for f in _PART.split(", ")])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, an array of role and text by turn.

    NULL turns come first; rows of one turn are ordered by role and text. Rows
    without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _path() -> F.Column:
    def key(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
        return F.concat(F.md5(named), F.lpad(F.hex(F.length(text)), 8, "0"))
    return F.unhex(F.concat_ws("", F.transform("turns", key)))


class Skeleton:
    """The trie of the splitter paths: nodes are numbered, parents before children."""

    def __init__(self, paths: list[bytes]):
        self.children: dict[tuple[int, bytes], int] = {}
        self.above, self.lengths, self.depths = [-1], [0], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN_BYTES):
                turn = path[at : at + TURN_BYTES]
                if (node, turn) not in self.children:
                    self.children[node, turn] = len(self.above)
                    self.above.append(node)
                    self.lengths.append(int.from_bytes(turn[16:], "big"))
                    self.depths.append(self.depths[node] + 1)
                node = self.children[node, turn]


class _Node:
    """An open node: its totals so far, and its children, which wait for its smallest member."""

    __slots__ = ("depth", "skeleton", "length", "least", "convs", "children", "leaves", "saved", "ends", "hash", "waiting")

    def __init__(self, depth: int, skeleton: int, length: int):
        self.depth, self.skeleton, self.length = depth, skeleton, length
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.hash, self.waiting = [], None, []

    def add(self, least: int, convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs += convs


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


class _Walk:
    """One pass over a shard's sorted conversations."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.rows, self.place = skeleton, [], 0
        self.start(0)

    def start(self, shard: int) -> None:
        self.open, self.path, self.place = [_Node(0, 0, 0)], b"", shard << 40

    def _part(self, node: _Node) -> None:
        """Totals of a skeleton node without its skeleton children."""
        self.place += 1
        self.rows.append((node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved, None,
                          node.skeleton, None, self.place, _joined(node.ends)))
        fresh = _Node(node.depth, node.skeleton, node.length)
        self.open[node.depth] = fresh

    def _hash_ends(self, node: _Node) -> None:
        first = node.hash is None
        node.hash = node.hash or hashlib.sha256()
        node.hash.update((("" if first else ",") + _joined(node.ends)).encode())
        node.ends = []

    def close(self, depth: int) -> None:
        """Finish the open nodes below a depth."""
        while len(self.open) > depth + 1:
            node = self.open[-1]
            if node.skeleton >= 0:
                self._part(node)
                self.open.pop()
                continue
            self.open.pop()
            if node.ends:
                self._hash_ends(node)
            node.leaves += node.children == 0
            node.saved += (node.convs - 1) * node.length
            self.rows += [(*row[:2], node.least, *row[3:]) for row in node.waiting]
            above = self.open[-1]
            row = (node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved,
                   node.hash.hexdigest() if node.hash else _NONE, None, above.skeleton if above.skeleton >= 0 else None, None, None)
            (self.rows if above.skeleton >= 0 else above.waiting).append(row)
            above.add(node.least, node.convs)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved

    def add(self, conv_id: int, path: bytes) -> None:
        if path != self.path:
            same, end = 0, min(len(path), len(self.path))
            while same < end and path[same : same + TURN_BYTES] == self.path[same : same + TURN_BYTES]:
                same += TURN_BYTES
            self.close(same // TURN_BYTES)
            for at in range(same, len(path), TURN_BYTES):
                turn, above = path[at : at + TURN_BYTES], self.open[-1]
                known = self.skeleton.children.get((above.skeleton, turn), -1) if above.skeleton >= 0 else -1
                self.open.append(_Node(above.depth + 1, known, int.from_bytes(turn[16:], "big")))
            self.path = path
        node = self.open[-1]
        node.add(conv_id, 1)
        node.ends.append(conv_id)
        if len(node.ends) >= PIECE_IDS:
            self._part(node) if node.skeleton >= 0 else self._hash_ends(node)

    def finish(self) -> None:
        self.close(0)
        self._part(self.open[0])

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PART_SCHEMA, strict=True)], schema=_PART_SCHEMA)


def _walk_shards(skeleton: Skeleton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, last = _Walk(skeleton), None
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(n)) for n in ("shard", "path", "conv_id")]
            for shard, path, conv_id in zip(*(c.to_pylist() for c in columns), strict=True):
                if shard != last:
                    if last is not None:
                        walk.finish()
                    walk.start(shard)
                    last = shard
                walk.add(conv_id, path)
                if len(walk.rows) >= 10_000:
                    yield walk.batch()
        if last is not None:
            walk.finish()
            yield walk.batch()
    return run


def _deal(splitters: list[tuple[bytes, int]]):
    """Number each conversation's shard: how many splitters come before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([bisect_right(splitters, row) for row in rows], pa.int32())], ["conv_id", "path", "shard"])
    return run


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each skeleton node. They come by node and, within it, in order of their ids."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for node, parts in groupby(rows, lambda r: r["skeleton"]):
        least, sums, digest, first = None, [0, 0, 0, 0], hashlib.sha256(), True
        for part in parts:
            if part["conv_id"] is not None:
                least = part["conv_id"] if least is None else min(least, part["conv_id"])
            sums = [a + part[c] for a, c in zip(sums, ("n_convs", "n_children", "n_leaves", "saved_tokens"), strict=True)]
            if part["ends"]:
                digest.update((("" if first else ",") + part["ends"]).encode())
                first = False
        row = (least, part["depth"], None, *sums, digest.hexdigest(), node, None, None, None)
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _PART_SCHEMA, strict=True)], schema=_PART_SCHEMA)


def _finish_skeleton(skeleton: Skeleton):
    """Add each skeleton node's totals to the node above it, from the deepest up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = {row["skeleton"]: row for batch in batches for row in batch.to_pylist()}
        for i in sorted(nodes, reverse=True):
            node = nodes[i]
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * skeleton.lengths[i]
            if i:
                above = nodes[skeleton.above[i]]
                above["conv_id"] = min(x for x in (above["conv_id"], node["conv_id"]) if x is not None)
                above["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    above[total] += node[total]
        for i, node in nodes.items():
            node["parent_conv_id"] = nodes[skeleton.above[i]]["conv_id"] if i else None
        if nodes:
            yield pa.RecordBatch.from_pylist(list(nodes.values()), _PART_SCHEMA)
    return run


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """All nodes of the trie of conversation prefixes.

    conversations: conv_id, and turns as an array of role and text (see
    ordered_turns); other columns are ignored. NULL roles and texts count as empty,
    and a NULL or empty array makes a conversation without turns, which ends at the
    root. Repeated rows count as further members. No conversations give no nodes.

    Returns one row per node: conv_id, its smallest member; depth, its number of
    turns; parent_conv_id (NULL for the root); n_convs, the conversations that start
    with it; n_children; n_leaves, childless nodes in its subtree, itself included;
    saved_tokens, the code points that a cache of prefixes saves in its subtree, as
    each node's last text is read once instead of n_convs times; ends_sha256, the
    SHA-256 of the comma-joined ids of the conversations that end there.

    A conversation is held whole by a task, at 20 bytes a turn. shards: how many
    pieces the conversations are dealt into (default: spark.sql.shuffle.partitions).
    The skeleton has at most one path per shard.
    """
    spark = conversations.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = store_table(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(_path(), F.lit(b"")).alias("path")).where("conv_id IS NOT NULL"), "paths")
    sample = sorted((bytes(r["path"]), r["conv_id"]) for r in paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(
        shards * SAMPLED_PER_SHARD).select("path", "conv_id").collect())
    splitters = sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []
    skeleton = Skeleton([path for path, _ in splitters])

    dealt = paths.mapInArrow(_deal(splitters), "conv_id long, path binary, shard int")
    parts = store_table(dealt.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
                        .mapInArrow(_walk_shards(skeleton), _PART), "nodes")
    added = (parts.where("skeleton IS NOT NULL").repartition("skeleton").sortWithinPartitions("skeleton", "place")
             .mapInArrow(_add_parts, _PART))
    # As small as the skeleton: one row for each of its nodes.
    top = store_table(added.coalesce(1).mapInArrow(_finish_skeleton(skeleton), _PART), "skeleton")
    columns = [c.split()[0] for c in NODE.split(", ")]
    parents = top.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_conv_id"))
    finished = parts.where("skeleton IS NULL").join(F.broadcast(parents), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return finished.select(*columns).unionByName(top.select(*columns))
