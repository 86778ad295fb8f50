"""The trie of conversations that begin alike: what serving or training could share.

A node is a distinct sequence of first turns; its members are the conversations that begin
with it. Conversations are sorted by their turns and cut into shards at splitters, which are
conversations themselves. Only the nodes on a splitter's own path can have members in several
shards. The trie of these paths, the skeleton, is sent to all tasks. Each shard finishes all
its other nodes while it reads its conversations in order, and gives what it knows of the
skeleton's nodes, which are then summed over shards and up the skeleton.

Equal conversations are sorted by id, so a conversation repeated very often is cut into
several shards like any other run.

Turns are compared by 128-bit digests of role and text; null ones count as empty.
Conversations without turns are members of the root. Ids must be unique, and conversations
without one are left out, as they can't be named. No conversation gives no nodes. Further
columns are ignored. A conversation's digests, 16 bytes a turn, must fit into one row.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import map_batches, stored

# About this many turns go to each shard, and at least this many shards are made.
TURNS_PER_SHARD = 1_000_000
LEAST_SHARDS = 64
SAMPLED_PER_SHARD = 8
# The skeleton has at most this many nodes; beyond that, fewer and larger shards are made.
SKELETON_NODES = 1 << 20
# The ids that end in a node of the skeleton are passed on as text, in parts of this many characters.
ENDS_CHARS = 1 << 16

_WORD = r"[^\x20\x09-\x0D]+"
_WIDTH = 16
_FOUND = ("skeleton int, conv_id long, depth long, parent_conv_id long, parent_skeleton int, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, words long, ends string")
_KINDS = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
_SCHEMA = pa.schema([(c.split()[0], _KINDS[c.split()[1]]) for c in _FOUND.split(", ")])


def gathered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (role, text), from one row per turn.

    Ordered by ``turn`` (null first), equal ones by role and text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's digests in one value, and the words of each turn's text."""
    role, text = (lambda t, c=c: F.coalesce(t[c].cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.transform("turns", lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.unhex(F.array_join(digest, "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("turns", lambda t: F.regexp_count(text(t), F.lit(_WORD))), F.array().cast("array<int>")).alias("words"))


class Skeleton:
    """The trie of the splitters' paths. Nodes are numbered from the root (0) on, each before its children."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth = [-1], [0]
        for path, _ in splitters:
            at = 0
            for k in range(0, len(path), _WIDTH):
                turn = path[k:k + _WIDTH]
                if (at, turn) not in self.child:
                    self.child[at, turn] = len(self.parent)
                    self.parent.append(at)
                    self.depth.append(self.depth[at] + 1)
                at = self.child[at, turn]

    def rows(self) -> list[tuple[int, int, int, int, int]]:
        """``(node, depth, parent, last node below it, children)`` of each node."""
        last, children = list(range(len(self.parent))), [0] * len(self.parent)
        for node in reversed(range(1, len(self.parent))):
            above = self.parent[node]
            last[above] = max(last[above], last[node])
            children[above] += 1
        return [*zip(range(len(last)), self.depth, self.parent, last, children, strict=True)]


def _skeleton(paths: DataFrame, turns_per_shard: int, least_shards: int) -> Skeleton:
    n, turns = paths.agg(F.count("*"), F.sum(F.size("words"))).first()
    shards = max(least_shards, (turns or 0) // turns_per_shard)
    share = max(1, n // (shards * SAMPLED_PER_SHARD))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(share)) == 0).select("path", "conv_id").toArrow()
    keys = sorted(zip(sample["path"].to_pylist(), sample["conv_id"].to_pylist(), strict=True))
    splitters = [keys[k * len(keys) // shards] for k in range(1, shards)] if len(keys) > shards else keys
    while sum(len(path) // _WIDTH for path, _ in splitters) > SKELETON_NODES:
        splitters = splitters[::2] if len(splitters) > 1 else []
    return Skeleton(splitters)


class _Node:
    """An open node of a shard: the reader is still among its members."""

    __slots__ = ("children", "closed", "depth", "ends", "least", "leaves", "members", "saved", "skeleton", "words")

    def __init__(self, depth: int, words: int, skeleton: int | None):
        self.depth, self.words, self.skeleton = depth, words, skeleton
        self.least: int | None = None
        self.members = self.children = self.leaves = self.saved = 0
        self.ends = None
        # Finished children that wait for this node's smallest member.
        self.closed: list[tuple] = []


class _ShardReader:
    """Turns a shard's conversations, in order, into rows of finished nodes and of shares in the skeleton's."""

    def __init__(self, skeleton: Skeleton):
        self.child = skeleton.child
        self.rows: list[tuple] = []
        self.shard, self.path = None, b""
        self.open: list[_Node] = []

    def read(self, shard: int, path: bytes, conv_id: int, words: list[int]) -> None:
        if shard != self.shard:
            self.close(0)
            self.shard, self.path, self.open = shard, b"", [_Node(0, 0, 0)]
        same = 0
        for same in range(0, min(len(path), len(self.path)) + _WIDTH, _WIDTH):
            if path[same:same + _WIDTH] != self.path[same:same + _WIDTH] or same >= len(path):
                break
        self.close(same // _WIDTH + 1)
        for k in range(same, len(path), _WIDTH):
            above = self.open[-1].skeleton
            skeleton = None if above is None else self.child.get((above, path[k:k + _WIDTH]))
            self.open.append(_Node(k // _WIDTH + 1, words[k // _WIDTH], skeleton))
        self.path = path
        node = self.open[-1]
        node.members += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.skeleton is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ends = f"{node.ends},{conv_id}" if node.ends else str(conv_id)
            if len(node.ends) > ENDS_CHARS:
                self.pass_ends(node)

    def pass_ends(self, node: _Node) -> None:
        self.rows.append((node.skeleton, None, node.depth, None, None, 0, 0, 0, 0, 0, node.ends))
        node.ends = None

    def close(self, depth: int) -> None:
        """Finish all open nodes from ``depth`` on."""
        while len(self.open) > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if node.skeleton is not None:
                if node.ends:
                    self.pass_ends(node)
                self.rows.append((node.skeleton, node.least, node.depth, None, None, node.members, node.children, node.leaves, node.saved, node.words, None))
            else:
                node.leaves += node.children == 0
                node.saved += (node.members - 1) * node.words
                self.rows += ((None, *child, node.least, None, *rest) for child, rest in node.closed)
                digest = (node.ends or hashlib.sha256()).hexdigest()
                rest = (node.members, node.children, node.leaves, node.saved, node.words, digest)
                if above.skeleton is None:
                    above.closed.append(((node.least, node.depth), rest))
                else:
                    self.rows.append((None, node.least, node.depth, None, above.skeleton, *rest))
                above.children += 1
            if above:
                above.members += node.members
                above.leaves += node.leaves
                above.saved += node.saved
                above.least = node.least if above.least is None else min(above.least, node.least)

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least:
            columns = list(zip(*self.rows, strict=True)) or [()] * len(_SCHEMA)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)
            self.rows = []


def _digests_of_ends(parts: DataFrame) -> DataFrame:
    """Each skeleton node's digest of the ids that end there, read in order; the digest allows no other way."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done: list[tuple[int, str]] = []
        for batch in batches:
            for skeleton, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if skeleton == node:
                    digest.update(b"," + ends.encode())
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = skeleton, hashlib.sha256(ends.encode())
        if digest:
            done.append((node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int32()), pa.array([d for _, d in done], pa.string())], ["s", "d"])

    first = F.split_part("ends", F.lit(","), F.lit(1)).cast("long")
    ordered = parts.select("skeleton", "ends", first.alias("first")).repartition("skeleton").sortWithinPartitions("skeleton", "first")
    return map_batches(ordered.select("skeleton", "ends"), digested, "skeleton int, ends_sha256 string")


def prefix_trie(conversations: DataFrame, folder: str, turns_per_shard: int = TURNS_PER_SHARD, least_shards: int = LEAST_SHARDS) -> DataFrame:
    """The nodes of the trie of ``conversations`` (``conv_id`` and ``turns``, an array of role and text).

    Columns: ``conv_id`` (the smallest member) and ``depth``, which together name a node;
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``, the childless
    nodes in the subtree; ``saved_tokens``, the words that all members of the subtree's nodes
    but one could take over; ``ends_sha256``, the digest of the ids that end here, in order
    and separated by commas.
    """
    spark = conversations.sparkSession
    paths = stored(_paths(conversations), folder)
    skeleton = _skeleton(paths, turns_per_shard, least_shards)

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            shards = pa.array([bisect_right(skeleton.splitters, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([shards, *batch.columns], ["shard", *batch.schema.names])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _ShardReader(skeleton)
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id", "words")), strict=True):
                reader.read(*row)
            yield from reader.batches(10_000)
        reader.close(0)
        yield from reader.batches(0)

    order = ["shard", "path", "conv_id"]
    shards = map_batches(paths, sharded, "shard int, conv_id long, path binary, words array<int>")
    found = stored(map_batches(shards.repartition("shard").sortWithinPartitions(*order), finished, _FOUND), folder)

    shares = found.where("skeleton IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = shares.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *sums)
    shape = spark.createDataFrame(skeleton.rows(), "skeleton int, depth long, parent int, last int, below int")
    shared = shared.join(shape, "skeleton").withColumn("n_children", F.col("n_children") + F.col("below"))
    # Nodes below one are numbered from it to its last one, so running sums give the subtree's.
    running = Window.orderBy("skeleton")
    own = {"_leaves": (F.col("n_children") == 0).cast("long"), "_saved": (F.col("n_convs") - 1) * F.col("words")}
    shared = stored(shared.withColumns(own).withColumns({f"{c}_to": F.sum(c).over(running) for c in own}), folder)
    at_last = shared.select(F.col("skeleton").alias("last"), *(F.col(f"{c}_to").alias(f"{c}_last") for c in own))
    below = {total: F.col(total) + F.col(f"{c}_last") - F.col(f"{c}_to") + F.col(c) for total, c in (("n_leaves", "_leaves"), ("saved_tokens", "_saved"))}
    names = shared.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("_above"))
    digests = _digests_of_ends(shares.where("ends IS NOT NULL"))
    top = shared.join(at_last, "last").withColumns(below).join(digests, "skeleton", "left").join(names, "parent", "left").select(
        "conv_id", "depth", F.col("_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    # The skeleton's size is limited, and very many nodes can hang below one of its own.
    rest = found.where("skeleton IS NULL").join(F.broadcast(names.withColumnRenamed("parent", "parent_skeleton")), "parent_skeleton", "left")
    return top.unionByName(rest.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.col("ends").alias("ends_sha256")))
