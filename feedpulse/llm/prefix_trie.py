"""The tree of conversation beginnings, and what a prefix cache would save on it.

Conversations that start with the same turns share a path of nodes from the root. Each
node tells how many conversations pass through it, how it branches, and how many words
below it need not be processed again once its shared turns are cached.

1. *Paths.* A conversation is the sequence of its turns' digests. Equal conversations are
   one path with a count, however many they are.
2. *Shards.* Paths are sorted and cut into ranges, so a shard holds neighbouring branches
   and a popular first turn spreads over many of them. Each shard packs its paths into a
   double array: child ``c`` of node ``n`` is slot ``base[n] + c`` where ``check`` says ``n``.
3. *Merging.* Only nodes on a shard's first and last path can also stand in another shard.
   Their figures are added up over all shards, and what was counted twice is taken off.

``turns`` has conv_id, at, role and text; ``at`` orders the turns. A row without ``at`` is
no turn, but makes its conversation known, also one that has none. Null roles and texts
are empty. Rows with equal ``at`` are ordered by digest; repeated rows are turns of their
own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_root, new_run_dir

#: Most turns in one double array, unless a single conversation has more.
SHARD_TURNS = 500_000

#: Neighbouring conversation ids that are joined to one text before hashing.
ID_BLOCK = 1000

#: Hex digits of a turn's digest.
DIGEST = 32

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, key string, parent_key string, line long, words long, parent_is_edge boolean")


class DoubleArray:
    """Children by turn id in two arrays: child ``c`` of ``n`` is ``base[n] + c``, if ``check`` there is ``n``."""

    def __init__(self, size: int):
        self.base = np.zeros(size, dtype=np.int64)
        self.check = np.full(size, -1, dtype=np.int64)
        self.check[0] = 0  # the root
        self._low = self._top = 1  # all slots before _low are taken, all from _top are free

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        span = 2 * n + 64
        while True:
            self._reach(self._low + span)
            found = np.flatnonzero(self.check[self._low : self._low + span] < 0)
            if len(found) >= n:
                self._low += int(found[0])
                return found[:n] + self._low - int(found[0])
            span *= 2

    def _fit(self, ids: np.ndarray) -> int:
        """A base where the slots of all ``ids`` (ascending) are free: the first of some tries, else behind the last node."""
        shifts = ids - ids[0]
        self._reach(self._top + int(shifts[-1]) + 1)
        tries = self._free(max(1, min(64, (1 << 20) // len(ids))))
        tries = tries[tries < self._top]
        fits = np.flatnonzero((self.check[tries[:, None] + shifts] < 0).all(axis=1))
        return (int(tries[fits[0]]) if len(fits) else self._top) - int(ids[0])

    def add(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Give each parent its child ``ids``; equal parents stand together. Returns the children's slots."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for at, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            own = np.sort(ids[at : at + n])
            self.base[parents[at]] = base = self._fit(own)
            self.check[base + own] = parents[at]
            self._top = max(self._top, base + int(own[-1]) + 1)
        if len(single := starts[sizes == 1]):
            slots = self._free(len(single))
            self.base[parents[single]] = slots - ids[single]
            self.check[slots] = parents[single]
            self._top = max(self._top, int(slots[-1]) + 1)
        return self.base[parents] + ids


@dataclass
class Level:
    """The nodes of one depth, in the order of the sorted paths."""
    slots: np.ndarray
    parents: np.ndarray
    n_convs: np.ndarray
    conv_id: np.ndarray
    words: np.ndarray
    ends: list = field(default_factory=list)


def dense_ids(digests: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct turns, in order of depth and path, so that siblings have neighbouring ones."""
    by_depth = np.argsort(depths, kind="stable")
    _, first, which = np.unique(digests[by_depth], return_index=True, return_inverse=True)
    rank = np.empty(len(first), dtype=np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(digests), dtype=np.int64)
    out[by_depth] = rank[which]
    return out


def build(paths: list[str], words: list[list[int]], n: np.ndarray, conv_ids: np.ndarray, ends: list[str]) -> tuple[DoubleArray, list[Level], list[np.ndarray]]:
    """The double array of sorted distinct ``paths``, its nodes by depth, and the slots along the first and last path."""
    lengths = np.array([len(p) // DIGEST for p in paths])
    offsets = np.cumsum(lengths) - lengths
    digests = np.frombuffer("".join(paths).encode(), dtype=f"S{DIGEST}")
    ids = dense_ids(digests, np.arange(len(digests)) - np.repeat(offsets, lengths)) if len(digests) else np.zeros(0, dtype=np.int64)
    counts = np.fromiter((w for row in words for w in row), dtype=np.int64, count=len(ids))
    tree, at = DoubleArray(len(ids) + 64), np.zeros(len(paths), dtype=np.int64)
    rows, levels, lines = np.arange(len(paths)), [], [[0], [0]]
    levels.append(Level(np.array([0]), np.array([-1]), n.sum(keepdims=True), conv_ids.min(keepdims=True), np.array([0]),
                        [ends[0] if lengths[0] == 0 else None]))
    depth = 0
    while len(rows := rows[lengths[rows] > depth]):
        turn, parent = ids[offsets[rows] + depth], at[rows]
        new = np.flatnonzero(np.append(True, (turn[1:] != turn[:-1]) | (parent[1:] != parent[:-1])))
        tree.add(parent[new], turn[new])
        at[rows] = tree.base[parent] + turn  # from here on the paths are followed through the arrays
        depth += 1
        levels.append(Level(at[rows[new]], tree.check[at[rows[new]]], np.add.reduceat(n[rows], new), np.minimum.reduceat(conv_ids[rows], new),
                            counts[offsets[rows[new]] + depth - 1], [ends[r] if lengths[r] == depth else None for r in rows[new].tolist()]))
        for line, row in zip(lines, (0, len(paths) - 1), strict=True):
            if lengths[row] >= depth:
                line.append(int(at[row]))
    return tree, levels, [np.array(line) for line in lines]


def shard_nodes(paths: list[str], words: list[list[int]], n: np.ndarray, conv_ids: np.ndarray, ends: list[str], line: int) -> pa.RecordBatch:
    """The nodes of one shard as NODES; those on its first and last path have a key, and those on the first one its ``line``."""
    tree, levels, edges = build(paths, words, n, conv_ids, ends)
    size = len(tree.check)
    children, leaves, saved, conv = (np.zeros(size, dtype=np.int64) for _ in range(4))
    for level in reversed(levels):
        leaves[level.slots] += children[level.slots] == 0
        saved[level.slots] += (level.n_convs - 1) * level.words
        conv[level.slots] = level.conv_id
        if level.parents[0] >= 0:
            for total, own in ((children, 1), (leaves, leaves[level.slots]), (saved, saved[level.slots])):
                np.add.at(total, level.parents, own)
    keys: dict[int, str] = {}
    for edge, path in zip(edges, (paths[0], paths[-1]), strict=True):
        key = ""
        for depth, slot in enumerate(edge.tolist()):
            if depth:
                key = hashlib.md5((key + path[(depth - 1) * DIGEST : depth * DIGEST]).encode()).hexdigest()
            keys[slot] = key
    first = set(edges[0].tolist())
    slots = np.concatenate([level.slots for level in levels])
    parents = np.concatenate([level.parents for level in levels])
    slot_list, parent_list = slots.tolist(), parents.tolist()
    columns = [conv[slots], np.repeat(np.arange(len(levels)), [len(level.slots) for level in levels]),
               pa.array(conv[np.maximum(parents, 0)], mask=parents < 0), np.concatenate([level.n_convs for level in levels]),
               children[slots], leaves[slots], saved[slots], pa.array([e for level in levels for e in level.ends], pa.string()),
               pa.array([keys.get(s) for s in slot_list], pa.string()), pa.array([keys.get(p) for p in parent_list], pa.string()),
               pa.array([line if s in first else None for s in slot_list], pa.int64()), np.concatenate([level.words for level in levels]),
               pa.array([p in keys for p in parent_list])]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[f.split()[0] for f in NODES.split(", ")])


def _shards(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts sorted paths into shards of about ``limit`` turns and returns their nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = TaskContext.get().partitionId() << 32
        for batch in batches:
            turns, at = np.cumsum([len(w) for w in batch.column(1)]), 0
            while at < len(turns):
                to = max(at + 1, int(np.searchsorted(turns, (turns[at - 1] if at else 0) + limit, side="right")))
                part = batch.slice(at, to - at)
                yield shard_nodes(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_numpy(),
                                  part.column(3).to_numpy(), part.column(4).to_pylist(), line)
                at, line = to, line + 1

    return run


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id texts, which arrive in order; a node may span many batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
        yield pa.RecordBatch.from_pylist([{"node": k, "ends": e} for k, e in done], schema=pa.schema([("node", pa.string()), ("ends", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends": digest.hexdigest()}])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Per distinct conversation: path, words of each turn, how many conversations have it, the smallest id, and a hash of all ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.when(F.col("at").isNotNull(), F.struct("at", digest.alias("digest"), words.alias("words")))
    checkpoint_root(turns.sparkSession)
    convs = (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                  .select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("words"))
                  .withColumn("node", F.md5("path")).checkpoint())
    blocks = convs.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_hash_blocks, "node string, ends string")
    paths = convs.groupBy("node").agg(F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    return paths.join(ends, "node").select("path", "words", "n", "conv_id", "ends")


def _merged(edges: DataFrame) -> DataFrame:
    """The nodes on the borders of shards, each once, with their figures over all shards.

    A node in several shards was counted as a child, and maybe as a leaf, in each, and its
    first conversation as new in each. This is put right in the node and in all above it:
    they lie on the same first path, so their corrections are running sums from its end.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = edges.groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("depth", "parent_key", "ends_sha256", "words", "line")), F.min("conv_id").alias("conv_id"), *sums,
        F.count("*").alias("shards"), F.count_if(F.col("n_children") == 0).alias("bare"))
    again = nodes.where("shards > 1")
    wrong = again.select("key", "line", ((F.col("shards") - 1) * F.col("words")).alias("saved"),
                         ((F.col("bare") == F.col("shards")).cast("long") - F.col("bare")).alias("leaves"))
    below = Window.partitionBy("line").orderBy(F.desc("depth"))
    lines = edges.where("line is not null").select("key", "line", "depth").join(wrong, ["key", "line"], "left")
    fixes = lines.select("key", *(F.sum(F.coalesce(c, F.lit(0))).over(below).alias(c) for c in ("saved", "leaves"))).groupBy("key").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    twice = again.groupBy(F.col("parent_key").alias("key")).agg(F.sum(F.col("shards") - 1).alias("twice"))
    fixed = nodes.join(fixes, "key", "left").join(twice, "key", "left")
    return fixed.select("key", "parent_key", "conv_id", "depth", "n_convs", "ends_sha256",
                        (F.col("n_children") - F.coalesce("twice", F.lit(0))).alias("n_children"),
                        (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                        (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    A node is named by its depth and the smallest id of its conversations. ``n_leaves`` and
    ``saved_tokens`` are of the whole subtree; ``ends_sha256`` hashes the ids of the
    conversations that end here, in order and joined by commas.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix-trie")
    conversation_paths(turns).write.parquet(f"{folder}/paths")
    ordered = spark.read.parquet(f"{folder}/paths").repartitionByRange("path").sortWithinPartitions("path")
    ordered.mapInArrow(_shards(shard_turns), NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    _merged(nodes.where("key is not null")).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    inner = nodes.where("key is null")
    own = merged.columns
    below_edge = inner.where("parent_is_edge").select(own).unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("not parent_is_edge").select(columns).unionByName(below_edge.join(parents, "parent_key", "left").select(columns))
