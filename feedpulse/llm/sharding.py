"""Balanced shards of whole groups: the smallest possible largest shard, and the others near equal.

Documents with equal texts form atomic groups, ordered by a hash of the text. A
binary search finds the smallest capacity for which cutting greedily, a shard at a
time, needs no more than the wanted number of shards. Within that capacity the groups
are then cut into even shards: one group that holds much of the corpus fills a shard
of its own, and what stands before and after it is shared by the other shards.

Groups are never collected. They are summed into ranges of the hash, and only the
ranges that could hold a cut are split further, until those hold single groups. A
lower bound on the capacity treats the split ranges as divisible and an upper bound
as atomic, so each round narrows the places of the cuts about a thousandfold. Ranges
that are large against a shard are split too. What remains is one hash bound for each cut, and a document's shard is a comparison with
those bounds.

A document's size is the number of its UTF-8 bytes plus 1. Null texts are one group
of size 1 each. Repeated rows each take a place in their group's shard. An empty
table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_root

#: Each round splits a range of hashes into this power of two.
SPLIT_BITS = 10

#: Ranges of many groups are split while they hold more than this share of an average shard.
COARSE = 0.04

#: Rows numbered by one task.
ROWS_PER_RUN = 250_000


@dataclass(frozen=True)
class Range:
    """Hashes from ``start``, ``2 ** bits`` of them: total size, and whether it holds a single group."""

    start: int
    bits: int
    size: int
    single: bool


def _greedy(ranges: list[Range], capacity: int, divisible: bool) -> int:
    """Shards needed when each is filled up to ``capacity``; ``divisible``: ranges of many groups can be cut anywhere."""
    shards, room = 1, capacity
    for r in ranges:
        left = r.size
        if left <= room:
            room -= left
        elif divisible and not r.single:
            left -= room
            shards += -(-left // capacity)
            room = -left % capacity
        elif left > capacity:
            return 1 << 62
        else:
            shards, room = shards + 1, capacity - left
    return shards


def _capacity(ranges: list[Range], shards: int, divisible: bool) -> int:
    """The smallest capacity that ``shards`` shards can keep to."""
    low, high = 1, max(1, sum(r.size for r in ranges))
    while low < high:
        mid = (low + high) // 2
        if _greedy(ranges, mid, divisible) <= shards:
            high = mid
        else:
            low = mid + 1
    return low


def _may_hold_cut(ranges: list[Range], shards: int) -> list[Range]:
    """The ranges of many groups in which the best partition could cut, or that are too large for even shards."""
    low, high = _capacity(ranges, shards, True), _capacity(ranges, shards, False)
    ends, total = [], 0
    for r in ranges:
        total += r.size
        ends.append(total)
    windows, first, last = [], 0, 0
    for _ in range(shards - 1):
        first = max((e for e in [0, *ends] if e <= first + low), default=0)
        last += high
        windows.append((first, last))
    return [r for r, end in zip(ranges, ends, strict=True)
            if not r.single and (r.size * shards > COARSE * total or any(a < end and end - r.size < b for a, b in windows))]


def _even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """Where shards 1, 2, ... start among the sizes: near equal shards, none of them above ``capacity``."""
    n, ends = len(sizes), [0, *accumulate(sizes)]
    needed = [0] * (n + 1)  # shards that the sizes from each place on need
    for k in range(n - 1, -1, -1):
        needed[k] = 1 + needed[bisect_right(ends, ends[k] + capacity) - 1]
    rest, free, large = ends[-1], shards, []
    for size, k in sorted(((size, k) for k, size in enumerate(sizes)), reverse=True):
        if free < 2 or size * free <= rest:
            break
        large.append(k)  # more than an even share, so it takes a shard of its own
        rest, free = rest - size, free - 1
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        if at == n:
            break
        large = [k for k in large if k >= at]
        stop = min(large, default=n)
        between, rest, free = ends[stop] - ends[at], ends[n] - ends[at] - sum(sizes[k] for k in large), left + 1 - len(large)
        parts = round(between * free / rest) if between and free > 0 else 0
        goal = between / parts if parts else ends[min(stop + 1, n)] - ends[at]
        to = bisect_left(ends, ends[at] + goal, at + 1, n)
        if to > at + 1 and ends[to] - ends[at] - goal > goal - (ends[to - 1] - ends[at]):
            to -= 1
        while needed[to] > left:
            to += 1
        at = min(to, bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return [c for c in cuts if c < n]


def _summed(groups: DataFrame, bits: int, parts: set[Range] | None) -> list[Range]:
    """Sizes of the groups by range of ``2 ** bits`` hashes, within ``parts``."""
    key = F.shiftright("hash", bits)
    if parts is not None:
        wide = next(iter(parts)).bits
        groups = groups.where(F.shiftright("hash", wide).isin([p.start >> wide for p in parts]))
    rows = groups.groupBy(key.alias("at")).agg(
        F.sum("size").alias("size"), (F.min("hash") == F.max("hash")).alias("single")).collect()
    return [Range(r["at"] << bits, bits, r["size"], r["single"]) for r in rows]


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """The hashes at which shards 1, 2, ... start, for the smallest largest shard and near equal others.

    ``groups`` has a ``hash`` (any long) and a ``size`` for each row; rows of equal
    hash stay together.
    """
    bits = 64 - SPLIT_BITS
    ranges = sorted(_summed(groups, bits, None), key=lambda r: r.start)
    while open_ranges := _may_hold_cut(ranges, shards):
        widest = max(r.bits for r in open_ranges)
        split = {r for r in open_ranges if r.bits == widest}
        ranges = sorted([*(r for r in ranges if r not in split), *_summed(groups, max(0, widest - SPLIT_BITS), split)],
                        key=lambda r: r.start)
    return [ranges[k].start for k in _even_cuts([r.size for r in ranges], _capacity(ranges, shards, False), shards)]


def shard_number(key: Column, cuts: list[int]) -> Column:
    """The number of cuts at or before the key."""
    return sum((F.when(key >= c, 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, size, text_crc32, shard and slot (from 0 without gaps in each shard).

    Slots follow no order of the input, so a shard reads as shuffled.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")).checkpoint()
    shard = shard_number(F.col("hash"), cut_points(rows, shards))
    runs = max(1, rows.count() // (shards * ROWS_PER_RUN))
    rows = rows.select(id_col, "size", "text_crc32", shard.alias("shard"),
                       F.pmod(F.xxhash64(F.col(id_col), F.col("hash")), F.lit(runs)).alias("run"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "run").orderBy(F.xxhash64(id_col), id_col, "size", "text_crc32")
    numbered = rows.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["shard", "run"])
    return numbered.select(id_col, "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))


def with_shard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the number of each row's shard, which replaces a column named shard."""
    text = F.col("text").cast("string")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    checkpoint_root(docs.sparkSession)
    groups = docs.select(F.xxhash64(text).alias("hash"), size.alias("size")).groupBy("hash").agg(F.sum("size").alias("size"))
    return docs.withColumn("shard", shard_number(F.xxhash64(text), cut_points(groups.checkpoint(), shards)))
