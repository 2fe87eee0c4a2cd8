"""Exact similarity join of documents by the word shingles they share.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Links are never lost to sampling or caps, and equal sets are handled once.

1. *Marks.* Similar sets must share several of their smallest shingle hashes. Each set
   ships only those, and only sets with enough marks that also occur elsewhere go on.
   For ordinary prose these are the few documents that resemble others.
2. *Index lists.* A set is listed under its rarest shared marks; its others are skipped by
   their position in the order of rareness, as a linked set must share an earlier one.
3. *Answers from answers.* Each list has a leader, its most central set, and every other
   set is compared with the leader only. How two sets differ from their leader tells how
   they differ from each other, so most pairs are ruled out by a few shingles. A large
   group of near copies thus costs about one comparison for each member.

Words are runs of characters other than ASCII white space, A-Z lower-cased. A text with
fewer words than a shingle is one shingle. Null texts and texts without words have an
empty set and link with nothing. Rows that repeat a doc_id are one document. Rows with a
null doc_id are left out of the join, and none is dropped as a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.components import components
from feedpulse.llm.shingles import mix, text_portions, text_shingles
from feedpulse.session import checkpoint_root

WIDTH, PERCENT = 5, 80

#: Bits of the filter that keeps sets without candidates out of the shuffle. Its size is fixed.
FILTER_BITS = 24

#: Most shingles of a leader's group that are put last for being common in it.
TYPICAL = 256

#: Part of a leader's group in which a shingle must differ from the leader to count as common.
COMMON = 1 / 50

#: Members of a leader's group that are compared with one copy of the leader's set.
MEMBERS = 1000


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of n shares with any set it links to, and the size of its smallest partner."""
    return -(-percent * n // 100)


def spare(n: int) -> int:
    """Marks beyond the fewest possible; a linked pair shares at least as many marks as the smaller one's."""
    return max(1, n // 10)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set."""
    return int(mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).astype(np.int64))


def _documents(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n and the key of its set (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_portions(batches, 1):
            rows = [(len(s), set_key(s) if len(s) else None) for s in text_shingles(batch.column(1), width)]
            n, keys = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.int64())], names=["doc_id", "n", "node"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, node long")


def _marks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(mark, node, n): the smallest shingle hashes of each set. A task lists repeated sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_portions(batches, 0):
            marks, nodes, sizes = [], [], []
            for s in text_shingles(batch.column(0), width):
                if len(s) and (key := set_key(s)) not in seen:
                    seen.add(key)
                    marks.append(s[: len(s) - least_overlap(len(s), percent) + spare(len(s))])
                    nodes.append(key)
                    sizes.append(len(s))
            if marks:
                counts = [len(m) for m in marks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(marks).view(np.int64)), pa.array(np.repeat(np.array(nodes), counts)),
                     pa.array(np.repeat(np.array(sizes, dtype=np.int32), counts))], names=["mark", "node", "n"])

    return docs.select("text").mapInArrow(run, "mark long, node long, n int")


def _lists(marks: DataFrame, percent: int) -> DataFrame:
    """(mark, node, central): the index entries of the sets that may have a partner.

    A set is ``central`` when its marks are common ones, as the original of a group of near copies is.
    """
    holders = Window.partitionBy("mark")
    shared = marks.select("*", F.count("*").over(holders).alias("df"), F.min("node").over(holders).alias("low"), F.max("node").over(holders).alias("high"))
    sets = shared.where("low < high").groupBy("node", "n").agg(
        F.sort_array(F.collect_set(F.struct("df", "mark"))).alias("marks"), F.avg("df").alias("df"))
    smallest = F.ceil(F.col("n") * percent / 100)
    fewest = F.greatest(F.lit(1), F.floor(smallest / 10)).cast("int")
    listed = F.slice("marks", 1, F.size("marks") - fewest + 1)
    central = F.col("df") * F.size("marks") / F.col("n")
    return sets.where(F.size("marks") >= fewest).select("node", central.alias("central"), F.explode(listed).alias("m")).select(
        F.col("m.mark").alias("mark"), "node", "central")


def _sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, shingles): the whole sets of ``nodes``, packed as 8-byte numbers. A task sends repeated sets once."""
    slot = F.shiftrightunsigned("node", 64 - FILTER_BITS)
    words = nodes.select((slot / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(node, {64 - FILTER_BITS}) % 64 as int))").alias("bit"))
    wanted = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for word, bits in words.groupBy("word").agg(F.bit_or("bit")).collect():
        wanted[word] = bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_portions(batches, 0):
            keys, packed = [], []
            for s in text_shingles(batch.column(0), width):
                if len(s) and (key := set_key(s)) not in seen:
                    at = (key & 0xFFFFFFFFFFFFFFFF) >> (64 - FILTER_BITS)
                    if int(wanted[at >> 6]) >> (at & 63) & 1:
                        seen.add(key)
                        keys.append(key)
                        packed.append(s.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())], names=["node", "shingles"])

    found = docs.select("text").mapInArrow(run, "node long, shingles binary").join(nodes, "node", "left_semi")
    return found.groupBy("node").agg(F.first("shingles").alias("shingles"))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) and whether they link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    one, other = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long, linked boolean")


def _leaders(lists: DataFrame) -> DataFrame:
    """(node, leader): each set with the most central set of each of its lists."""
    lead = lists.groupBy("mark").agg(F.max_by("node", F.struct("central", "node")).alias("leader"))
    return lists.join(lead, "mark").where("node != leader").select("node", "leader").distinct()


def _differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets compared with their leaders: node, leader, size, whether they link, and how they differ.

    ``differ`` counts the shingles that only one of the two has, ``lacks`` those
    that only the leader has; the latter are odd numbers in ``marks``, the others even ones. Two sets that differ from
    one leader by X and Y differ from each other by X + Y - 2 C shingles, where C counts
    what X and Y share, so a set's answers follow from its leader's. If one of them does
    not link to the leader, they can link only if C is at least half of the other's
    difference. So each needs to list only some of its differing shingles: ``seeks`` for a
    set that does not link to its leader, ``offers`` for any. Shingles that the leader lacks
    come first, as few sets share them.

    A leader's set travels once for every ``MEMBERS`` members, ahead of them.
    """
    q, widest = (100 - percent) / (100 + percent), (100 - percent) / percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            rows = []
            for leader, node, shingles in zip(*batch.columns, strict=True):
                x = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)
                if not node.is_valid:
                    b = x.copy()
                    continue
                at = np.minimum(np.searchsorted(b, x), len(b) - 1)
                common = b[at] == x
                gone = np.ones(len(b), dtype=bool)
                gone[at[common]] = False
                marks = np.concatenate([x[~common] & ~np.uint64(1), b[gone] | np.uint64(1)]).view(np.int64)
                both, differ = int(common.sum()), len(marks)
                linked = 100 * both >= percent * (len(x) + len(b) - both)
                least = max(1, int(np.ceil(differ - widest * len(x) - 1e-9)))
                half = max(least, int(np.floor((differ + (len(b) - len(x)) * q) / 2 + 1e-9)) + 1)
                rows.append((node.as_py(), leader.as_py(), len(x), differ, int(gone.sum()), linked, 0 if linked else differ - least + 1, max(0, differ - half + 1), marks[: differ - least + 1 + TYPICAL]))
            node, leader, n, differ, lacks, linked, seeks, offers, marks = zip(*rows, strict=True) if rows else ((),) * 9
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.int64()), pa.array(leader, pa.int64()), pa.array(n, pa.int64()), pa.array(differ, pa.int64()), pa.array(lacks, pa.int64()), pa.array(linked, pa.bool_()),
                 pa.array(seeks, pa.int64()), pa.array(offers, pa.int64()), pa.array(marks, pa.list_(pa.int64()))],
                names=["node", "leader", "n", "differ", "lacks", "linked", "seeks", "offers", "marks"])

    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    members = pairs.join(parts, "leader").withColumn("part", F.pmod("node", "parts")).join(sets, "node")
    leaders = parts.select("leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(
        sets.withColumnRenamed("node", "leader"), "leader").withColumn("node", F.lit(None).cast("long"))
    columns = "leader", "part", "node", "shingles"
    both = members.select(*columns).unionByName(leaders.select(*columns)).repartition("leader", "part").sortWithinPartitions(
        "leader", "part", F.asc_nulls_first("node"))
    return both.select("leader", "node", "shingles").mapInArrow(run, "node long, leader long, n long, differ long, lacks long, linked boolean, seeks long, offers long, marks array<long>")


def _rarest_first(compared: DataFrame) -> DataFrame:
    """``compared`` with the shingles in which many of a leader's group differ from it moved to the end of ``marks``.

    ``usual`` is the number of those that the leader lacks.
    Where the leader itself was edited, all others differ from it by the same shingles, and
    where some members share a passage that it lacks, they differ from it by that passage.
    """
    close = compared.where("differ <= n")
    group = close.groupBy("leader").agg(F.count("*").alias("members")).where("members >= 4")
    counts = close.join(group, "leader").select("leader", "members", F.explode("marks").alias("mark")).groupBy("leader", "members", "mark").count()
    usual = counts.where((F.col("count") > 1) & (F.col("count") >= COMMON * F.col("members"))).groupBy("leader").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("count", "mark")), asc=False), 1, TYPICAL).getField("mark").alias("usual"))
    usual_first = F.coalesce("usual", F.expr("array()").cast("array<long>"))
    late = F.concat(F.array_except("marks", usual_first), F.reverse(F.array_intersect(usual_first, "marks")))
    shared = F.size(F.filter(usual_first, lambda mark: mark % 2 == 0)).alias("usual")
    return compared.join(usual, "leader", "left").select(*(c for c in compared.columns if c != "marks"), late.alias("marks"), shared)


def _meeting_places(compared: DataFrame) -> DataFrame:
    """One row for each set and differing shingle by which it may meet others of its leader's group.

    Shingles held by one set only are left out, and of those held by the same sets, as the
    shingles around one edit are, the first is enough.
    """
    listed = F.slice("marks", 1, F.greatest("seeks", "offers").cast("int"))
    entries = compared.select(*(c for c in compared.columns if c != "marks"), F.posexplode(listed).alias("at", "mark"))
    member = F.xxhash64("node", F.col("at") < F.col("seeks"), F.col("at") < F.col("offers")).cast("decimal(20,0)")
    holders = entries.groupBy("leader", "mark").agg(
        F.count("*").alias("many"), F.count_if(F.col("at") < F.col("seeks")).alias("seekers"), F.sum(member).alias("holders"), F.min("at").alias("first")).where("many > 1")
    chosen = holders.where("seekers > 0").groupBy("leader", "many", "holders", (F.col("mark") % 2).alias("kind")).agg(
        F.min_by("mark", "first").alias("mark"))
    return entries.join(chosen.select("leader", "mark"), ["leader", "mark"], "left_semi")


def _meetings(entries: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of sets that meet at one of ``entries`` and may link."""

    def side(name: str, role: str) -> DataFrame:
        return entries.where(F.col("at") < F.col(role)).select("leader", "mark", *(
            F.col(c).alias(f"{c}_{name}") for c in ("node", "n", "differ", "lacks", "linked", "offers", "usual", "at")))

    # What two sets can still share after their first common place must make up for how they differ from the leader.
    most = F.least(F.col("differ_x") - F.col("at_x"), F.col("differ_y") - F.col("at_y"))
    needed = F.col("differ_x") + F.col("differ_y") - (F.col("n_x") + F.col("n_y")) * ((100 - percent) / (100 + percent))
    # Sets that first meet in a shingle that both lack share no other kind but the usual ones.
    lacking = (F.col("mark") % 2 == 0) | (2 * (F.least("lacks_x", "lacks_y") + F.col("usual_x")) >= needed - 1e-9)
    # If neither links to the leader, both share half of their difference.
    enough = (2 * most >= needed - 1e-9) & lacking & (F.col("linked_y") | (F.col("at_x") < F.col("offers_x")))
    sizes = F.least("n_x", "n_y") * 100 >= F.greatest("n_x", "n_y") * percent
    once = (F.col("node_x") < F.col("node_y")) | (F.col("linked_y") & (F.col("node_x") != F.col("node_y")))
    found = side("x", "seeks").join(side("y", "offers"), ["leader", "mark"]).where(once & sizes & enough)
    return found.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def _links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(u, v): enough links between sets to connect every component."""
    compared = _rarest_first(_differences(_leaders(lists), sets, percent).checkpoint()).checkpoint()
    more = _compare(_meetings(_meeting_places(compared).checkpoint(), percent), sets, percent).where("linked")
    return compared.where("linked").selectExpr("node as u", "leader as v").unionByName(more.selectExpr("a as u", "b as v"))


def link_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it reaches over links."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    found = _documents(docs, width).checkpoint()
    lists = _lists(_marks(docs, width, percent), percent).checkpoint()
    busy = lists.groupBy("mark").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("mark")
    lists = lists.join(busy, "mark", "left_semi").checkpoint()
    sets = _sets(docs, lists.select("node").distinct(), width).checkpoint()
    groups = components(_links(lists, sets, percent)).toDF("node", "group")
    placed = found.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).checkpoint()
    least = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id of their component."""
    copies = link_documents(docs, width, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
