"""Mixing sources to target weights through a tree such as domain, language, source.

A token budget flows down the tree. At every node the children share it by their
weights; a child that holds too little takes all it can give, and its siblings share
the rest by weight again. A node's own limit is the sum of its children's, so a
shortage reaches the next level up only when all siblings are exhausted. A leaf may
repeat its documents up to ``max_epochs`` times. Its budget is spent on whole epochs
first and then on the first documents of a seeded order of the next epoch.

That order is a hash of the seed and the row, so a leaf's choice is one
bound on the hash: bounds are found from sums over ranges of the hash and an exact
running sum within the one range that holds the bound. Documents themselves are not
shuffled, and a leaf with most of the corpus is spread like any other.

Tokens are estimated as a quarter of the UTF-8 bytes, at least 1. Null values of a
tree column form a child of their own. Values without a weight have weight 1. Rows
repeated in full share a hash and are taken or left together. An empty table stays
empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_root

#: Ranges that a leaf's hash order is summed by.
RANGES = 4096


def token_estimate(text: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _weight(level: str, weights: dict[str, float]) -> Column:
    cases = [F.when(F.col(level) == F.lit("=" + value), F.lit(float(w))) for value, w in weights.items()]
    return F.coalesce(*cases, F.lit(1.0))


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """The leaves with the ``budget`` of each.

    ``leaves`` has the level columns and ``limit``, the tokens that a leaf can give.
    """
    parent, out = [], leaves.sparkSession.range(1).select(F.lit(float(total)).alias("budget"))
    for depth, level in enumerate(levels, start=1):
        nodes = leaves.groupBy(*levels[:depth]).agg(F.sum("limit").alias("limit")).withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.withColumn("limit", F.when(F.col("weight") > 0, F.col("limit")).otherwise(0.0))
        nodes = nodes.join(out, parent) if parent else nodes.crossJoin(out)  # the root's budget is one row
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        poorest = siblings.orderBy(F.try_divide("limit", "weight").asc_nulls_first(), level)
        given = F.coalesce(F.sum("limit").over(poorest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        heirs = F.sum("weight").over(poorest.rowsBetween(0, Window.unboundedFollowing))
        rate = F.try_divide(F.col("budget") - given, heirs)
        nodes = nodes.withColumn("rate", rate).withColumn("place", F.row_number().over(poorest))
        # The first child that can give more than its share sets the rate for itself and all richer ones.
        first = F.min(F.when(F.col("limit") > F.col("rate") * F.col("weight"), F.struct("place", "rate"))).over(siblings)
        out = nodes.withColumn("first", first).select(
            *levels[:depth], F.least(F.col("limit"), F.coalesce(F.col("first.rate") * F.col("weight"), F.col("limit"))).alias("budget"))
        parent = levels[:depth]
    return leaves.join(out, levels)


#: Most leaves whose bounds are sent to every task; beyond that, documents are shuffled to them.
SENT_LEAVES = 100_000


class Mixture:
    """A choice of documents that meets the target weights.

    ``levels`` names the tree's columns from the top, as SQL over the input's columns.
    ``budget`` is the number of tokens wanted, as a share of those in ``docs``.
    """

    def __init__(self, docs: DataFrame, levels: dict[str, str], weights: dict[str, dict[str, float]],
                 budget: float = 1.0, max_epochs: int = 1, seed: int = 0):
        checkpoint_root(docs.sparkSession)
        self._levels, self._seed = levels, seed
        names = list(levels)
        rows = docs.select(*self._keys()).checkpoint()
        leaves = rows.groupBy(*names).agg(F.sum("tokens").cast("double").alias("held")).checkpoint()
        total = (leaves.agg(F.sum("held")).first()[0] or 0.0) * budget
        shared = share_budget(leaves.withColumn("limit", F.col("held") * max_epochs), names, weights, total)
        # A hair above the whole number, as budgets that take all of a leaf come out of divisions.
        epochs = F.floor(F.col("budget") / F.col("held") + 1e-9)
        shared = shared.select(*names, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("held")).alias("rest")).checkpoint()
        self._bounds = shared.join(self._find_bounds(rows, shared), names, "left").select(*names, "epochs", "bound").checkpoint()
        if self._bounds.count() <= SENT_LEAVES:  # so that documents stay where they are read
            self._bounds = F.broadcast(self._bounds)

    def _keys(self) -> list[Column]:
        """Level values, tokens and place in the seeded order of a row."""
        text = F.col("text").cast("string")
        values = [F.coalesce(F.concat(F.lit("="), F.expr(sql).cast("string")), F.lit("")).alias(name) for name, sql in self._levels.items()]
        return [*values, token_estimate(text).alias("tokens"), F.xxhash64(F.lit(self._seed), "doc_id", text).alias("order")]

    def _find_bounds(self, rows: DataFrame, shared: DataFrame) -> DataFrame:
        """Per leaf, the largest hash that the unfinished epoch still takes."""
        names = list(self._levels)
        part = F.shiftright("order", 64 - RANGES.bit_length() + 1)
        rows = rows.withColumn("part", part)
        in_order = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        sums = rows.groupBy(*names, "part").agg(F.sum("tokens").alias("tokens"), F.max("order").alias("top"))
        sums = sums.withColumn("upto", F.sum("tokens").over(in_order)).join(shared, names)
        whole = sums.where("upto <= rest").groupBy(*names).agg(F.max("top").alias("bound"))
        cut = sums.where("upto > rest and upto - tokens < rest").select(*names, "part", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))
        within = Window.partitionBy(*names).orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
        last = rows.join(cut, [*names, "part"]).withColumn("upto", F.sum("tokens").over(within)).where("upto <= left")
        return whole.unionByName(last.groupBy(*names).agg(F.max("order").alias("bound"))).groupBy(*names).agg(F.max("bound").alias("bound"))

    def _taken(self, docs: DataFrame) -> tuple[DataFrame, list[str]]:
        """``docs`` with prefixed columns: level values, tokens and the times that each row is taken."""
        levels = [f"_mix_{name}" for name in self._levels]
        keys = dict(zip([*levels, "_mix_tokens", "_mix_order"], self._keys(), strict=True))
        bounds = self._bounds.toDF(*levels, "_mix_epochs", "_mix_bound")
        extra = (F.col("_mix_order") <= F.col("_mix_bound")).cast("long")
        return docs.withColumns(keys).join(bounds, levels).withColumn(
            "_mix_copies", F.col("_mix_epochs") + F.coalesce(extra, F.lit(0))), levels

    def copies(self, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Per row: ``id_col``, its level values, tokens and ``copies``, the times that it is taken."""
        taken, levels = self._taken(docs)
        values = [F.when(F.col(c) != "", F.substring(c, 2, 1 << 30)).alias(c.removeprefix("_mix_")) for c in levels]
        return taken.select(id_col, *values, F.col("_mix_tokens").alias("tokens"), F.col("_mix_copies").alias("copies"))

    def select(self, docs: DataFrame) -> DataFrame:
        """The documents, with all their columns, each as often as it is taken."""
        taken, _ = self._taken(docs)
        repeated = taken.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), F.col("_mix_copies").cast("int"))))
        return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
