"""Exact top-k search by inner product with the threshold algorithm.

For each dimension the vectors are sorted by their component. A query walks down
all lists together, from the end that its own component's sign favours, and scores
every vector it meets. No unseen vector can score more than the query's product
with the components at the present depth; once the k-th best score beats that
bound, the search stops. It is exact: equal scores are settled by the smaller id,
so the walk goes on while the bound still equals the k-th score.

Vectors are dealt into blocks, queries too, and each pair of blocks is one task of
bounded size. The best k of all blocks are ranked at the end.

Components are taken as ``floor(scale * x)``, so scores are whole numbers. Vectors
that are null, or hold a null or non-finite component, take no part; nor do vectors
of another length than the query's. Repeated ids are separate candidates, but no
row with the query's own id is one of its answers. Equal query rows are one query;
different vectors under one id are queries of their own, each with its k answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and of queries.
BLOCK, QUERY_BLOCK = 8192, 4096


class SortedLists:
    """One block of candidates, with its ids sorted by each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best candidates, best first."""
        n, use = len(self.ids), np.flatnonzero(query)
        down = query[use] > 0
        unscored = np.iinfo(np.int64).min
        scores, open_ = np.full(n, unscored), self.ids != own_id
        depth, step, left = 0, 32, int(open_.sum())
        while left:
            to = min(n, depth + step)
            if 2 * left < n or not len(use):  # most have been met, so scoring the rest costs less than the walk
                met = np.flatnonzero(open_)
            else:  # from the top of a list where the query's component is positive, else from its bottom
                places = np.where(down[:, None], n - 1 - np.arange(depth, to), np.arange(depth, to))
                met = np.unique(self.lists[places, use[:, None]])
                met = met[open_[met]]
            open_[met] = False
            scores[met] = self.vectors[met] @ query
            left -= len(met)
            if left and n > k:
                bound = int(self.vectors[self.lists[places[:, -1], use], use] @ query[use])
                if np.partition(scores, n - k)[n - k] > bound:
                    break
            depth, step = to, step * 4
        found = np.flatnonzero(scores > unscored)
        best = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return self.ids[best], scores[best]


def quantised(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """id and whole-number vector of the rows that take part."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("x")).where(F.col("id").isNotNull() & F.col("x").isNotNull() & ~F.coalesce(bad, F.lit(True))).select(
        "id", F.transform("x", lambda v: F.floor(v * scale).cast("long")).alias("x"), F.size("x").alias("dims"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per query, its k best candidates: query_id, rank (from 1), vec_id, score."""
    vectors, queries = (quantised(v, scale, id_col, vector_col) for v in (vectors, queries))
    queries = queries.dropDuplicates(["id", "x"]).withColumn("query", F.xxhash64("x"))
    n, m = (max(1, -(-v.count() // size)) for v, size in ((vectors, BLOCK), (queries, QUERY_BLOCK)))
    mine = lambda blocks: F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = vectors.withColumn("block", mine(n)).withColumn("queries", every(m))
    right = queries.withColumn("queries", mine(m)).withColumn("block", every(n))

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(asked):
            lists = SortedLists(candidates["id"].to_numpy(), np.stack(candidates["x"].to_numpy()))
            for own_id, query, key in zip(asked["id"], asked["x"], asked["query"], strict=True):
                ids, scores = lists.top(np.asarray(query), own_id, k)
                out.append(pd.DataFrame({"query_id": own_id, "query": key, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["block", "queries", "dims"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, query long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
