"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_root


def _stars(edges: DataFrame) -> DataFrame:
    """(u, v, least): each edge seen from u, with the smallest node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns u and v, long): node and component, its smallest reachable node.

    Alternates two steps until every node hangs on its component's smallest one:
    larger neighbours move to the least neighbour, then smaller ones do. A node with
    very many neighbours is summed up before the shuffle and never gathered. Null
    ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        stars = _stars(large.where("u > v").distinct())
        small = stars.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(stars.select("u", F.col("least").alias("v")))
        after = small.where("u > v").distinct().checkpoint()
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
