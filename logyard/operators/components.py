"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.sources.interim import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of the links (``a``, ``b``) with ``component``, the smallest
    node it can reach.

    Every node's neighbours are hung on the smallest of them, in turn the larger
    and the smaller ones, until only stars are left; the number of turns grows
    with the logarithm of the longest chain. Null ends and links to itself are
    ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        hung = larger.unionByName(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.where("a <> b").union(lowest.select("a", "low")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    stars = edges.select("a", F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), "component").union(
        stars.select("component", "component").distinct())
