"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node reachable.

    Alternates two steps until the links are stars around the smallest nodes:
    each node passes the smallest of its neighbours to its larger neighbours,
    then to its smaller ones. The number of steps grows with the logarithm of
    the longest chain. Nodes and links never leave the executors. An empty
    list of links gives an empty result.
    """
    links = stored(_oriented(links), "links")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    hubs = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("far"))
    moved = larger.join(smallest, "a").select(F.col("far").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return _oriented(moved.unionByName(smallest.select("a", F.col("least").alias("b"))))
