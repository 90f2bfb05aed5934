"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Alternates the large-star and small-star steps of Kiveris et al.,
    *Connected Components in MapReduce and Beyond* (SoCC 2014).  Each step
    points neighbours at a smaller id and never adds links, so a node with very
    many neighbours costs no more than its own links.  The table is written
    after each round, so a lost executor repeats one round at most.
    """
    def toward(edges: DataFrame, both_ways: bool) -> DataFrame:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if both_ways:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = pairs.join(least, "a")
        if both_ways:  # larger neighbours move to the smallest one
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:  # smaller neighbours and the node itself do
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = stage_table(links.select("a", "b").where("a <> b").distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = stage_table(toward(toward(edges, True), False), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    found = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
