"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sensor_risk.llm.storage import drop, stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; the component is its smallest node.

    Each turn hangs the larger neighbours of every node, then its smaller
    ones, under the smallest of them, until nothing moves. Groups are only
    ever reduced to a minimum, so a node with very many links is summed up
    before the shuffle and joined back as a single row.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node keeps its own link to the least neighbour, so no connection is lost.
        large = large.union(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        before, edges = edges, stored(small.union(least).distinct(), "links")
        drop(before)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
