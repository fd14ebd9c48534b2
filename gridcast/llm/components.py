"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` of longs to ``(node, root)``: the smallest node that each node reaches.

    Alternates the large-star and small-star steps, which need a number of rounds logarithmic in
    the number of nodes. Nodes without an edge to another node do not appear in the result.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while before != (before := _signature(links)):
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(links.select("low", "low").distinct())


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest node around it."""
    around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    smallest = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return around.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    rest = links.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rest.union(smallest.select("high", "least")).distinct()
