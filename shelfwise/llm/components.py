"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links`` (long columns ``a`` and ``b``).

    ``component`` is the smallest node reachable. Every round ties each node's
    larger neighbours and then its smaller ones to the smallest neighbour; the
    links shrink to stars in a number of rounds that grows with the logarithm
    of the graph's size. Each round's links are stored, so nothing depends on
    an executor that may be lost. A node without links has no row.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(pairs.distinct(), "links"), None
    for _ in range(rounds):
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest).distinct(), "links")
    raise RuntimeError(f"components did not settle within {rounds} rounds")
