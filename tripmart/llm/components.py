"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, root.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the smallest node it knows. A star of
    any size is an aggregation and a join, never one task's list, and the
    number of rounds grows with the logarithm of a component's length.
    """

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """Hang each node's larger (or its smaller) neighbours on its smallest neighbour."""
        if larger:
            edges = edges.union(edges.select("b", "a"))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = edges.join(least, "a")
        moved = linked.where("b > a" if larger else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.where("a != least").select("a", F.col("least").alias("b"))
        return (moved if larger else moved.union(own)).where("a != b").distinct()

    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    state = None
    while True:
        edges = stored(hang(hang(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
