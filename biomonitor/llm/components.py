"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomonitor.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of
    ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest neighbour. Components of
    any size shrink to stars in few rounds, and a node with very many
    neighbours is only ever aggregated, never held in one place. Each round is
    written out, so a lost executor does not bring back earlier rounds.
    """
    def toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        smallest = smallest.withColumn("low", F.least("low", "hub"))
        moved = edges.join(smallest, F.col("a") == F.col("hub"))
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select("b", "low").unionByName(
                smallest.select(F.col("hub").alias("b"), "low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.where("a <> b").distinct()

    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    signature = None
    while True:
        edges = materialize(toward_smallest(toward_smallest(edges, True), False), "links")
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == signature:
            break
        signature = tuple(row)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
