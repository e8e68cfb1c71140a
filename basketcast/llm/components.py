"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest node of the closed neighbourhood of `node`."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b), component being its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. This takes a
    number of rounds logarithmic in the size of a component, whatever its shape.
    Only linked nodes appear; loops and repeated edges do not matter. Each round
    is stored, so a lost executor costs one round at most.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _to_smallest(large.distinct())
        # A node's smaller neighbours and the node itself all link to the smallest one.
        linked = small.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            small.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
        edges = stored(linked.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
