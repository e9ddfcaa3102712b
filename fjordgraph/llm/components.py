"""Connected components of a graph of numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _to_smallest(arcs: DataFrame) -> DataFrame:
    """Arcs ``(u, v)`` to ``(u, v, low)``: the smallest of u and its neighbours. Sums up before it shuffles."""
    low = arcs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return arcs.join(low, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``u``, ``v``: long), named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest
    neighbour, then its smaller neighbours do. The number of edges never grows, components stay as they
    are, and the longest path shrinks quickly, so the number of passes grows with its logarithm. An edge
    of a node to itself is ignored, except that the node is listed.
    """
    current, before = stored(edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "edges"), None
    nodes = current.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    current = current.where("u <> v")
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _to_smallest(large)
        moved = small.select(F.col("v").alias("u"), F.col("low").alias("v")).union(small.select("u", F.col("low").alias("v")))
        after = stored(moved.where("u <> v").distinct().select(F.col("v").alias("u"), F.col("u").alias("v")), "edges")
        state = after.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            roots = after.select(F.col("v").alias("node"), F.col("u").alias("root"))
            return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
        current, before = after, state
