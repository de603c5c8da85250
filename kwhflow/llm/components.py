"""Connected components of a graph too large for one machine, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with `low`, the smallest of u and all v that it has edges to."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(low, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    low = _smallest(edges)
    moved = low.select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", F.col("low").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links`, two columns of longs; `component` is its smallest node.

    Rounds end when no edge changes, after a number of rounds that grows with the logarithm of
    the graph. Each round is written to the checkpoint folder, so lost executors cost one round.
    Nodes that are their own component's smallest are not returned. No links give no rows.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u <> v").distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
