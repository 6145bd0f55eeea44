"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
    return (
        both.where(F.col("low") > F.col("node"))
        .join(least, "node")
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, low) for every node with a link: the smallest node it can reach.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter. The smallest node of a component is
    listed too. Minima are combined before they are shuffled, so a node with
    very many links costs one row per task. Every round ends in a reliable
    checkpoint, from which a lost executor's share is read again.
    """
    edges = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.unionByName(edges.select(F.col("low").alias("node"), "low").distinct())
