"""Connected components of a graph that is only held as a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u``, and ``u``, to the smallest of them all."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the links ``a, b`` with the smallest node they can reach: ``node, component``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step
    keeps components and at least halves long chains, and the result is a
    star around each component's smallest node.  Only numbers of links
    and sums reach the driver.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        joined = _linked_to_smallest(large)
        small = (joined.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(joined.select("u", F.col("least").alias("v"))).where("u > v").distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
