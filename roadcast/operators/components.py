"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "neighbour")
    lowest = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    lowest = lowest.select("node", F.least("node", "least").alias("least"))
    return (both.where("neighbour > node").join(lowest, "node")
            .select(F.col("neighbour").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(lowest, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(lowest.withColumnRenamed("least", "low")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge to another node: ``node`` and its smallest member.

    Alternates two steps that pull nodes towards the smallest node they can see, until no edge changes;
    the number of rounds grows with the logarithm of the longest chain. Each round is written to the
    shared folder, so a lost executor costs one round at most. Edges with a null end and loops are ignored.
    """
    now = stored(edges.where(F.col(left) != F.col(right))
                 .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                 .distinct(), "edges", "none")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seen = state
        now = stored(_small_star(_large_star(now)), "edges", "none")
