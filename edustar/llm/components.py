"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustar.llm.storage import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that isn't itself the smallest.

    ``edges`` has two columns of long ids; direction and repetition don't
    matter, and loops are ignored. Returns ``u`` (node) and ``v`` (smallest
    node of its component). The number of rounds grows with the logarithm of
    the graph's size; each round's result is written to the shared folder.
    """
    first, second = edges.columns
    current = materialize(
        edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v")).where("u > v").distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            return current
        seen = state
        current = materialize(_small_star(_large_star(current)))
