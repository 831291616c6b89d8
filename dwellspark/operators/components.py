"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.sources.storage import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every greater neighbour of a node on the node's least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its lesser neighbours on the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of links (a, b) with the least node that each can reach: node, root.

    Alternates two re-linking steps until nothing changes, which takes a number
    of rounds that grows with the logarithm of the longest chain. Every step is
    an aggregate and a join, so a node with very many links is never gathered.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links, before = materialize(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links, before = materialize(_small_star(_large_star(links).distinct()).distinct()), state
