"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` holds (a, b). Links are re-hung in turns, each node's larger
    neighbours to its smallest one and then its smaller neighbours likewise,
    until every component is a star around its smallest node. The links never
    grow in number, and the turns needed follow the logarithm of the longest path.
    """
    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        """Hang neighbours of each node to the smallest among them and itself."""
        turned = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
        near = pairs.unionByName(turned) if larger else pairs
        smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = near.join(smallest, "a")
        moved = moved.where("b > a") if larger else moved.select("a", "b", "least").unionByName(
            smallest.select("a", F.col("a").alias("b"), "least"))
        return moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()

    # From here on, a is the larger node of a link.
    stars = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = settled(hung(hung(stars, larger=True), larger=False), "links")
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
