"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """Hang every neighbour that is larger than a node on the node's smallest
    neighbour, then hang each node and its smaller neighbours on the smallest."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a")
    return (small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked node
    that is not itself the smallest. ``links`` has integer columns ``a`` and ``b``.

    Each round shortens all paths; it ends when a round changes nothing. Links
    stay distributed, and each round is cut off with a checkpoint.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen, links = state, _stars(links).checkpoint()
