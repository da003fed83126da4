"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake.llm.storage import discard, stored


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """For each node, its smallest neighbour or itself: ``a`` and ``low``."""
    return edges.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter.  Each round hangs a node's larger neighbours on its smallest one,
    then its smaller ones, until every component is a star; a long chain shrinks
    by a factor per round.  Rounds are written to the shared folder.
    """
    edges = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(_towards_smallest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = _towards_smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
        shorter = stored(small.where("a <> b").distinct(), "edges")
        discard(edges)
        edges = shorter
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = total
