"""Connected components of links between rows, as repeated joins of slim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); a component is named by its smallest node.

    Each round first links the larger neighbours of every node to the smallest
    one, then the smaller neighbours, until every node points to its component's
    smallest.  Rounds grow with the logarithm of the longest chain.  Every round
    is written, so a lost executor repeats one round at most.
    """
    edges = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").bitwiseAND(F.lit((1 << 40) - 1)))).first())
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").union(lowest)
        edges = keep(small.distinct(), "links")
