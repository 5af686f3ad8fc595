"""Connected components of a graph given as a table of links, found by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.session import cut_lineage


def _to_least(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Links each neighbour in ``neighbours`` (a, b) to the least node known around ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return neighbours.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node in the links (a, b).

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the least of its neighbourhood. Components become stars around their least
    node after a number of steps that grows with the logarithm of the largest. Each step is stored in
    the shared checkpoint folder. An empty table gives an empty result; repeated links and loops are
    ignored.
    """
    downward = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        n, checksum = downward.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if (n, checksum) == state or not n:
            return downward.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                downward.select("b", "b").distinct())
        state = n, checksum
        both = downward.union(downward.select("b", "a"))
        large = _to_least(both, both.where("b > a")).distinct()
        stars = _to_least(large, large).union(
            large.groupBy("a").agg(F.min("b").alias("b")).select("a", "b"))
        downward = cut_lineage(stars.distinct())
