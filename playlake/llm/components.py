"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.storage import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Large-star and small-star steps take turns: nodes hook themselves to the lowest
    neighbour they know, so that every component ends as a star around its lowest node.  Each
    step is a grouping and a join; chains halve in length, so few rounds are needed.
    Without links there are no nodes.
    """
    forest = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    forest, before = stored(forest, "links"), None
    while True:
        both = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*").where("a != b").distinct()
        forest = stored(small, "links")
        now = forest.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return forest.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(forest.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
