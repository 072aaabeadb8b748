"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightplan.llm.cluster import stored


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def star(links: DataFrame, near: DataFrame) -> DataFrame:
    """Join ``near`` (a node and one of its neighbours) with the least node around each."""
    least = stored(near.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    # The written table keeps the join open to Spark's splitting of nodes with very many links.
    return near.join(least, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every node that has a link to another.

    ``links`` has columns ``a`` and ``b``; repeats, both directions and links of a
    node to itself do no harm. Larger neighbours are tied to the least
    one around a node, then smaller ones, until every component is a star; the
    number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        large = star(links, both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "large-stars")
        small = star(large, large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        links = stored(small.where("a != b").distinct(), "small-stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
