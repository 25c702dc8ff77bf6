"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in ``links`` (columns ``a`` and ``b``, longs).

    Large-star and small-star steps in turn point neighbours at the smallest node around, until each
    component is a star. The number of rounds grows with the logarithm of its size. Nodes with many links are
    reduced before each shuffle, and every round ends in a checkpoint, so lost executors cost one round at most.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint())
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if summary == state:
            break
        state = summary
        both = edges.union(edges.select("v", "u"))
        centre = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        large = both.join(centre, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(lowest)
        edges = small.where("u > v").distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
