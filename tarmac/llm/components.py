"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import saved


def _digest(edges: DataFrame):
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id that links lead to.

    Each step is two aggregations and a join, written to the shared checkpoint folder,
    and the number of steps grows with the logarithm of the longest path.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                  "links")
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a").select("a", F.col("m"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(least.select("a", "m")).where("a <> b").distinct(), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct()).groupBy("id").agg(F.min("component").alias("component"))
