"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """Per node of the links (columns a and b, any order), the smallest node it is connected with: node, root.

    Each round links the larger neighbours of every node, and then all smaller ones, straight to the smallest. The
    number of rounds grows with the logarithm of the longest path. A table without links gives an empty result.
    """
    pairs = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a <> b")
        new = keep(small.distinct())
        sums = [t.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for t in (pairs, new)]
        pairs = new
        if sums[0] == sums[1]:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
