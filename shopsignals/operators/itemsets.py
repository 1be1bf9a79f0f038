"""Closed frequent itemsets: every frequent product set, in the fewest rows that tell its count.

A set is closed if no product can be added without losing a basket. Closed sets form a tree: a child adds one
product later than the last one added, then everything all remaining baskets share, and counts only if that brings in no earlier
product. So each set is reached once and no subset is ever listed (prefix-preserving extension, Uno et al., 2004).

A branch needs only the baskets that hold its set. Baskets are therefore dealt into one shard per
branch, equal ones merged into one row with a weight, and shards are mined in parallel. A
shard with too many rows for one task is split into its child branches, whose pair counts are summed
across all tasks, until every shard fits. Products are numbered by rising frequency: a branch only keeps baskets with a
later product, so the most popular ones have the smallest shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.runtime import ensure_on_executors
from shopsignals.sources.storage import RunTables

#: Distinct baskets that one task mines; with a few hundred frequent products they take some tens of megabytes.
SHARD_ROWS = 20_000
BRANCH = ["head", "core"]


def least_count(baskets: int, min_support: float) -> int:
    """The smallest number of baskets that reaches the share, computed exactly."""
    return max(1, -(-Fraction(str(min_support)) * baskets // 1))


def dense(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Baskets as a 0/1 matrix over the products they hold, and those products' numbers."""
    lengths = rows.map(len).to_numpy()
    products, column = np.unique(np.concatenate(rows.to_numpy()), return_inverse=True)
    matrix = np.zeros((len(rows), len(products)), bool)
    matrix[np.repeat(np.arange(len(rows)), lengths), column] = True
    return matrix, products


def pair_matrix(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Baskets that hold both products, for every pair."""
    own = matrix.astype(float)
    return ((own * weights[:, None]).T @ own).astype(np.int64)


def mine_branch(rows: pd.Series, weights: np.ndarray, core: int, least: int) -> Iterator[tuple[list[int], int]]:
    """All closed sets below a branch, without the branch's own products, and their counts."""
    matrix, products = dense(rows)
    waiting = [([], core, matrix, products, weights)]
    while waiting:
        above, core, matrix, products, weights = waiting.pop()
        pairs = pair_matrix(matrix, weights)
        for j in np.flatnonzero((products > core) & (pairs.diagonal() >= least)):
            shared = pairs[j] == pairs[j, j]
            if shared[:j].any():
                continue
            found = above + products[shared].tolist()
            yield found, int(pairs[j, j])
            left = (pairs[j] >= least) & ~shared
            later = left & (products > products[j])
            if later.any():
                held = matrix[:, j] & matrix[:, later].any(axis=1)
                if held.any():
                    waiting.append((found, int(products[j]), matrix[held][:, left], products[left], weights[held]))


def child_branches(shards: DataFrame, least: int) -> DataFrame:
    """The valid children of every branch: its head and core, ``item`` added, ``closed`` set, ``freq`` and the products ``left``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (head, core), own in batch.assign(head=batch["head"].map(tuple)).groupby(["head", "core"]):
                matrix, products = dense(own["items"])
                pairs = pair_matrix(matrix, own["weight"].to_numpy())
                one, two = np.nonzero(pairs * (products > core)[:, None])
                yield pd.DataFrame({"head": [list(head)] * len(one), "core": core, "item": products[one], "other": products[two], "n": pairs[one, two]})

    pairs = shards.mapInPandas(count, "head array<int>, core int, item int, other int, n long")
    pairs = pairs.groupBy(*BRANCH, "item", "other").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    children = pairs.groupBy(*BRANCH, "item").agg(F.max("n").alias("freq"), F.collect_list(F.struct("other", "n")).alias("pairs"))
    shared = F.transform(F.filter("pairs", lambda p: p.n == F.col("freq")), lambda p: p.other)
    left = F.transform(F.filter("pairs", lambda p: p.n < F.col("freq")), lambda p: p.other)
    children = children.withColumn("shared", shared).filter(F.array_min("shared") == F.col("item"))
    return children.select(*BRANCH, "item", F.concat("head", "shared").alias("closed"), "freq", left.alias("left"))


def child_shards(shards: DataFrame, children: DataFrame) -> DataFrame:
    """Each child's baskets, cut down to the products it can still gain or must be checked against."""
    rows = shards.select(*BRANCH, "items", "weight", F.explode("items").alias("item")).join(children, [*BRANCH, "item"])
    kept = F.array_sort(F.array_intersect("items", "left"))
    rows = rows.select(F.col("closed").alias("head"), F.col("item").alias("core"), kept.alias("items"), "weight")
    rows = rows.filter(F.array_max("items") > F.col("core"))
    return rows.groupBy(*BRANCH, "items").agg(F.sum("weight").alias("weight"))


def closed_itemsets(baskets: DataFrame, min_support: float = 0.001, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Closed product sets that at least the share ``min_support`` of the baskets hold: items (sorted), freq and support.

    ``baskets`` has an array ``skus``; repeats in a basket count once, nulls not at all, and empty baskets only in the share's
    denominator. Every frequent set is part of some row's items, and its count is the highest freq of such rows.
    """
    spark = baskets.sparkSession
    ensure_on_executors(spark)
    tables = RunTables(spark, "itemsets")
    sets = baskets.select(F.array_compact(F.array_distinct("skus")).alias("skus"))
    n = sets.count()
    least = least_count(n, min_support)
    counts = sets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    # At most (mean basket size) / min_support products are that frequent, however many baskets there are.
    frequent = sorted(counts.collect(), key=lambda r: (r["n"], r["sku"]))
    everywhere = [r["sku"] for r in frequent if r["n"] == n]
    names = [r["sku"] for r in frequent if r["n"] < n]
    found = spark.createDataFrame([(everywhere, n)] if everywhere else [], "items array<string>, freq long")
    if names:
        numbers = F.filter(F.transform("skus", lambda s: (F.array_position(F.lit(names), s) - 1).cast("int")), lambda i: i >= 0)
        root = sets.select(F.array_sort(numbers).alias("items")).filter(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
        shards = tables.keep("shards", root.select(F.array().cast("array<int>").alias("head"), F.lit(-1).alias("core"), "items", "weight"))

        def mine(own: pd.DataFrame) -> pd.DataFrame:
            head, core = own["head"].iloc[0].tolist(), int(own["core"].iloc[0])
            sets = [(head + items, freq) for items, freq in mine_branch(own["items"], own["weight"].to_numpy(), core, least)]
            return pd.DataFrame(sets, columns=["closed", "freq"])

        parts = []
        while not shards.isEmpty():
            children = tables.keep("branches", child_branches(shards, least))
            parts.append(children.select("closed", "freq"))
            shards = tables.keep("shards", child_shards(shards, children))
            sizes = shards.groupBy(*BRANCH).agg((F.count(F.lit(1)) > shard_rows).alias("large"))
            sized = tables.keep("sized", shards.join(sizes, BRANCH))
            parts.append(tables.keep("mined", sized.filter("not large").drop("large").groupBy(*BRANCH).applyInPandas(mine, "closed array<int>, freq long")))
            shards = sized.filter("large").drop("large")
        for part in parts:
            own = F.transform("closed", lambda i: F.lit(names)[i])
            found = found.unionByName(part.select(F.concat(own, F.lit(everywhere).cast("array<string>")).alias("items"), "freq"))
    return found.select(F.array_sort("items").alias("items"), "freq", (F.col("freq") / F.lit(n)).alias("support"))
