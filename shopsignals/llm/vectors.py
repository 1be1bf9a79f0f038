"""Search many queries against many vectors, shard by shard and block by block.

Vectors lie in shards of bounded size and queries in blocks of bounded size; one task
sees one shard and one block. Each shard returns its best few per query, which a last step merges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
BLOCK_ROWS = 1024
HITS = "query_id long, vec_id long, score {}"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of the rows that can be compared: not null, and only finite numbers in them.

    Rows that repeat a vec_id count as one row, with the smallest of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def pairs_of_blocks(vectors: DataFrame, queries: DataFrame, find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], kind: str, size: int, home: bool = False) -> DataFrame:
    """Call ``find(shard, block)`` for every shard of vectors and block of queries with equally long vectors.

    ``size`` is the number of vectors. With ``home``, each query meets a single shard only.
    """
    shards = -(-size // SHARD_ROWS) or 1
    blocks = 1 if home else -(-queries.count() // BLOCK_ROWS) or 1
    place = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["width", "shard", "block"]
    left = vectors.withColumn("width", F.size("embedding")).withColumn("shard", place(shards, 1)).withColumn("block", every(blocks))
    right = queries.withColumn("width", F.size("embedding")).withColumn("block", place(blocks, 2))
    right = right.withColumn("shard", place(shards, 3) if home else every(shards))

    def both(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return find(shard.sort_values("vec_id"), block)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(both, HITS.format(kind))


def best(hits: DataFrame, k: int) -> DataFrame:
    """The k best hits of each query, ranked from 1; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)
