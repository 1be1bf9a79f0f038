"""Exact search for the largest inner products, by branch and bound over ball trees.

Each shard of vectors is a tree of balls. No vector in a ball of centre c and
radius r has an inner product with q above q.c + |q| r, so a query opens balls by falling bound and
stops once the bound is below its current k-th score. A first round gives every query a
k-th score from one shard, which all shards then start from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.runtime import ensure_on_executors
from shopsignals.llm.tables import keep
from shopsignals.llm.vectors import best, matrix, pairs_of_blocks, usable

SCALE = 1024
LEAF_ROWS = 128
TOP = 10
#: Every whole number up to this size is exact as a double.
EXACT = 2.0**53


def balls(points: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, list[tuple[np.ndarray, float]]]]:
    """The leaves of a ball tree: their rows, and the balls around them from the root down."""
    centre = points[rows].mean(axis=0)
    away = ((points[rows] - centre) ** 2).sum(axis=1)
    ball = (centre, float(np.sqrt(away.max())))
    if len(rows) <= LEAF_ROWS or ball[1] == 0:
        return [(rows, [ball])]
    one = points[rows[away.argmax()]]
    other = points[rows[((points[rows] - one) ** 2).sum(axis=1).argmax()]]
    order = rows[np.argsort(points[rows] @ (other - one), kind="stable")]
    half = len(rows) // 2
    return [(leaf, [ball, *path]) for part in (order[:half], order[half:]) for leaf, path in balls(points, part)]


def largest(vectors: DataFrame, queries: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The k largest inner products of each query: query_id, rank, vec_id, score.

    Components x count as floor(scale * x), so scores are whole numbers and exact as long as they fit a long. Both tables
    have vec_id and embedding; other columns are ignored. Vectors that are null, empty or hold a null or a
    non-finite number take no part, and vectors of different length are never compared. A query never finds
    a row of its own vec_id. Ties go to the smaller vec_id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    vectors = keep(usable(vectors).withColumn("embedding", whole))
    queries = keep(usable(queries).withColumn("embedding", whole))

    def find(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        points, asked, ids = matrix(shard.embedding), matrix(block.embedding), shard.vec_id.to_numpy()
        leaves = balls(points, np.arange(len(ids)))
        lengths = np.sqrt((asked**2).sum(axis=1))
        # A ball lies within the balls above it, so the least bound on the way down holds.
        bounds = np.stack([np.min([asked @ c + lengths * r for c, r in path], axis=0) for _, path in leaves], axis=1)
        bounds += 1e-9 * (np.abs(bounds) + lengths[:, None] * np.abs(points).max()) + 1
        kind = float if np.abs(points).max() * np.abs(asked).max() * points.shape[1] < EXACT else np.int64
        points, asked = points.astype(kind), asked.astype(kind)
        start = block.kth.to_numpy(float) if "kth" in block else np.full(len(block), -np.inf)
        out = []
        for i, query in enumerate(block.vec_id.to_numpy()):
            kth, found, scores = start[i], np.zeros(0, np.int64), np.zeros(0, kind)
            for leaf in np.argsort(-bounds[i], kind="stable"):
                if bounds[i, leaf] < kth:
                    break
                rows = leaves[leaf][0]
                new = points[rows] @ asked[i]
                better = (new >= kth) & (ids[rows] != query)
                found, scores = np.append(found, rows[better]), np.append(scores, new[better])
                if len(found) > k:
                    top = np.lexsort((found, -scores))[:k]
                    found, scores = found[top], scores[top]
                    kth = max(kth, scores[-1])
            top = np.lexsort((found, -scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found[top]], "score": scores[top].astype(np.int64)}))
        return pd.concat(out)

    size = vectors.count()
    first = best(pairs_of_blocks(vectors, queries, find, "long", size, home=True), k)
    kth = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    known = keep(queries.join(kth, "vec_id", "left").fillna(-(2**63), ["kth"]))
    return best(pairs_of_blocks(vectors, known, find, "long", size), k)


def corpus_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest inner products for every 100th id of the embeddings table."""
    ensure_on_executors(spark)
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return largest(vectors, vectors.filter("vec_id % 100 = 0"))
