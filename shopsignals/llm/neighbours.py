"""Approximate nearest neighbours by cosine, with a permutation index.

Each vector is known by the order in which it sees a fixed set of pivots, nearest
first; near vectors see them in nearly the same order. A pivot's inverted file
posts at which place each vector has it. A query adds up, over its pivots, how far apart
the places are (the footrule distance) and compares only the vectors with the smallest sums exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.runtime import ensure_on_executors
from shopsignals.llm.tables import keep
from shopsignals.llm.vectors import best, matrix, pairs_of_blocks, usable

#: Vectors sampled as pivots, 256 at most: a place fits a byte and a sum of gaps two.
PIVOTS = 256
#: Vectors drawn for each pivot.
SAMPLED = 8
#: Vectors of each shard of 4,096 that are compared exactly for a query.
RERANKED = 96
NEAREST = 5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, by way of their largest component so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def apart(units: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors (all if there are fewer), each the farthest from those before it: pivots from one dense cluster would all tell the same."""
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        closest[chosen[-1]] = np.inf
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def postings(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One inverted file per pivot: at which place each vector has it in its order of pivots."""
    order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.uint8)[None, :], 1)
    return np.ascontiguousarray(places.T)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, pivots: int = PIVOTS, reranked: int = RERANKED) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score (the exact cosine).

    Both tables have vec_id and embedding; other columns are ignored. Vectors that are null, empty,
    zero or hold a null or a non-finite number take no part, and vectors of different length are never near.
    A query never finds a row of its own vec_id. Ties go to the smaller vec_id. Every
    vector is indexed; only the pivots (at most ``pivots``, out of 8 times as many vectors chosen by hash) are a sample.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    vectors, queries = keep(usable(vectors).filter(nonzero)), keep(usable(queries).filter(nonzero))
    sample = vectors.select(F.xxhash64("embedding").alias("h"), "embedding").dropDuplicates(["h"]).orderBy("h").limit(SAMPLED * pivots)
    drawn: dict[int, list] = {}
    for row in sample.collect():
        drawn.setdefault(len(row.embedding), []).append(row.embedding)
    marks = {width: apart(unit(np.array(rows)), pivots) for width, rows in drawn.items()}

    def find(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        units, asked = unit(matrix(shard.embedding)), unit(matrix(block.embedding))
        own = marks.get(units.shape[1], units[:1])
        files, places = postings(units, own), postings(asked, own)
        ids, out = shard.vec_id.to_numpy(), []
        for i, query in enumerate(block.vec_id.to_numpy()):
            gaps = np.zeros(len(ids), np.uint16)
            for posted, place in zip(files, places[:, i], strict=True):
                gaps += np.maximum(posted, place) - np.minimum(posted, place)
            # The row number breaks ties, so that of equal vectors the smaller ids are kept.
            gaps = gaps.astype(np.int64) * len(ids) + np.arange(len(ids))
            gaps[ids == query] = np.iinfo(np.int64).max
            near = np.argpartition(gaps, reranked)[:reranked] if len(ids) > reranked else np.arange(len(ids))
            near = np.sort(near[ids[near] != query])
            score = (units[near] * asked[i]).sum(axis=1)
            top = np.argsort(-score, kind="stable")[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[top]], "score": score[top]}))
        return pd.concat(out)

    return best(pairs_of_blocks(vectors, queries, find, "double", vectors.count()), k)


def corpus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors found for every 50th id of the embeddings table."""
    ensure_on_executors(spark)
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
