"""Recommenders: popularity and random baselines, exact dot-product top-k, implicit ALS.

Every recommender returns (ShopMemberId, RecommendRank, ProductId, Score)
with ranks from 1 and SKUs the member bought in training removed, so a
member with few unbought SKUs gets fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small
from shopsignals.functions.runtime import ensure_on_executors
from shopsignals.operators.sampling import bought_places, dense_index, hash_uniform, sample_unbought
from shopsignals.sources.storage import RunTables

REC_COLUMNS = ["ShopMemberId", "RecommendRank", "ProductId", "Score"]


def recommend_popular(members: DataFrame, products: DataFrame, bought: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` unbought SKUs by training line count, ties to the smaller SKU.

    Each member only looks at the first ``k + b`` popularity ranks (b = SKUs
    they bought), which always hold ``min(k, unbought)`` unbought SKUs.
    """
    pop = products.select("ProductId", "purchase_count").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("purchase_count"), F.asc("ProductId")))
    )
    n = products.count()
    own = bought_places(members.select("ShopMemberId").distinct(), pop, bought, "rank")
    first = F.sequence(F.lit(1), F.least(F.lit(k) + F.size("taken"), F.lit(n)))
    ranks = F.slice(F.array_except(first, F.col("taken")), 1, k)
    picked = own.where(F.lit(n) > 0).select("ShopMemberId", F.posexplode(ranks).alias("place", "rank"))
    return picked.join(broadcast_if_small(pop), "rank").select(
        "ShopMemberId", (F.col("place") + 1).alias("RecommendRank"), "ProductId", F.col("purchase_count").cast("double").alias("Score")
    )


def recommend_random(
    members: DataFrame, products: DataFrame, bought: DataFrame, k: int = 10, seed: int = 42
) -> DataFrame:
    """``min(k, unbought)`` random unbought SKUs per member with falling seeded scores.

    The SKUs are a uniform draw without replacement.  Scores are the top
    order statistics of as many iid uniforms as the member has unbought SKUs,
    generated directly (S_r = S_{r-1} * V_r^(1/(n - r + 1))), so ranking by
    score is ranking by a seeded uniform score per member and SKU without
    scoring the whole catalog.
    """
    catalog = dense_index(products.select("ProductId"), "ProductId", "idx")
    picked = sample_unbought(members.select("ShopMemberId").distinct(), F.least(F.lit(k), F.col("pool")), catalog, bought, seed)

    def step(rank):
        v = hash_uniform(F.lit(seed + 1), F.col("ShopMemberId"), rank) + F.lit(0.5 / 2**53)
        return F.log(v) / (F.col("pool") - rank + 1)

    steps = F.aggregate(F.sequence(F.lit(1), F.col("draw_rank")), F.lit(0.0), lambda total, rank: total + step(rank))
    return picked.withColumn("Score", F.exp(steps)).select(
        "ShopMemberId", F.col("draw_rank").alias("RecommendRank"), "ProductId", "Score"
    )


#: Vectors are multiples of this; dot products of 64 such numbers below 64 are exact as doubles.
GRID = 2.0**-16
#: Members and items that one task scores against each other, and members scored at a time.
MEMBER_ROWS = 8192
ITEM_ROWS = 20_000
CHUNK_ROWS = 256
#: Items with the longest vectors, which every member meets first.
HEAD_ROWS = 2048
#: Items are compared in this many groups at least for each item kept.
GROUPS = 32


def _best_unbought(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest finite scores, best first; of equal ones the first columns."""
    open_ = np.flatnonzero(np.isfinite(scores))
    take = min(k, len(open_))
    if not take:
        return open_
    least = np.partition(scores[open_], len(open_) - take)[len(open_) - take]
    above, tied = open_[scores[open_] > least], open_[scores[open_] == least]
    top = np.concatenate([above, tied[: take - len(above)]])
    return top[np.lexsort((top, -scores[top]))]


def _best_of_chunk(vectors: np.ndarray, matrix: np.ndarray, rough: np.ndarray, closed: tuple[np.ndarray, np.ndarray], k: int):
    """Rows, columns and exact scores of the k best columns of each row that are not ``closed``.

    Scores in single precision (``rough`` is ``matrix`` so) find the columns that can be among the best; only those are scored exactly.
    The k-th largest of the groups' maxima is a lower bound of the k-th largest score.
    """
    scores = vectors.astype(np.float32) @ rough.T
    scores[closed] = -np.inf
    groups = min(len(matrix), GROUPS * k)
    deep = len(matrix) // groups
    highest = scores[:, : deep * groups].reshape(len(scores), deep, groups).max(axis=1)
    least = np.partition(highest, groups - k, axis=1)[:, groups - k] if groups >= k else np.full(len(scores), -np.inf)
    # Twice the largest rounding error of a single-precision dot product.
    slack = 2 * (matrix.shape[1] + 2) * 2.0**-23 * np.linalg.norm(vectors, axis=1) * np.linalg.norm(matrix, axis=1).max()
    near = scores >= (least - slack)[:, None]
    near[closed] = False
    many = near.sum(axis=1) > 8 * GROUPS * k
    near[many] = False
    rows, columns = np.divmod(np.flatnonzero(near), near.shape[1])
    found = [(rows, columns, np.einsum("ij,ij->i", vectors[rows], matrix[columns]))]
    for row in np.flatnonzero(many):
        exact = matrix @ vectors[row]
        exact[closed[1][closed[0] == row]] = -np.inf
        best = _best_unbought(exact, k)
        found.append((np.full(len(best), row), best, exact[best]))
    rows, columns, exact = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((columns, -exact, rows))
    rows, columns, exact = rows[order], columns[order], exact[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], columns[keep], exact[keep]


def _best_of_members(own: pd.DataFrame, block: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``own``, ProductIds and scores of each member's k best unbought items of ``block``, by member and best first."""
    if own.empty or block.empty:
        return np.array([], np.int64), np.array([], object), np.array([])
    block = block.sort_values("ProductId")
    ids, matrix = block["ProductId"].to_numpy(), np.stack(block["vector"].to_numpy()).astype(float)
    rough, column = matrix.astype(np.float32), {sku: i for i, sku in enumerate(ids)}
    found = []
    for start in range(0, len(own), CHUNK_ROWS):
        part = own.iloc[start : start + CHUNK_ROWS]
        seen = [(i, column[sku]) for i, skus in enumerate(part["bought"]) if skus is not None for sku in skus if sku in column]
        closed = tuple(np.array(seen, np.int64).reshape(-1, 2).T)
        rows, columns, scores = _best_of_chunk(np.stack(part["vector"].to_numpy()).astype(float), matrix, rough, closed, k)
        found.append((start + rows, ids[columns], scores))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _with_bought(vectors: DataFrame, bought: DataFrame, among: DataFrame) -> DataFrame:
    """Member vectors with the list of those items of ``among`` that the member bought."""
    lists = bought.join(among.select("ProductId"), "ProductId", "left_semi").groupBy("ShopMemberId").agg(F.collect_set("ProductId").alias("bought"))
    return vectors.select("ShopMemberId", "vector").join(lists, "ShopMemberId", "left")


def recommend_top_k(
    user_vecs: DataFrame,
    item_vecs: DataFrame,
    bought: DataFrame,
    k: int = 10,
    item_rows: int = ITEM_ROWS,
    member_rows: int = MEMBER_ROWS,
    head_rows: int = HEAD_ROWS,
) -> DataFrame:
    """Exact top-``k`` unbought items per member by dot product, ties to the smaller SKU.

    Members first meet the ``head_rows`` items with the longest vectors, which are sent to every task.  A dot product is at most the
    product of both lengths, so a member whose k-th best score is above that for the next longest item is done.  Only the
    others meet every item.  The result does not depend on the three sizes as long as the vectors' products are exact.
    """
    spark = user_vecs.sparkSession
    ensure_on_executors(spark)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    longest = item_vecs.select("ProductId", "vector", length.alias("length")).orderBy(F.desc("length"), "ProductId").limit(head_rows + 1).collect()
    head = pd.DataFrame([(r["ProductId"], np.array(r["vector"])) for r in longest[:head_rows]], columns=["ProductId", "vector"])
    # A little more than the length, for rounding.
    other = longest[head_rows]["length"] * (1 + 1e-9) if len(longest) > head_rows else None
    shared = spark.sparkContext.broadcast(head)

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in frames:
            if own.empty:
                continue
            rows, ids, scores = _best_of_members(own, shared.value, k)
            done = np.full(len(own), other is None)
            if other is not None:
                least = np.full(len(own), -np.inf)
                # Of a member's scores the last one, the smallest, stays.
                least[rows] = scores
                lengths = np.linalg.norm(np.stack(own["vector"].to_numpy()).astype(float), axis=1)
                done = (np.bincount(rows, minlength=len(own)) == k) & (least > lengths * other)
            members, ranks, keep = own["ShopMemberId"].to_numpy(), np.arange(len(rows)) - np.searchsorted(rows, rows) + 1, done[rows]
            yield pd.DataFrame({"ShopMemberId": members[rows[keep]], "RecommendRank": ranks[keep], "ProductId": ids[keep], "Score": scores[keep]})
            yield pd.DataFrame({"ShopMemberId": members[~done], "RecommendRank": 0, "ProductId": None, "Score": 0.0})

    blocks = -(-user_vecs.count() // member_rows) or 1
    among = spark.createDataFrame([(r["ProductId"],) for r in longest[:head_rows]], "ProductId string")
    met = _with_bought(user_vecs, bought, F.broadcast(among)).repartition(blocks, "ShopMemberId")
    met = RunTables(spark, "top").keep("met", met.mapInPandas(meet, "ShopMemberId string, RecommendRank int, ProductId string, Score double"))
    best, rest = met.where("RecommendRank > 0"), met.where("RecommendRank = 0").select("ShopMemberId")
    if rest.isEmpty():
        return best
    return best.unionByName(_top_k_in_blocks(user_vecs.join(rest, "ShopMemberId", "left_semi"), item_vecs, bought, k, item_rows, member_rows))


def _top_k_in_blocks(user_vecs: DataFrame, item_vecs: DataFrame, bought: DataFrame, k: int, item_rows: int, member_rows: int) -> DataFrame:
    """Top-``k`` where every member meets every item.

    Members and items are dealt into blocks of about ``member_rows`` and ``item_rows`` by a hash.  Each pair
    of blocks is one group of a co-grouped shuffle and keeps k items per member; the winners of a member's groups are then merged.
    """
    item_blocks = -(-item_vecs.count() // item_rows) or 1
    member_blocks = -(-user_vecs.count() // member_rows) or 1

    def place(key: str, n: int):
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    members = _with_bought(user_vecs, bought, item_vecs)
    members = members.withColumn("member_block", place("ShopMemberId", member_blocks)).withColumn("item_block", every(item_blocks))
    items = item_vecs.select("ProductId", "vector")
    items = items.withColumn("item_block", place("ProductId", item_blocks)).withColumn("member_block", every(member_blocks))

    def score(own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows, ids, scores = _best_of_members(own, block, k)
        return pd.DataFrame({"ShopMemberId": own["ShopMemberId"].to_numpy()[rows], "ProductId": ids, "Score": scores})

    keys = ["member_block", "item_block"]
    scored = members.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(score, "ShopMemberId string, ProductId string, Score double")
    w = Window.partitionBy("ShopMemberId").orderBy(F.desc("Score"), F.asc("ProductId"))
    return (
        scored.withColumn("RecommendRank", F.row_number().over(w).cast("int"))
        .where(F.col("RecommendRank") <= k)
        .select(*REC_COLUMNS)
    )


def train_als(
    positives: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int = 64,
    iterations: int = 20,
    reg: float = 0.01,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Implicit-feedback ALS on positives (value 1); zero vectors for members without orders.

    ``users`` and ``items`` carry the dense ids (ShopMemberId, user_index) and
    (ProductId, item_index).  Returns (ShopMemberId, vector) and (ProductId, vector), rounded to
    multiples of ``GRID`` so that their dot products are exact.
    """
    from pyspark.ml.recommendation import ALS

    data = positives.join(users, "ShopMemberId").join(items, "ProductId").select(
        F.col("user_index").cast("int").alias("u"), F.col("item_index").cast("int").alias("i"), F.lit(1.0).alias("r")
    )
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, implicitPrefs=True, seed=seed,
        userCol="u", itemCol="i", ratingCol="r", coldStartStrategy="drop", nonnegative=False,
    )
    model = als.fit(data)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), rank)
    exact = F.transform("features", lambda x: (F.round(x / GRID) * GRID).cast("float"))
    uf = model.userFactors.select(F.col("id").alias("user_index"), exact.alias("vector"))
    itf = model.itemFactors.select(F.col("id").alias("item_index"), exact.alias("vector"))
    user_vecs = users.join(uf, "user_index", "left").select("ShopMemberId", F.coalesce("vector", zeros).alias("vector"))
    item_vecs = items.join(itf, "item_index", "left").select("ProductId", F.coalesce("vector", zeros).alias("vector"))
    return user_vecs, item_vecs
