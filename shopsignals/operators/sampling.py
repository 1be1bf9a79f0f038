"""Interactions, seeded sampling without replacement, and dense integer ids.

Random draws use ``xxhash64(seed, member, j)`` mapped to [0, 1), so a draw
depends only on its inputs and never on partitioning or task order.

Sampling ``q`` unbought SKUs for a member never pairs the member with the
whole catalog: the member takes hash draws with replacement and keeps the first
``q`` distinct unbought ones (sequential rejection, which is uniform without
replacement).  Nearly all members draw within their own row, where no draw is shuffled.
Members still short, and those who need very many draws, take rounds of draws as rows until
nobody is short; a member who needs every unbought SKU of n takes about
n log n draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small
from shopsignals.sources.storage import RunTables, checkpoint_dir

UNIT = float(2**53)
#: Members who need more draws than this draw in rows of their own.
ROW_DRAWS = 10_000


def hash_uniform(*cols: Column) -> Column:
    """A uniform double in [0, 1) from the hash of the columns."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(UNIT)


def positive_interactions(train_lines: DataFrame) -> DataFrame:
    """Distinct (member, product) pairs bought in training, label 1."""
    return (
        train_lines.where(F.col("ShopMemberId").isNotNull() & F.col("ProductId").isNotNull())
        .select("ShopMemberId", "ProductId")
        .distinct()
        .withColumn("label", F.lit(1))
    )


def dense_index(df: DataFrame, id_col: str, index_col: str, buckets: int = 1024) -> DataFrame:
    """Give each distinct id a gapless index 0..n-1 without a single-partition sort.

    Ids are hashed into buckets; bucket sizes (one small row each) give each
    bucket an offset, and ids are numbered within their bucket.  The numbering
    is fixed by the ids and ``buckets`` alone, whatever the session's settings.
    """
    spark = df.sparkSession
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(id_col), F.lit(buckets))
    )
    sizes = ids.groupBy("_b").count().collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_b"]):
        offsets.append((int(row["_b"]), running))
        running += int(row["count"])
    off = spark.createDataFrame(offsets or [(0, 0)], "_b long, _off long")
    within = Window.partitionBy("_b").orderBy(id_col)
    return (
        ids.join(F.broadcast(off), "_b")
        .withColumn(index_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
        .select(id_col, index_col)
    )


def bought_places(members: DataFrame, catalog: DataFrame, bought: DataFrame, place: str) -> DataFrame:
    """``members`` with ``taken``: the catalog's number ``place`` of each distinct SKU they bought."""
    own = bought.join(broadcast_if_small(catalog.select("ProductId", place)), "ProductId")
    lists = own.groupBy("ShopMemberId").agg(F.collect_set(place).alias("taken"))
    nothing = F.array().cast(lists.schema["taken"].dataType)
    return members.join(lists, "ShopMemberId", "left").withColumn("taken", F.coalesce("taken", nothing))


def _draw(seed: int, j: Column, n_items: int) -> Column:
    return F.floor(hash_uniform(F.lit(seed), F.col("ShopMemberId"), j) * n_items).cast("long")


def _draw_round(need: DataFrame, catalog: DataFrame, bought: DataFrame, seed: int, n_items: int) -> DataFrame:
    """Candidates (member, ProductId, j) from draws j0 .. j0 + draws - 1 of each member."""
    draws = need.select(
        "ShopMemberId", F.explode(F.sequence(F.col("j0"), F.col("j0") + F.col("draws") - 1)).alias("j")
    ).withColumn("idx", _draw(seed, F.col("j"), n_items))
    return draws.join(catalog, "idx").join(bought, ["ShopMemberId", "ProductId"], "left_anti").select(
        "ShopMemberId", "ProductId", F.col("j").cast("double").alias("key")
    )


def _sample_in_rounds(q: DataFrame, catalog: DataFrame, bought: DataFrame, seed: int, n_items: int) -> DataFrame:
    """(ShopMemberId, ProductId, draw_rank) for members of whom each draw is a row."""
    need = q.withColumns({"j0": F.lit(0).cast("long"), "draws": 4 * F.col("quota").cast("long") + 32})
    firsts = None
    while firsts is None or not need.isEmpty():
        drawn = _draw_round(need, catalog, bought, seed, n_items)
        if firsts is not None:
            drawn = drawn.unionByName(firsts)
        # Each round starts from the written draws of the ones before.
        checkpoint_dir(drawn.sparkSession)
        firsts = drawn.groupBy("ShopMemberId", "ProductId").agg(F.min("key").alias("key")).checkpoint()
        have = firsts.groupBy("ShopMemberId").agg(F.count(F.lit(1)).alias("have"))
        need = (
            need.join(have, "ShopMemberId", "left")
            .where(F.coalesce("have", F.lit(0)) < F.col("quota"))
            .select("ShopMemberId", "quota", (F.col("j0") + F.col("draws")).alias("j0"), (2 * F.col("draws")).alias("draws"))
            .checkpoint()
        )
    ranked = firsts.withColumn(
        "draw_rank", F.row_number().over(Window.partitionBy("ShopMemberId").orderBy("key", "ProductId"))
    )
    return ranked.join(q, "ShopMemberId").where(F.col("draw_rank") <= F.col("quota")).select(
        "ShopMemberId", "ProductId", F.col("draw_rank").cast("int").alias("draw_rank")
    )


def sample_unbought(
    members: DataFrame, quota: Column, catalog: DataFrame, bought: DataFrame, seed: int = 42, row_draws: int = ROW_DRAWS
) -> DataFrame:
    """``quota`` distinct unbought catalog SKUs per member, uniform without replacement.

    ``members`` has one row per ShopMemberId; ``quota`` may refer to ``pool``, the number of catalog SKUs
    the member did not buy, and must not exceed it.  ``catalog`` has (ProductId, idx) with gapless idx; ``bought`` has
    (ShopMemberId, ProductId).  Returns (ShopMemberId, ProductId, draw_rank, pool)
    with draw_rank 1..quota in draw order, the same for any ``row_draws``.
    """
    n_items = catalog.count()
    own = bought_places(members.select("ShopMemberId"), catalog, bought, "idx")
    own = own.withColumn("pool", F.lit(n_items).cast("long") - F.size("taken")).withColumn("quota", quota.cast("int")).where("quota > 0")
    # The mean number of draws until quota different unbought SKUs have come, and four deviations more.
    mean = F.lit(n_items) * F.log((F.col("pool") + 0.5) / (F.col("pool") - F.col("quota") + 0.5))
    own = own.withColumn("draws", F.ceil(mean + 4 * F.sqrt(mean) + 8))
    drawn = F.transform(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1), lambda j: _draw(seed, j, n_items))
    # Both array functions keep the order of the draws.
    fresh = F.slice(F.array_except(F.array_distinct(drawn), F.col("taken")), F.lit(1), F.col("quota"))
    picks = own.select("ShopMemberId", "quota", "pool", F.when(F.col("draws") <= row_draws, fresh).alias("picks"))
    picks = RunTables(own.sparkSession, "sampling").keep("picks", picks)
    done = F.coalesce(F.size("picks") == F.col("quota"), F.lit(False))
    ranked = picks.where(done).select("ShopMemberId", "pool", F.posexplode("picks").alias("place", "idx"))
    out = ranked.join(broadcast_if_small(catalog), "idx").select("ShopMemberId", "ProductId", (F.col("place") + 1).alias("draw_rank"), "pool")
    short = picks.where(~done).select("ShopMemberId", "quota", "pool")
    if short.isEmpty():
        return out
    rest = _sample_in_rounds(short.select("ShopMemberId", "quota"), catalog, bought, seed, n_items)
    return out.unionByName(rest.join(short.select("ShopMemberId", "pool"), "ShopMemberId"))


def negative_samples(
    positives: DataFrame, catalog_ids: DataFrame, ratio: int = 4, seed: int = 42
) -> DataFrame:
    """min(ratio * p, S - p) unbought catalog SKUs per member with p positives, label 0."""
    catalog = dense_index(catalog_ids, "ProductId", "idx")
    n_items = catalog.count()
    bought = positives.select("ShopMemberId", "ProductId").join(catalog.select("ProductId"), "ProductId", "left_semi")
    quota = F.least(ratio * (F.lit(n_items) - F.col("pool")), F.col("pool"))
    picked = sample_unbought(bought.select("ShopMemberId").distinct(), quota, catalog, bought, seed)
    return picked.select("ShopMemberId", "ProductId", F.lit(0).alias("label"))
