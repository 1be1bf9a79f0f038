"""Offline ranking metrics of a recommendation table against held-out purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small

METRICS = ["HitRate", "Precision", "Recall", "NDCG"]


def ranking_metrics(recs: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Mean hit rate, precision, recall and NDCG at ``k`` over members in both tables.

    ``truth`` is (ShopMemberId, ProductId) of test purchases (deduplicated
    here).  NDCG divides the discounted hits by the ideal gain over
    ``min(|truth|, k)`` ranks.  All metrics are 0 when no member qualifies.
    """
    t = truth.groupBy("ShopMemberId").agg(F.collect_set("ProductId").alias("truth"))
    t = t.withColumn("n_truth", F.size("truth"))
    # Members without test purchases leave before their recommendations are compared.
    r = recs.where(F.col("RecommendRank") <= k).select("ShopMemberId", "RecommendRank", "ProductId").join(broadcast_if_small(t), "ShopMemberId")
    hit = F.array_contains("truth", F.col("ProductId"))
    per_member = r.select("ShopMemberId", "RecommendRank", "n_truth", hit.alias("hit")).groupBy("ShopMemberId", "n_truth").agg(
        F.count_if("hit").alias("hits"),
        F.sum(F.when(F.col("hit"), 1.0 / F.log2(F.col("RecommendRank") + 1.0)).otherwise(0.0)).alias("dcg"),
    )
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.least(F.col("n_truth"), F.lit(k))),
        F.lit(0.0),
        lambda acc, i: acc + 1.0 / F.log2(i + 1.0),
    )
    scored = per_member.select(
        (F.col("hits") > 0).cast("double").alias("HitRate"),
        (F.col("hits") / F.lit(float(k))).alias("Precision"),
        (F.col("hits") / F.col("n_truth")).alias("Recall"),
        (F.col("dcg") / ideal).alias("NDCG"),
    )
    agg = scored.agg(F.count(F.lit(1)).alias("members"), *[F.coalesce(F.avg(m), F.lit(0.0)).alias(m) for m in METRICS])
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
    return agg.select("members", F.explode(rows).alias("r")).select(
        "r.metric", F.lit(k).cast("int").alias("k"), "members", "r.value"
    )
