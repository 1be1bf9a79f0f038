"""The scored product relation table used by bundles and offers.

Pair rules get each SKU's first page, modal price and the page's current
title on both sides, then lose rules whose two SKUs share a page, rules
touching a free-gift listing, and rules whose complement is free or has no
price.  ``score = confidence * ln(lift)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GIFT_PREFIX = "【滿額贈】"  # title marker of free-gift listings
RELATION_COLUMNS = [
    "target_product_id", "complementary_product_id", "target_salepage_id", "complementary_salepage_id",
    "target_title", "complementary_title", "target_price", "complementary_price", "score", "confidence", "lift",
    "support",
]


def sku_dimension(first_page: DataFrame, modal_price: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per SKU with its page, price and the page's title (misses are null)."""
    titles = directory.select("SalePageId", F.col("SalePageTitle").alias("title"))
    skus = first_page.select("sku").unionByName(modal_price.select("sku")).distinct()
    return (
        skus.join(first_page, "sku", "left")
        .join(modal_price.select("sku", "price"), "sku", "left")
        .join(titles, "SalePageId", "left")
        .select("sku", "SalePageId", "price", "title")
    )


def enrich_rules(rules: DataFrame, skus: DataFrame) -> DataFrame:
    """Attach page, title and price to both sides of each rule."""
    t = skus.select(
        F.col("sku").alias("target_product_id"),
        F.col("SalePageId").alias("target_salepage_id"),
        F.col("title").alias("target_title"),
        F.col("price").alias("target_price"),
    )
    c = skus.select(
        F.col("sku").alias("complementary_product_id"),
        F.col("SalePageId").alias("complementary_salepage_id"),
        F.col("title").alias("complementary_title"),
        F.col("price").alias("complementary_price"),
    )
    base = rules.select(
        F.col("antecedent").alias("target_product_id"),
        F.col("consequent").alias("complementary_product_id"),
        "support",
        "confidence",
        "lift",
    )
    return base.join(t, "target_product_id", "left").join(c, "complementary_product_id", "left")


def drop_same_page(rules: DataFrame) -> DataFrame:
    """Drop rules whose two pages are known and equal."""
    a, b = F.col("target_salepage_id"), F.col("complementary_salepage_id")
    return rules.where(a.isNull() | b.isNull() | (a != b))


def drop_gift_rules(rules: DataFrame, prefix: str = GIFT_PREFIX) -> DataFrame:
    """Drop rules where either title starts with the free-gift marker; null titles pass."""
    return rules.where(
        ~F.coalesce(F.col("target_title"), F.lit("")).startswith(prefix)
        & ~F.coalesce(F.col("complementary_title"), F.lit("")).startswith(prefix)
    )


def drop_free_complements(rules: DataFrame) -> DataFrame:
    """Keep rules whose complement has a positive price."""
    return rules.where(F.col("complementary_price") > 0)


def score_rules(rules: DataFrame) -> DataFrame:
    return rules.withColumn("score", F.col("confidence") * F.log(F.col("lift"))).select(*RELATION_COLUMNS)


def rule_coverage(relations: DataFrame) -> DataFrame:
    """One audit row: rules, target / complement / either / both SKU counts, page overlaps."""
    sides = relations.select(
        F.col("target_product_id").alias("sku"), F.lit(1).alias("t"), F.lit(0).alias("c")
    ).unionByName(relations.select(F.col("complementary_product_id").alias("sku"), F.lit(0).alias("t"), F.lit(1).alias("c")))
    per_sku = sides.groupBy("sku").agg(F.max("t").alias("t"), F.max("c").alias("c"))
    sku_stats = per_sku.agg(
        F.sum("t").alias("targets"),
        F.sum("c").alias("complements"),
        F.count(F.lit(1)).alias("either"),
        F.count_if((F.col("t") == 1) & (F.col("c") == 1)).alias("both"),
    )
    a, b = F.col("target_salepage_id"), F.col("complementary_salepage_id")
    rule_stats = relations.agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(a.isNotNull() & b.isNotNull() & (a == b)).alias("same_page_rules"),
        F.count_if(a.isNotNull() & b.isNotNull()).alias("paged_rules"),
    )
    r = rule_stats.collect()[0]
    return sku_stats.select(
        F.lit(r["rules"]).cast("long").alias("rules"),
        F.coalesce(F.col("targets"), F.lit(0)).cast("long").alias("targets"),
        F.coalesce(F.col("complements"), F.lit(0)).cast("long").alias("complements"),
        F.col("either").cast("long").alias("either"),
        F.col("both").cast("long").alias("both"),
        F.lit(r["same_page_rules"]).cast("long").alias("same_page_rules"),
        F.lit(r["paged_rules"]).cast("long").alias("paged_rules"),
    )
