"""Offer catalogs and the per-member offer cascade.

"Relation order" is score descending, then target and complement SKU as
text.  Hesitation is keyed by page and recommendations by SKU; the page
catalog links the two through the rules whose target lies on the page.

The cascade picks one tier per member: hesitating members get personal
bundles on the pages they hesitated over, else the best complement of those
pages, else the global fallback; other members get their personal bundles,
else the fallback.  Tiers are unioned with a tier number and the smallest
non-empty tier wins, which is one shuffle by member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small


def relation_order(prefix: str = "") -> Column:
    """Sort key struct: score descending, target, complement."""
    return F.struct(
        (-F.col(f"{prefix}score")).alias("neg_score"),
        F.col(f"{prefix}target_product_id").alias("t"),
        F.col(f"{prefix}complementary_product_id").alias("c"),
    )


def _sides(relations: DataFrame, value: str) -> DataFrame:
    t = relations.select(
        F.col("target_product_id").alias("ProductId"),
        F.col(f"target_{value}").alias("v"),
        relation_order().alias("o"),
        F.lit(0).alias("side"),
    )
    c = relations.select(
        F.col("complementary_product_id").alias("ProductId"),
        F.col(f"complementary_{value}").alias("v"),
        relation_order().alias("o"),
        F.lit(1).alias("side"),
    )
    return t.unionByName(c)


def product_titles(relations: DataFrame) -> DataFrame:
    """First non-null title per SKU in relation order, target side first; else the SKU."""
    first = _sides(relations, "title").groupBy("ProductId").agg(
        F.min(F.when(F.col("v").isNotNull(), F.struct("o", "side", "v"))).alias("f")
    )
    return first.select("ProductId", F.coalesce(F.col("f.v"), F.col("ProductId")).alias("title"))


def product_prices(relations: DataFrame) -> DataFrame:
    """First non-null price per SKU in relation order, target side first."""
    sides = _sides(relations, "price").where(F.col("v").isNotNull())
    return sides.groupBy("ProductId").agg(F.min(F.struct("o", "side", "v")).alias("f")).select(
        "ProductId", F.col("f.v").alias("price")
    )


def page_catalog(relations: DataFrame) -> DataFrame:
    """Per target page: its first rule's title, SKU and prices, and the complements of all its rules.

    Rules lacking either title or the target page are skipped.
    """
    usable = relations.where(
        F.col("target_title").isNotNull() & F.col("complementary_title").isNotNull() & F.col("target_salepage_id").isNotNull()
    )
    rows = usable.select(
        "target_salepage_id",
        relation_order().alias("o"),
        F.struct(
            F.col("target_title").alias("title"),
            F.col("target_product_id").alias("ProductId"),
            F.col("target_price").alias("price"),
            F.col("complementary_product_id").alias("best_complement"),
            F.col("complementary_price").alias("best_complement_price"),
            F.col("score").alias("best_score"),
        ).alias("r"),
        "complementary_product_id",
    )
    per_page = rows.groupBy("target_salepage_id").agg(
        F.min(F.struct("o", "r")).alias("first"),
        F.count(F.lit(1)).alias("rule_count"),
        F.array_sort(F.collect_list(F.struct("o", "complementary_product_id"))).alias("cl"),
    )
    return per_page.select(
        F.col("target_salepage_id").alias("SalePageId"),
        "first.r.title",
        "first.r.ProductId",
        "first.r.price",
        "rule_count",
        F.transform("cl", lambda x: x["complementary_product_id"]).alias("complements"),
        "first.r.best_complement",
        "first.r.best_score",
        F.col("first.r.best_complement_price").alias("best_complement_price"),
        F.col("first.o").alias("first_order"),
    )


def page_products(relations: DataFrame) -> DataFrame:
    """(SalePageId, ProductId) for every target SKU of the page catalog's rules."""
    usable = relations.where(
        F.col("target_title").isNotNull() & F.col("complementary_title").isNotNull() & F.col("target_salepage_id").isNotNull()
    )
    return usable.select(F.col("target_salepage_id").alias("SalePageId"), F.col("target_product_id").alias("ProductId")).distinct()


def relation_catalog(relations: DataFrame) -> DataFrame:
    """Per target SKU: complements in relation order without (title, id) repeats, count and best."""
    first = relations.groupBy("target_product_id", "complementary_title", "complementary_product_id").agg(
        F.min(F.struct(relation_order().alias("o"), F.col("score").alias("score"), F.col("target_title").alias("tt"))).alias("f")
    )
    per = first.groupBy("target_product_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("f.o").alias("o"), "complementary_product_id", F.col("f.score").alias("score"), F.col("f.tt").alias("tt")))).alias("cl")
    )
    return per.select(
        "target_product_id",
        F.col("cl")[0]["tt"].alias("target_title"),
        F.transform("cl", lambda x: x["complementary_product_id"]).alias("complements"),
        F.size("cl").cast("long").alias("complement_count"),
        F.col("cl")[0]["complementary_product_id"].alias("best"),
        F.col("cl")[0]["score"].alias("best_score"),
    )


def global_fallback_offer(pages: DataFrame, titles: DataFrame, prices: DataFrame) -> DataFrame:
    """The page whose best complement scores highest (first rule order breaks ties); at most one row."""
    top = pages.orderBy(F.desc("best_score"), F.asc("first_order")).limit(1)
    t = titles.select(F.col("ProductId").alias("best_complement"), F.col("title").alias("best_complement_title"))
    p = prices.select(F.col("ProductId").alias("best_complement"), F.col("price").alias("_cp"))
    return top.join(t, "best_complement", "left").join(p, "best_complement", "left").select(
        "SalePageId", "title", "ProductId", "price", "best_complement", "best_complement_title",
        F.coalesce("_cp", "best_complement_price").alias("best_complement_price"), "best_score",
    )


def member_main_products(bundles: DataFrame) -> DataFrame:
    """Each member's distinct main products, numbered by first appearance in recommendation order."""
    first = bundles.groupBy("ShopMemberId", "MainProduct").agg(F.min(F.struct("rank", "complement_rank")).alias("o"))
    w = Window.partitionBy("ShopMemberId").orderBy("o", "MainProduct")
    return first.select("ShopMemberId", F.row_number().over(w).cast("int").alias("position"), "MainProduct")


def recsys_product_catalog(bundles: DataFrame, titles: DataFrame, collation: str = "zh_Hant") -> DataFrame:
    """Per recommended main product: title, bundle rows and its best complement, sorted by title.

    The best complement is on the first bundle row (member, rank, complement
    rank) with the highest recommendation score.  Positions follow the
    Traditional Chinese collation of titles, ties by product id.
    """
    t = titles.select(F.col("ProductId").alias("MainProduct"), F.col("title").alias("_title"))
    bt = titles.select(F.col("ProductId").alias("BundleProduct"), F.col("title").alias("best_complement_title"))
    key = F.struct(
        (-F.col("RecommendationScore")).alias("s"), F.col("ShopMemberId").alias("m"), F.col("rank").alias("r"),
        F.col("complement_rank").alias("cr"),
    )
    per = bundles.groupBy("MainProduct").agg(
        F.count(F.lit(1)).alias("bundle_rows"),
        F.min(F.struct(key.alias("k"), "BundleProduct", "RecommendationScore", "Lift", "Confidence")).alias("b"),
    )
    cat = per.join(t, "MainProduct", "left").select(
        "MainProduct",
        F.coalesce("_title", "MainProduct").alias("title"),
        "bundle_rows",
        F.col("b.BundleProduct").alias("BundleProduct"),
        F.col("b.RecommendationScore").alias("score"),
        F.col("b.Lift").alias("lift"),
        F.col("b.Confidence").alias("confidence"),
    ).join(bt, "BundleProduct", "left")
    w = Window.orderBy(F.collate(F.col("title"), collation), F.col("MainProduct"))
    return cat.select(
        F.row_number().over(w).cast("int").alias("position"),
        "MainProduct",
        "title",
        F.col("bundle_rows").cast("long").alias("bundle_rows"),
        F.col("BundleProduct").alias("best_complement"),
        F.coalesce("best_complement_title", "BundleProduct").alias("best_complement_title"),
        "score",
        "lift",
        "confidence",
    )


def personal_offers(main_products: DataFrame, catalog: DataFrame, prices: DataFrame, bundles: DataFrame) -> DataFrame:
    """Offers for each member's recommended main products found in the catalog."""
    p = prices.select(F.col("ProductId").alias("MainProduct"), F.col("price"))
    cp = prices.select(F.col("ProductId").alias("best_complement"), F.col("price").alias("best_complement_price"))
    own = bundles.groupBy("ShopMemberId", "MainProduct").agg(F.max("RecommendationScore").alias("member_score"))
    cat = broadcast_if_small(catalog.select("MainProduct", "title", "bundle_rows", "best_complement", "score"))
    return (
        main_products.join(cat, "MainProduct")
        .join(p, "MainProduct", "left")
        .join(cp, "best_complement", "left")
        .join(own, ["ShopMemberId", "MainProduct"], "left")
        .select(
            "ShopMemberId", "position", F.col("MainProduct").alias("ProductId"), "title", "price",
            F.col("bundle_rows").alias("relation_count"), "best_complement", "best_complement_price",
            F.col("score").alias("catalog_score"), "member_score",
        )
    )


def hesitation_page_rows(types: DataFrame) -> DataFrame:
    """(member, type, page position from 0, page) from the hesitation type table."""
    return types.select("ShopMemberId", "hesitation_type", F.posexplode("pages").alias("page_pos", "SalePageId"))


def matched_offers(personal: DataFrame, types: DataFrame, page_skus: DataFrame) -> DataFrame:
    """Personal offers whose product lies on a page the member hesitated over, in recommendation order."""
    hesitated = hesitation_page_rows(types).join(page_skus, "SalePageId").select("ShopMemberId", "ProductId").distinct()
    kept = personal.join(hesitated, ["ShopMemberId", "ProductId"], "left_semi")
    w = Window.partitionBy("ShopMemberId").orderBy("position")
    return kept.withColumn("position", F.row_number().over(w).cast("int"))


def rule_offers(types: DataFrame, pages: DataFrame, prices: DataFrame) -> DataFrame:
    """Best complement of each hesitated page, in page order, first page per title kept."""
    rows = hesitation_page_rows(types).join(pages, "SalePageId")
    first_title = Window.partitionBy("ShopMemberId", "title").orderBy("page_pos")
    kept = rows.withColumn("_k", F.row_number().over(first_title)).where("_k = 1")
    p = prices.select(F.col("ProductId"), F.col("price").alias("_p"))
    cp = prices.select(F.col("ProductId").alias("best_complement"), F.col("price").alias("_cp"))
    w = Window.partitionBy("ShopMemberId").orderBy("page_pos")
    return (
        kept.join(p, "ProductId", "left")
        .join(cp, "best_complement", "left")
        .select(
            "ShopMemberId",
            F.row_number().over(w).cast("int").alias("position"),
            "SalePageId", "title", "ProductId",
            F.coalesce("price", "_p").alias("price"),
            "best_complement",
            F.coalesce("best_complement_price", "_cp").alias("best_complement_price"),
            "best_score",
        )
    )


OFFER_ITEM = [
    "position", "ProductId", "title", "price", "best_complement", "best_complement_price", "score",
]


def _items(df: DataFrame, score: str) -> DataFrame:
    return df.select(
        "ShopMemberId",
        F.struct(
            F.col("position").cast("int").alias("position"), "ProductId", "title", "price", "best_complement",
            "best_complement_price", F.col(score).alias("score"),
        ).alias("item"),
    )


def resolve_offers(
    members: DataFrame,
    types: DataFrame,
    matched: DataFrame,
    by_rule: DataFrame,
    personal: DataFrame,
    fallback: DataFrame,
) -> DataFrame:
    """One offer per member: the first non-empty tier of its cascade.

    Tiers: hesitating members 1 matched bundles, 2 rule complements, 9 fallback;
    others 3 personal bundles, 9 fallback.  ``found`` is false only for a
    member without hesitation who falls back; a member is returned even when
    the fallback is empty.
    """
    hes = types.select("ShopMemberId", "hesitation_type", F.col("pages").alias("hesitation_pages"))
    everyone = members.select("ShopMemberId").unionByName(types.select("ShopMemberId")).distinct()
    tiers = (
        _items(matched, "catalog_score").join(hes.select("ShopMemberId"), "ShopMemberId", "left_semi").withColumn("tier", F.lit(1))
        .unionByName(_items(by_rule, "best_score").withColumn("tier", F.lit(2)))
        .unionByName(
            _items(personal, "catalog_score").join(hes.select("ShopMemberId"), "ShopMemberId", "left_anti").withColumn("tier", F.lit(3))
        )
    )
    per_member = tiers.groupBy("ShopMemberId", "tier").agg(F.array_sort(F.collect_list("item")).alias("products"))
    best = per_member.groupBy("ShopMemberId").agg(F.min(F.struct("tier", "products")).alias("b"))
    fb = fallback.limit(1).collect()
    item_type = "struct<position:int,ProductId:string,title:string,price:double,best_complement:string," \
        "best_complement_price:double,score:double>"
    if fb:
        r = fb[0]
        fb_products = F.array(
            F.struct(
                F.lit(1).cast("int").alias("position"),
                F.lit(r["ProductId"]).cast("string").alias("ProductId"),
                F.lit(r["title"]).cast("string").alias("title"),
                F.lit(r["price"]).cast("double").alias("price"),
                F.lit(r["best_complement"]).cast("string").alias("best_complement"),
                F.lit(r["best_complement_price"]).cast("double").alias("best_complement_price"),
                F.lit(r["best_score"]).cast("double").alias("score"),
            )
        )
    else:
        fb_products = F.array().cast(f"array<{item_type}>")
    out = everyone.join(best, "ShopMemberId", "left").join(hes, "ShopMemberId", "left")
    tier = F.coalesce(F.col("b.tier"), F.lit(9))
    used_fallback = tier == 9
    names = F.when(tier == 1, "matched_bundles").when(tier == 2, "rule_complements").when(tier == 3, "personal_bundles").otherwise(
        "global_fallback"
    )
    return out.select(
        "ShopMemberId",
        names.alias("tier"),
        (~used_fallback | F.col("hesitation_type").isNotNull()).alias("found"),
        "hesitation_type",
        F.coalesce("hesitation_pages", F.array().cast("array<string>")).alias("hesitation_pages"),
        used_fallback.alias("used_fallback"),
        F.when(used_fallback, fb_products).otherwise(F.col("b.products")).alias("products"),
    )
