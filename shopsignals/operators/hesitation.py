"""Hesitation signals: style (horizontal), spec (vertical) and price (cart abandonment).

Horizontal: a session that compares many distinct pages, most of them in one
category, at a steady pace.  Vertical: a session and page where the shopper
stays much longer than the page's usual stay, or keeps returning.  Price: a
cart add not followed by a purchase of the same page within a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small
from shopsignals.sources.hits import shop_hits

SESSION_KEYS = ["src_file", "ShopId", "ShopMemberId", "session_id"]
STYLE, PRICE, SPEC = "款式猶豫", "價格猶豫", "規格猶豫"  # style, price and spec hesitation labels

HORIZONTAL_COLUMNS = [
    "ShopId", "ShopMemberId", "session_id", "unique_category_count", "unique_salepage_count",
    "top_category_unique_salepage_count", "dominant_category_ratio", "avg_page_stay_time",
    "hesitation_category_ids", "hesitation_salepage_ids",
]
VERTICAL_COLUMNS = [
    "ShopId", "ShopMemberId", "session_id", "SalePageId", "product_stay_time", "repeated_view_count",
    "avg_product_stay", "dynamic_threshold",
]


def _ordered_values(pairs: Column) -> Column:
    """Values of ``array<struct<o, v>>`` sorted by ``o``, joined with a pipe."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["v"]), "|")


def horizontal_features(sessions: DataFrame) -> DataFrame:
    """Per session: category and page counts, dominant-category share, mean dwell and id lists.

    Pages are first reduced to one row per (session, category, page), so the
    lists collected per session are bounded by the catalog, not by hits.
    Grouping keys include the session partitioning, so no new shuffle runs.
    """
    per_page = sessions.groupBy(*SESSION_KEYS, "ProductCategory", "SalePageId").agg(
        F.min("position").alias("first_pos"),
        F.sum("dwell_ms").alias("dwell_sum"),
        F.count("dwell_ms").alias("dwell_n"),
    )
    per_cat = per_page.groupBy(*SESSION_KEYS, "ProductCategory").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("first_pos").alias("cat_pos"),
        F.sum("dwell_sum").alias("dwell_sum"),
        F.sum("dwell_n").alias("dwell_n"),
        F.collect_list(F.struct(F.col("first_pos").alias("o"), F.col("SalePageId").alias("v"))).alias("cat_pages"),
    )
    per_session = per_cat.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("unique_category_count"),
        F.sum("pages").alias("unique_salepage_count"),
        F.max("pages").alias("top_category_unique_salepage_count"),
        F.sum("dwell_sum").alias("dwell_sum"),
        F.sum("dwell_n").alias("dwell_n"),
        F.collect_list(F.struct(F.col("cat_pos").alias("o"), F.col("ProductCategory").alias("v"))).alias("cats"),
        F.flatten(F.collect_list("cat_pages")).alias("pages"),
    )
    return per_session.select(
        *SESSION_KEYS,
        F.col("unique_category_count").cast("long").alias("unique_category_count"),
        F.col("unique_salepage_count").cast("long").alias("unique_salepage_count"),
        F.col("top_category_unique_salepage_count").cast("long").alias("top_category_unique_salepage_count"),
        (F.col("top_category_unique_salepage_count") / F.col("unique_salepage_count")).alias(
            "dominant_category_ratio"
        ),
        F.coalesce(F.col("dwell_sum") / F.col("dwell_n") / 1000.0, F.lit(0.0)).alias("avg_page_stay_time"),
        F.coalesce(F.col("dwell_sum"), F.lit(0)).alias("dwell_sum_ms"),
        "dwell_n",
        _ordered_values(F.col("cats")).alias("hesitation_category_ids"),
        _ordered_values(F.col("pages")).alias("hesitation_salepage_ids"),
    )


def detect_horizontal(
    features: DataFrame,
    min_pages: int = 5,
    max_categories: int = 5,
    min_ratio: float = 0.75,
    min_stay: float = 15,
    max_stay: float = 45,
) -> DataFrame:
    """Sessions with 1..max categories, enough pages, a dominant share strictly over
    ``min_ratio`` and a mean dwell within [min_stay, max_stay] seconds.

    The mean-dwell bounds are tested on integer milliseconds so boundary
    sessions do not depend on float rounding.
    """
    n = F.col("dwell_n")
    total = F.col("dwell_sum_ms")
    mean_ok = F.when(
        n > 0, (total >= F.lit(min_stay * 1000) * n) & (total <= F.lit(max_stay * 1000) * n)
    ).otherwise(F.lit(min_stay <= 0 <= max_stay))
    return features.where(
        (F.col("unique_category_count") >= 1)
        & (F.col("unique_category_count") <= max_categories)
        & (F.col("unique_salepage_count") >= min_pages)
        & (F.col("top_category_unique_salepage_count") > F.lit(min_ratio) * F.col("unique_salepage_count"))
        & mean_ok
    ).select(*HORIZONTAL_COLUMNS)


def overall_average_stay(features: DataFrame) -> DataFrame:
    """Unweighted mean of per-session mean dwell (0 without sessions) and the session count."""
    return features.agg(
        F.coalesce(F.avg("avg_page_stay_time"), F.lit(0.0)).alias("overall_average_stay"),
        F.count(F.lit(1)).alias("sessions"),
    )


def vertical_features(sessions: DataFrame) -> DataFrame:
    """Per session and page: hits and stay = last minus first event time (a span, not a sum)."""
    return sessions.groupBy(*SESSION_KEYS, "SalePageId").agg(
        (F.max("EventTime") - F.min("EventTime")).alias("stay_ms"),
        F.count(F.lit(1)).alias("repeated_view_count"),
    ).withColumn("product_stay_time", F.col("stay_ms") / 1000.0)


def product_stay_baseline(features: DataFrame, min_samples: int = 5) -> DataFrame:
    """Per page: mean stay over its session-page rows (zeros count), for pages with enough rows."""
    return (
        features.groupBy("SalePageId")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.sum("stay_ms").alias("stay_sum_ms"),
        )
        .where(F.col("sample_count") >= min_samples)
        .withColumn("avg_product_stay", F.col("stay_sum_ms") / F.col("sample_count") / 1000.0)
    )


def detect_vertical(
    features: DataFrame, baseline: DataFrame, multiplier: float = 1.5, min_views: int = 3
) -> DataFrame:
    """Session-page rows with a baseline, a positive stay, and a stay over
    ``multiplier`` times the page mean or at least ``min_views`` hits.

    The threshold test runs on integer milliseconds: stay * n > m * sum.
    """
    joined = features.join(broadcast_if_small(baseline), "SalePageId", "inner")
    over = F.col("stay_ms") * F.col("sample_count") > F.lit(multiplier) * F.col("stay_sum_ms")
    return joined.where((F.col("stay_ms") > 0) & (over | (F.col("repeated_view_count") >= min_views))).select(
        "ShopId",
        "ShopMemberId",
        "session_id",
        "SalePageId",
        "product_stay_time",
        F.col("repeated_view_count").cast("long").alias("repeated_view_count"),
        "avg_product_stay",
        (F.col("avg_product_stay") * multiplier).alias("dynamic_threshold"),
    )


def cart_events(raw_hits: DataFrame, shop: str, add: str = "add", purchase: str = "purchase") -> DataFrame:
    """Distinct (member, page, HitTime) cart events with add and purchase flags."""
    hits = shop_hits(raw_hits, shop).where(
        F.col("ShopMemberId").isNotNull()
        & F.col("SalePageId").isNotNull()
        & F.col("HitTime").isNotNull()
        & F.col("behavior").isin(add, purchase)
    )
    keys = ["ShopMemberId", "SalePageId"]
    return (
        hits.repartition(*keys)
        .groupBy(*keys, "HitTime")
        .agg(
            F.max((F.col("behavior") == add).cast("int")).alias("is_add"),
            F.max((F.col("behavior") == purchase).cast("int")).alias("is_purchase"),
        )
    )


def detect_cart_abandonment(events: DataFrame, window_ms: int = 86_400_000) -> DataFrame:
    """Adds with no purchase by the member on the page in [t, t + window], both ends included.

    A forward as-of lookup: scanning each (member, page) in descending time,
    the running minimum purchase time is the first purchase at or after ``t``
    (ties at ``t`` are peers of the range frame).  It is one sorted pass per
    key, never a pairing of adds with purchases.
    """
    w = (
        Window.partitionBy("ShopMemberId", "SalePageId")
        .orderBy(F.desc("HitTime"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_buy = F.min(F.when(F.col("is_purchase") == 1, F.col("HitTime"))).over(w)
    flagged = events.withColumn("_next_buy", next_buy)
    return flagged.where(
        (F.col("is_add") == 1)
        & (F.col("_next_buy").isNull() | (F.col("_next_buy") > F.col("HitTime") + F.lit(window_ms)))
    ).select("ShopMemberId", "SalePageId", "HitTime")


def classify_hesitation(horizontal: DataFrame, abandoned: DataFrame, vertical: DataFrame) -> DataFrame:
    """One type per member, style over price over spec, with the winning type's pages.

    Pages are first reduced to one row per (member, type, page) holding its
    first-seen key, so each member's list is bounded by the catalog.
    """
    style = horizontal.select(
        "ShopMemberId", "session_id", F.posexplode(F.split("hesitation_salepage_ids", r"\|")).alias("pos", "page")
    ).select(
        "ShopMemberId", F.lit(1).alias("prio"), F.col("session_id").alias("k1"), F.col("pos").cast("long").alias("k2"),
        F.lit("").alias("k3"), "page",
    )
    price = abandoned.select(
        "ShopMemberId", F.lit(2).alias("prio"), F.lit("").alias("k1"), F.col("HitTime").alias("k2"),
        F.col("SalePageId").alias("k3"), F.col("SalePageId").alias("page"),
    )
    spec = vertical.select(
        "ShopMemberId", F.lit(3).alias("prio"), F.col("session_id").alias("k1"), F.lit(0).cast("long").alias("k2"),
        F.col("SalePageId").alias("k3"), F.col("SalePageId").alias("page"),
    )
    rows = style.unionByName(price).unionByName(spec).where(F.col("ShopMemberId").isNotNull())
    first = rows.groupBy("ShopMemberId", "prio", "page").agg(F.min(F.struct("k1", "k2", "k3")).alias("o"))
    real_page = F.col("page").isNotNull() & (F.col("page") != "")
    per_member = first.groupBy("ShopMemberId").agg(
        F.min("prio").alias("win"),
        F.collect_list(F.when(real_page, F.struct("prio", "o", "page"))).alias("l"),
    )
    pages = F.transform(
        F.array_sort(F.filter("l", lambda x: x["prio"] == F.col("win"))), lambda x: x["page"]
    )
    label = F.when(F.col("win") == 1, F.lit(STYLE)).when(F.col("win") == 2, F.lit(PRICE)).otherwise(F.lit(SPEC))
    return per_member.select("ShopMemberId", label.alias("hesitation_type"), pages.alias("pages"))
