"""Exploration jobs over one shop's order lines and the whole hit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id
from shopsignals.operators import profile as P
from shopsignals.operators.splits import quantile_time_split
from shopsignals.sources import read_table, resolve_shop
from shopsignals.sources.orders import shop_order_lines


def _split_lines(spark: SparkSession, data_dir: str, shop: str | None) -> DataFrame:
    shop = resolve_shop(spark, data_dir, shop)
    lines = shop_order_lines(read_table(spark, data_dir, "order_lines"), shop)
    return quantile_time_split(lines)


def purchase_summary(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Buyers and mean / median lines per buyer in the train and test periods (any status)."""
    return P.purchase_summary(_split_lines(spark, data_dir, shop))


def lines_per_buyer_histogram(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Histogram of lines per buyer per period (50 bins for train, 20 for test)."""
    return P.lines_histogram(_split_lines(spark, data_dir, shop))


def daily_order_trend(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Lines per day and period, empty days as 0."""
    return P.daily_trend(_split_lines(spark, data_dir, shop))


def sku_long_tail(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Share of lines held by the top 20% of SKUs."""
    shop = resolve_shop(spark, data_dir, shop)
    raw = read_table(spark, data_dir, "order_lines")
    lines = raw.where(F.col("ShopId").contains(shop)).dropDuplicates(["export_seq"]).select(
        clean_id("ShopId").alias("ShopId"), clean_id("OuterProductSkuCode").alias("sku")
    ).where((F.col("ShopId") == shop) & F.col("sku").isNotNull())
    return P.long_tail(lines)


def approx_daily_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active members per shop and UTC day, with exact hit counts."""
    raw = read_table(spark, data_dir, "behavior_hits")
    hits = raw.select(
        clean_id("ShopId").alias("ShopId"), clean_id("ShopMemberId").alias("ShopMemberId"), "EventTime"
    ).where(F.col("ShopId").isNotNull() & F.col("ShopMemberId").isNotNull() & F.col("EventTime").isNotNull())
    return P.approx_daily_active(hits)
