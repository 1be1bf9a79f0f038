"""Catalog dimensions: the current listing per product page and the category map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id, trim_ws


def page_directory(sale_pages: DataFrame, shop: str | None = None) -> DataFrame:
    """One current listing per page: the latest ``updated_at`` wins.

    Title and description stay as stored; ``text`` is title, a space and the
    description with nulls as empty, trimmed, ready for text vectors.
    """
    pages = sale_pages.select(
        clean_id("SalePageId").alias("SalePageId"),
        clean_id("ShopId").alias("ShopId"),
        "SalePageTitle",
        "SaleProductDescShortContent",
        "updated_at",
    ).where(F.col("SalePageId").isNotNull())
    if shop is not None:
        pages = pages.where(F.col("ShopId") == F.lit(shop))
    latest = pages.groupBy("SalePageId").agg(
        F.max_by(
            F.struct("ShopId", "SalePageTitle", "SaleProductDescShortContent"),
            F.struct("updated_at", F.coalesce("SalePageTitle", F.lit("")), F.coalesce("ShopId", F.lit(""))),
        ).alias("p")
    )
    return latest.select(
        "SalePageId",
        "p.ShopId",
        "p.SalePageTitle",
        "p.SaleProductDescShortContent",
        trim_ws(
            F.concat(
                F.coalesce("p.SalePageTitle", F.lit("")), F.lit(" "), F.coalesce("p.SaleProductDescShortContent", F.lit(""))
            )
        ).alias("text"),
    )


def category_map(page_categories: DataFrame, shop: str) -> DataFrame:
    """One category per page of the shop: the line with the smallest ``row_seq``."""
    rows = page_categories.select(
        "row_seq",
        trim_ws("ShopId").alias("ShopId"),
        clean_id("SalePageId").alias("SalePageId"),
        clean_id("ProductCategory").alias("ProductCategory"),
    ).where(
        (F.col("ShopId") == F.lit(shop)) & F.col("SalePageId").isNotNull() & F.col("ProductCategory").isNotNull()
    )
    return rows.groupBy("SalePageId").agg(F.min_by("ProductCategory", "row_seq").alias("ProductCategory"))
