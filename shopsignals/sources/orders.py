"""Order-line exports: typed clean lines for the recommender and rule lines for mining.

Re-exported lines repeat their row exactly under the same ``export_seq`` and
are kept once.  Status is tested exactly (``'Finish'``), so dirty spellings
such as ``'finish'`` or ``'Finish '`` do not count as finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id, clean_page_id, trim_ws
from shopsignals.functions.time import parse_wall_time

CLEAN_LINE_COLUMNS = [
    "export_seq", "ShopId", "ShopMemberId", "TradesGroupCode", "ProductId", "SalePageId",
    "order_time", "finish_time", "Qty", "UnitPrice", "SubtotalSalesAmount", "SubtotalPrice",
]


def _shop_rows(raw: DataFrame, shop: str | None) -> DataFrame:
    if shop is None:
        return raw
    return raw.where(F.col("ShopId").contains(shop)).where(trim_ws("ShopId") == F.lit(shop))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``export_seq``; lines are dealt before they are sorted, so that no task sorts all that it has read."""
    return lines.repartition("export_seq").dropDuplicates(["export_seq"])


def product_id() -> Column:
    """Merchant SKU if present, else the platform SKU; leading zeros kept."""
    return F.coalesce(clean_id("OuterProductSkuCode"), clean_id("ProductSkuCode"))


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        "export_seq",
        clean_id("ShopId").alias("ShopId"),
        clean_id("ShopMemberId").alias("ShopMemberId"),
        "TradesGroupCode",
        product_id().alias("ProductId"),
        clean_page_id("SalePageId").alias("SalePageId"),
        parse_wall_time("OrderDateTime").alias("order_time"),
        parse_wall_time("OrderFinishDateTime").alias("finish_time"),
        "Qty", "UnitPrice", "SubtotalSalesAmount", "SubtotalPrice",
        "StatusDef",
    )


def clean_order_lines(raw: DataFrame, shop: str | None = None) -> DataFrame:
    """Finished lines of the shop with a member and a product, one per ``export_seq``."""
    lines = _typed(_distinct_lines(_shop_rows(raw, shop)))
    if shop is None:
        lines = lines.where(F.col("ShopId").isNotNull())
    kept = lines.where(
        (F.col("StatusDef") == "Finish") & F.col("ShopMemberId").isNotNull() & F.col("ProductId").isNotNull()
    )
    return kept.select(*CLEAN_LINE_COLUMNS)


def order_line_drop_counts(raw: DataFrame, shop: str | None = None) -> DataFrame:
    """Rows removed by each cleaning rule, applied in order, in one pass."""
    deduped = _distinct_lines(raw)
    typed = _typed(deduped)
    shop_ok = F.col("ShopId").isNotNull() if shop is None else (F.col("ShopId") == F.lit(shop))
    finished = F.col("StatusDef") == "Finish"
    member = F.col("ShopMemberId").isNotNull()
    product = F.col("ProductId").isNotNull()
    finished_ok = F.coalesce(finished, F.lit(False))
    stats = typed.agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(~F.coalesce(shop_ok, F.lit(False))).alias("other_shop"),
        F.count_if(F.coalesce(shop_ok, F.lit(False)) & ~finished_ok).alias("not_finished"),
        F.count_if(F.coalesce(shop_ok, F.lit(False)) & finished_ok & ~member).alias("no_member"),
        F.count_if(F.coalesce(shop_ok, F.lit(False)) & finished_ok & member & ~product).alias("no_product"),
        F.count_if(F.coalesce(shop_ok, F.lit(False)) & finished_ok & member & product).alias("kept"),
    )
    rules = ["other_shop", "not_finished", "no_member", "no_product", "kept"]
    per_rule = stats.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("rows")) for n in rules])
        ).alias("r")
    ).select("r.rule", "r.rows")
    repeats = raw.agg((F.count(F.lit(1)) - F.count_distinct("export_seq")).alias("rows")).select(
        F.lit("repeated").alias("rule"), "rows"
    )
    return repeats.unionByName(per_rule)


def rule_lines(raw: DataFrame, shop: str) -> DataFrame:
    """Lines that rule mining uses: finished, of the shop, with a merchant SKU.

    There is no fallback to the platform SKU and no member is needed.
    """
    lines = _distinct_lines(_shop_rows(raw, shop))
    return lines.where((F.col("StatusDef") == "Finish") & clean_id("OuterProductSkuCode").isNotNull()).select(
        "export_seq",
        "TradesGroupCode",
        clean_id("OuterProductSkuCode").alias("sku"),
        clean_page_id("SalePageId").alias("SalePageId"),
        F.when(~F.isnan("UnitPrice"), F.col("UnitPrice")).alias("UnitPrice"),
        parse_wall_time("OrderDateTime").alias("order_time"),
    )


def shop_order_lines(raw: DataFrame, shop: str) -> DataFrame:
    """All of the shop's lines with a member and an order time, any status (exploration)."""
    lines = _distinct_lines(_shop_rows(raw, shop))
    return lines.select(
        "export_seq",
        clean_id("ShopMemberId").alias("ShopMemberId"),
        parse_wall_time("OrderDateTime").alias("order_time"),
        clean_id("OuterProductSkuCode").alias("sku"),
    ).where(F.col("ShopMemberId").isNotNull() & F.col("order_time").isNotNull())
