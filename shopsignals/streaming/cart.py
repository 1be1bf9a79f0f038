"""Streaming cart abandonment: an outer join of cart adds with the purchases of the day after.

Spark keeps both sides in its own checkpointed state and drops what the watermark has passed.  An
add without a purchase comes out once no purchase of its window can arrive any more, exactly
once, and is appended to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.sources.hits import shop_hits


def abandoned_adds(stream: DataFrame, shop: str, window_hours: int = 24, lateness: str = "3 days") -> DataFrame:
    """Adds (ShopMemberId, SalePageId, HitTime) that the member did not buy on the page within the window, both ends included."""
    hits = shop_hits(stream, shop).where("ShopMemberId is not null and SalePageId is not null and HitTime is not null")
    hits = hits.withColumn("at", F.timestamp_millis("HitTime")).withWatermark("at", lateness)
    adds = hits.where("behavior = 'add'").select("ShopMemberId", "SalePageId", "HitTime", "at").dropDuplicates(["ShopMemberId", "SalePageId", "at"])
    bought = hits.where("behavior = 'purchase'").select(
        F.col("ShopMemberId").alias("buyer"), F.col("SalePageId").alias("page"), F.col("at").alias("bought_at")
    )
    same = F.expr(f"ShopMemberId = buyer and SalePageId = page and bought_at >= at and bought_at <= at + interval {window_hours} hours")
    return adds.join(bought, same, "leftOuter").where("bought_at is null").select("ShopMemberId", "SalePageId", "HitTime")


def start_cart_abandonment(stream: DataFrame, shop: str, target: str, checkpoint: str, available_now: bool = True):
    """Append abandoned adds to the Parquet table ``target``; returns the StreamingQuery."""
    writer = abandoned_adds(stream, shop).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
