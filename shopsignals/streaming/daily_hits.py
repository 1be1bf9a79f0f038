"""Streaming hit counts per shop, UTC event day and behaviour.

Copies of a hit are dropped by Spark's streaming deduplication within a
watermark on arrival time.  Each micro-batch appends its counts, and day totals are their
sums, so they follow late hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id, lower_trim
from shopsignals.functions.time import utc_day
from shopsignals.streaming.tables import read_batches, write_batch

TOTALS_SCHEMA = "ShopId string, day date, behavior string, hits bigint"


def daily_hit_rows(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Deduplicated (ShopId, day, behavior) rows of a hit stream."""
    rows = stream.select(
        "hit_seq",
        clean_id("ShopId").alias("ShopId"),
        "EventTime",
        F.coalesce(F.nullif(lower_trim("Behavior"), F.lit("")), F.lit("unknown")).alias("behavior"),
        F.timestamp_millis(F.coalesce("HitTime", "EventTime")).alias("arrival"),
    ).where(F.col("ShopId").isNotNull() & F.col("EventTime").isNotNull())
    deduped = rows.withWatermark("arrival", lateness).dropDuplicatesWithinWatermark(["hit_seq"])
    return deduped.select("ShopId", utc_day("EventTime").alias("day"), "behavior")


def start_daily_hits(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the query that appends hit counts to ``target``; returns the StreamingQuery."""

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("ShopId", "day", "behavior").agg(F.count(F.lit(1)).alias("hits"))
        write_batch(counts, target, batch_id)

    writer = daily_hit_rows(stream).writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """Hits per shop, day and behaviour so far."""
    counts = read_batches(spark, target, TOTALS_SCHEMA)
    return counts.groupBy("ShopId", "day", "behavior").agg(F.sum("hits").alias("hits"))
