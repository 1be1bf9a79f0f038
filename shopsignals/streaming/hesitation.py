"""Streaming session cutting with horizontal and vertical detection.

Spark groups the open hits of each (export file, member) into session windows, kept in its own state.  A window
closes when no hit can join it any more; its hits leave the state and are cut into sessions as in a batch run.
Sessions go on from the numbers that earlier micro-batches gave, which are kept in a small table.
Closed sessions and their horizontal detections are appended to tables.
Vertical detection compares with page baselines over the whole input and reads the closed sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small
from shopsignals.operators import hesitation as H
from shopsignals.operators.sessions import sessionize
from shopsignals.sources.hits import shop_hits
from shopsignals.streaming.tables import read_batches, write_batch

KEYS = ["src_file", "ShopId", "ShopMemberId"]
HIT = ["hit_seq", "EventTime", "SalePageId", "ProductCategory", "UTMSource", "UTMMedium"]
SESSION = (
    "src_file string, ShopId string, ShopMemberId string, session_id string, position int, SalePageId string, "
    "ProductCategory string, EventTime bigint, dwell_ms bigint"
)
NUMBERS = "src_file string, ShopId string, ShopMemberId string, sessions bigint"
DETECTION = "kind string, session_id string, SalePageId string, ShopMemberId string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def closed_hits(stream: DataFrame, mapping: DataFrame, shop: str, idle_minutes: float = 30, lateness: str = "4 days") -> DataFrame:
    """The mapped hits of every stretch without an idle gap that can no longer change."""
    hits = shop_hits(stream, shop).where("ShopMemberId is not null and EventTime is not null")
    # Hits on unmapped pages take no part in sessions, but they too show how far time has come.
    timed = hits.withColumn("at", F.timestamp_millis("EventTime")).withWatermark("at", lateness)
    mapped = timed.join(broadcast_if_small(mapping), "SalePageId")
    # A gap of just idle_minutes does not end a session.
    stretch = F.session_window("at", f"{int(idle_minutes * 60_000) + 1} milliseconds")
    grouped = mapped.groupBy(*KEYS, stretch).agg(F.collect_list(F.struct(*HIT)).alias("hits"))
    return grouped.select(*KEYS, F.inline("hits"))


def start_hesitation(stream: DataFrame, mapping: DataFrame, shop: str, target: str, checkpoint: str, available_now: bool = True, idle_minutes: float = 30):
    """Append closed sessions and their horizontal detections to tables under ``target``; returns the StreamingQuery."""
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/closed", batch_id)
        closed = batch.sparkSession.read.schema(batch.schema).parquet(f"{target}/closed/batch={batch_id}")
        first, last = closed.agg(F.min("src_file"), F.max("src_file")).first()
        if first is None:
            return
        # Sessions are numbered within an export file, so only numbers of this batch's files matter.
        numbers = read_batches(spark, f"{target}/numbers", NUMBERS, before=batch_id).where(F.col("src_file").between(first, last))
        earlier = numbers.groupBy(*KEYS).agg(F.max("sessions").alias("sessions"))
        write_batch(sessionize(closed, idle_minutes, earlier=earlier), f"{target}/sessions", batch_id)
        sessions = spark.read.schema(SESSION).parquet(f"{target}/sessions/batch={batch_id}")
        number = F.substring_index("session_id", "_s", -1).cast("long")
        write_batch(sessions.groupBy(*KEYS).agg(F.max(number).alias("sessions")).sort("src_file"), f"{target}/numbers", batch_id)
        found = H.detect_horizontal(H.horizontal_features(sessions))
        rows = found.select(F.lit("horizontal").alias("kind"), "session_id", F.lit(None).cast("string").alias("SalePageId"), "ShopMemberId")
        write_batch(rows, f"{target}/detections", batch_id)

    writer = closed_hits(stream, mapping, shop, idle_minutes).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(PROVIDER)
    # This state store keeps open hits on disk; a query keeps the store it starts with.
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def detections(spark: SparkSession, target: str) -> DataFrame:
    """Horizontal detections so far, and vertical ones with baselines over all closed sessions."""
    pages = H.vertical_features(read_batches(spark, f"{target}/sessions", SESSION))
    vertical = H.detect_vertical(pages, H.product_stay_baseline(pages))
    rows = vertical.select(F.lit("vertical").alias("kind"), "session_id", "SalePageId", "ShopMemberId")
    return read_batches(spark, f"{target}/detections", DETECTION).unionByName(rows)
