"""Tables that streams write to, and the rows that end a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.sources import storage
from shopsignals.sources.tables import SCHEMAS

#: No shopper has this id; rows that end a stream carry it.
END = "(end of stream)"


def write_batch(batch: DataFrame, location: str, batch_id: int) -> None:
    """Write a micro-batch's rows into a folder of its own, so that a repeated batch replaces what it wrote before."""
    batch.write.mode("overwrite").parquet(f"{location}/batch={batch_id}")


def read_batches(spark: SparkSession, location: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, or those of micro-batches earlier than ``before``."""
    if not storage.exists(spark, location):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(location)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def closing_hits(hits: DataFrame, shop: str, days: int = 30) -> DataFrame:
    """Two hits, a cart add and its purchase, ``days`` after the latest of ``hits``.

    Streams hold back what later hits could still change.  When a source has ended, these hits
    move the watermark past everything that waits.
    """
    end = hits.agg((F.greatest(F.max("HitTime"), F.max("EventTime")) + F.lit(days * 86_400_000)).alias("end"), F.max("hit_seq").alias("last"))
    rows = end.select("end", F.posexplode(F.array(F.lit("add"), F.lit("purchase"))).alias("i", "Behavior"), "last")
    own = {
        "hit_seq": F.col("last") + F.col("i") + 1, "ShopId": F.lit(shop), "ShopMemberId": F.lit(END), "SalePageId": F.lit(END),
        "EventTime": F.col("end"), "HitTime": F.col("end"), "Behavior": F.col("Behavior"), "src_file": F.lit(END),
    }
    return rows.select(*[own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["behavior_hits"]])
