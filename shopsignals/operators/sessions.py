"""Browsing sessions cut from mapped hits.

A member's hits in one export file, in event-time order, start a new session
at the first hit, after an idle gap strictly over ``idle_minutes``, when the
UTC date changes, or when the campaign source or medium changes (null equals
empty).  Dwell is the time to the session's next hit, capped.

Hits are dealt by (file, shop, member) and hour of event time, so no task holds
all hits of a busy member.  Each bucket is cut on its own and summed up in one row: its first
and last hit, its sessions, and the hits of its last session.  A scan over these few rows
carries the last hit, the session number and the position on into the next bucket.  Copies of a hit are
exact, so they fall into one bucket and are removed there instead of with a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small
from shopsignals.functions.time import MS_PER_DAY
from shopsignals.sources.hits import shop_hits

SESSION_COLUMNS = [
    "hit_seq", "ShopMemberId", "session_id", "position", "SalePageId", "ProductCategory", "EventTime", "dwell",
]


def mapped_hits(raw_hits: DataFrame, mapping: DataFrame, shop: str) -> DataFrame:
    """Usable hits of the shop whose page maps to a category (the hit's own code is ignored).

    Mapping runs before sessions are cut, so unmapped hits do not count toward
    gaps or dwell.
    """
    hits = shop_hits(raw_hits, shop).where(F.col("ShopMemberId").isNotNull() & F.col("EventTime").isNotNull())
    hits = hits.select(
        "hit_seq", "ShopId", "ShopMemberId", "EventTime", "HitTime", "SalePageId", "UTMSource", "UTMMedium",
        "src_file",
    )
    return hits.join(broadcast_if_small(mapping), "SalePageId", "inner")


def sessionize(
    mapped: DataFrame,
    idle_minutes: float = 30,
    dwell_cap_seconds: int = 1800,
    per_file: bool = True,
    bucket_minutes: int = 60,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Number sessions per (file,) shop and member; add position and dwell.

    ``earlier``, when given, has the number of ``sessions`` that each of these already had before the first of these hits.

    The result does not depend on ``bucket_minutes``, which bounds the hits of one member in one task.
    """
    keys = ["src_file", "ShopId", "ShopMemberId"] if per_file else ["ShopId", "ShopMemberId"]
    idle_ms = int(idle_minutes * 60_000)
    cap_ms = int(dwell_cap_seconds * 1000)

    def starts(hit: Column, before: Column) -> Column:
        """Whether a hit opens a session, given the member's hit before it (null if none)."""
        return (
            before.isNull()
            | (hit["time"] - before["time"] > idle_ms)
            | (F.floor(hit["time"] / MS_PER_DAY) != F.floor(before["time"] / MS_PER_DAY))
            | (hit["source"] != before["source"])
            | (hit["medium"] != before["medium"])
        )

    hit = F.struct(
        F.col("EventTime").alias("time"),
        F.coalesce("UTMSource", F.lit("")).alias("source"),
        F.coalesce("UTMMedium", F.lit("")).alias("medium"),
    )
    bucketed = mapped.withColumn("_bucket", F.floor(F.col("EventTime") / (bucket_minutes * 60_000))).withColumn("_hit", hit)
    # The number leads, as rows are sorted much faster by a number than by ids that start alike.
    inside = ["_group", *keys, "_bucket"]
    bucketed = bucketed.withColumn("_group", F.xxhash64(*keys, "_bucket"))
    others = F.struct(*[c for c in bucketed.columns if c not in (*inside, "hit_seq")])
    parts = bucketed.repartition(*inside).groupBy(*inside, "hit_seq").agg(F.first(others).alias("_row")).select(*inside, "hit_seq", "_row.*")
    w = Window.partitionBy(*inside).orderBy("EventTime", "hit_seq")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = parts.select("*", F.lag("_hit").over(w).alias("_before"), F.lead("_hit").over(w).alias("_after"), F.row_number().over(w).alias("_rn"))
    s = s.withColumn("_new", F.col("_before").isNotNull() & starts(F.col("_hit"), F.col("_before")))
    s = s.withColumn("_n", F.count_if("_new").over(running)).withColumn("_start", F.max(F.when(F.col("_new"), F.col("_rn"))).over(running))

    buckets = s.groupBy(*inside).agg(
        F.min_by("_hit", "_rn").alias("first"),
        F.max_by("_hit", "_rn").alias("last"),
        F.max("_n").alias("inner"),
        (F.count(F.lit(1)) - F.coalesce(F.max("_start") - 1, F.lit(0))).alias("tail"),
    )
    order = Window.partitionBy(*keys).orderBy("_bucket")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("_next", F.lead("first").over(order)).withColumn("_opens", starts(F.col("first"), F.lag("last").over(order)))
    buckets = buckets.withColumn("_base", F.sum(F.col("inner") + F.col("_opens").cast("int")).over(so_far) - F.col("inner"))
    # Buckets that only go on with an open session add their hits to its length.
    buckets = buckets.withColumn("_span", F.count_if(F.col("_opens") | (F.col("inner") > 0)).over(so_far))
    length = F.sum("tail").over(Window.partitionBy(*keys, "_span").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets = buckets.withColumn("_length", length)
    carried = F.when(F.col("_opens"), F.lit(0)).otherwise(F.lag("_length").over(order))
    buckets = buckets.select(*inside, "_next", "_base", carried.alias("_carried"))
    if earlier is not None:
        buckets = buckets.join(earlier, keys, "left").withColumn("_base", F.col("_base") + F.coalesce("sessions", F.lit(0))).drop("sessions")

    s = s.join(buckets, inside)
    after = F.coalesce("_after", "_next")
    gap = after["time"] - F.col("EventTime")
    dwell_ms = F.when(after.isNotNull() & ~starts(after, F.col("_hit")), F.least(gap, F.lit(cap_ms)))
    prefix = F.concat_ws("::", *[F.col(k) for k in keys])
    return s.select(
        *keys,
        "hit_seq",
        F.concat(prefix, F.lit("_s"), (F.col("_base") + F.col("_n")).cast("string")).alias("session_id"),
        F.coalesce(F.col("_rn") - F.col("_start") + 1, F.col("_carried") + F.col("_rn")).cast("int").alias("position"),
        "SalePageId",
        "ProductCategory",
        "EventTime",
        dwell_ms.cast("long").alias("dwell_ms"),
        (dwell_ms / 1000.0).alias("dwell"),
    )


def member_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows as published: one per clean mapped hit."""
    return sessions.select(*SESSION_COLUMNS)
