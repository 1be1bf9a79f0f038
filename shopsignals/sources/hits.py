"""Clickstream hits: normalisation, cleaning with quarantine, and file audit.

A hit row is usable when its shop matches, it names a member and it has an
event time.  Copies of a re-sent hit share ``hit_seq`` and are exact, so one
copy is kept.  Everything else goes to a quarantine table with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id, clean_page_id, lower_trim
from shopsignals.functions.time import utc_day, utc_timestamp
from shopsignals.sources import storage

CLEAN_HIT_COLUMNS = [
    "hit_seq", "ShopId", "ShopMemberId", "event_time", "hit_time", "behavior", "SalePageId",
    "UTMSource", "UTMMedium", "UnitPrice", "Qty", "TotalSalesAmount", "src_file",
]

#: Tasks that the hits of one day are dealt to, and so the files of a day in the clean table; rejected hits without a time go to more.
DAY_SHARES = 4
TIMELESS_SHARES = 1024


def _finite(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def shop_prefilter(df: DataFrame, shop: str | None) -> DataFrame:
    """Cheap superset filter that Parquet can evaluate before the exact trimmed test."""
    if shop is None:
        return df
    return df.where(F.col("ShopId").contains(shop))


def normalize_hits(raw: DataFrame) -> DataFrame:
    """Trim ids and labels, strip ``.0`` from pages, lower-case behaviour, null out NaN.

    The raw ``Behavior`` text is kept as ``behavior_text`` beside the
    normalised ``behavior`` because behaviour counting for features is case-
    and space-sensitive.
    """
    return raw.select(
        "hit_seq",
        clean_id("ShopId").alias("ShopId"),
        clean_id("ShopMemberId").alias("ShopMemberId"),
        "EventTime",
        "HitTime",
        F.col("Behavior").alias("behavior_text"),
        lower_trim("Behavior").alias("behavior"),
        clean_page_id("SalePageId").alias("SalePageId"),
        clean_id("UTMSource").alias("UTMSource"),
        clean_id("UTMMedium").alias("UTMMedium"),
        _finite("UnitPrice").alias("UnitPrice"),
        _finite("Qty").alias("Qty"),
        _finite("TotalSalesAmount").alias("TotalSalesAmount"),
        "src_file",
    )


def usable_hit(shop: str | None) -> Column:
    """A hit of the shop (any shop when null) with a member and an event time."""
    cond = F.col("ShopMemberId").isNotNull() & F.col("EventTime").isNotNull()
    if shop is not None:
        cond = cond & (F.col("ShopId") == F.lit(shop))
    else:
        cond = cond & F.col("ShopId").isNotNull()
    return cond


def shop_hits(raw: DataFrame, shop: str | None) -> DataFrame:
    """Normalised hits of one shop (all shops when null), copies not yet removed."""
    hits = normalize_hits(shop_prefilter(raw, shop))
    if shop is not None:
        hits = hits.where(F.col("ShopId") == F.lit(shop))
    return hits


def check_hits(raw: DataFrame, shop: str | None = None) -> DataFrame:
    """Every raw row with its UTC ``event_date`` and ``reason`` null when usable, else why it is rejected.

    Copies of a hit are exact, so one shuffle by day and ``hit_seq`` brings them together and leaves
    each day in few tasks; the first copy keeps the row's own verdict and later copies are ``repeated``.
    """
    hits = normalize_hits(raw).withColumn("event_date", utc_day("EventTime"))
    shares = F.when(F.col("event_date").isNull(), TIMELESS_SHARES).otherwise(DAY_SHARES)
    hits = hits.withColumn("_share", F.pmod(F.xxhash64("hit_seq"), shares)).repartition("event_date", "_share")
    copy_no = F.row_number().over(Window.partitionBy("event_date", "_share", "hit_seq").orderBy("src_file", "HitTime"))
    if shop is None:
        wrong_shop = F.col("ShopId").isNull()
    else:
        wrong_shop = F.col("ShopId").isNull() | (F.col("ShopId") != F.lit(shop))
    reason = (
        F.when(F.col("_copy") > 1, F.lit("repeated"))
        .when(wrong_shop, F.lit("other_shop"))
        .when(F.col("ShopMemberId").isNull(), F.lit("no_member"))
        .when(F.col("EventTime").isNull(), F.lit("no_event_time"))
    )
    return hits.withColumn("_copy", copy_no).withColumn("reason", reason).drop("_copy", "_share")


def to_clean_hit_columns(df: DataFrame, *more: str) -> DataFrame:
    return df.select(
        "hit_seq", "ShopId", "ShopMemberId",
        utc_timestamp("EventTime").alias("event_time"),
        utc_timestamp("HitTime").alias("hit_time"),
        "behavior", "SalePageId", "UTMSource", "UTMMedium", "UnitPrice", "Qty", "TotalSalesAmount", "src_file", *more,
    )


def clean_hits(raw: DataFrame, shop: str | None = None) -> DataFrame:
    """One row per distinct usable ``hit_seq`` with typed times (no write)."""
    hits = normalize_hits(shop_prefilter(raw, shop)).where(usable_hit(shop)).dropDuplicates(["hit_seq"])
    return to_clean_hit_columns(hits)


def write_clean_hits(raw: DataFrame, shop: str | None = None, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write clean hits partitioned by UTC event date and the quarantine with reasons.

    Both tables are replaced on a rerun.  Returns the two tables as read back.
    """
    checked = check_hits(raw, shop).persist()
    try:
        usable = checked.where(F.col("reason").isNull())
        clean = to_clean_hit_columns(usable, "event_date")
        clean_back = storage.replace_table(clean, "clean_hits", partition_by=["event_date"], root=root)
        quarantine = checked.where(F.col("reason").isNotNull()).drop("event_date")
        quarantine_back = storage.replace_table(quarantine, "hit_quarantine", root=root)
    finally:
        checked.unpersist()
    return clean_back.select(*CLEAN_HIT_COLUMNS), quarantine_back


def hit_file_audit(raw: DataFrame) -> DataFrame:
    """Per export file: rows, repeated sends and rows lacking member, time or page."""
    blank_member = clean_id("ShopMemberId").isNull()
    blank_page = clean_id("SalePageId").isNull()
    late = (F.col("HitTime") - F.col("EventTime")) > 3_600_000
    return raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("hit_seq")).alias("repeats"),
        F.count_if(blank_member).alias("no_member"),
        F.count_if(F.col("EventTime").isNull()).alias("no_event_time"),
        F.count_if(blank_page).alias("no_page"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.min("HitTime").alias("first_hit"),
        F.max("HitTime").alias("last_hit"),
    )
