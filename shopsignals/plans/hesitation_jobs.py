"""Hesitation detection jobs for one shop.

``HesitationRun`` reads the hit export and category map once, cuts sessions
once and derives every hesitation output from that shared cut: horizontal
(style), vertical (spec), cart abandonment (price), the per-member type, and
row counts per stage.  The module-level functions are the published jobs;
each takes a Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators import hesitation as H
from shopsignals.operators.sessions import mapped_hits, member_sessions as session_rows, sessionize
from shopsignals.sources import read_table, resolve_shop, storage
from shopsignals.sources.catalog import category_map as build_category_map
from shopsignals.sources.hits import shop_hits


class HesitationRun:
    """All hesitation outputs of one shop over the whole hit table."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        shop: str | None = None,
        idle_minutes: float = 30,
        min_samples: int = 5,
        window_ms: int = 86_400_000,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.shop = resolve_shop(spark, data_dir, shop)
        self.idle_minutes = idle_minutes
        self.min_samples = min_samples
        self.window_ms = window_ms
        self.raw_hits = read_table(spark, data_dir, "behavior_hits")
        self.raw_categories = read_table(spark, data_dir, "page_categories")
        self.tables = storage.RunTables(spark, "hesitation")

    @cached_property
    def category_map(self) -> DataFrame:
        return build_category_map(self.raw_categories, self.shop)

    @cached_property
    def sessions(self) -> DataFrame:
        # Cutting reads the hits twice, so they are cleaned and mapped once beforehand.
        mapped = self.tables.keep("mapped_hits", mapped_hits(self.raw_hits, self.category_map, self.shop).drop("HitTime"))
        # One durable cut feeds both detectors; retries restart from it.
        return self.tables.keep("sessions", sessionize(mapped, idle_minutes=self.idle_minutes))

    @cached_property
    def horizontal_features(self) -> DataFrame:
        return H.horizontal_features(self.sessions)

    @cached_property
    def horizontal(self) -> DataFrame:
        return self.tables.keep("horizontal", H.detect_horizontal(self.horizontal_features))

    @cached_property
    def vertical_features(self) -> DataFrame:
        # The baseline and the detector both read them.
        return self.tables.keep("vertical_features", H.vertical_features(self.sessions))

    @cached_property
    def baseline(self) -> DataFrame:
        return self.tables.keep("stay_baseline", H.product_stay_baseline(self.vertical_features, self.min_samples))

    @cached_property
    def vertical(self) -> DataFrame:
        return self.tables.keep("vertical", H.detect_vertical(self.vertical_features, self.baseline))

    @cached_property
    def cart_events(self) -> DataFrame:
        return self.tables.keep("cart_events", H.cart_events(self.raw_hits, self.shop))

    @cached_property
    def abandoned(self) -> DataFrame:
        return self.tables.keep("abandoned", H.detect_cart_abandonment(self.cart_events, self.window_ms))

    @cached_property
    def types(self) -> DataFrame:
        return H.classify_hesitation(self.horizontal, self.abandoned, self.vertical)

    def stage_counts(self) -> DataFrame:
        """Rows at each stage; ``value`` carries the overall average stay on the sessions row."""
        # Two counts and the detector read these features, which other outputs need only once.
        self.horizontal_features = self.tables.keep("horizontal_features", self.horizontal_features)
        read = shop_hits(self.raw_hits, self.shop).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("hits_read").alias("stage"), "rows", F.lit(None).cast("double").alias("value")
        )
        usable = self.sessions.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("hits_usable").alias("stage"), "rows", F.lit(None).cast("double").alias("value")
        )
        sessions = H.overall_average_stay(self.horizontal_features).select(
            F.lit("sessions").alias("stage"), F.col("sessions").alias("rows"), F.col("overall_average_stay").alias("value")
        )

        def count(name: str, df: DataFrame) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("stage"), "rows", F.lit(None).cast("double").alias("value")
            )

        parts = [
            read,
            usable,
            sessions,
            count("horizontal_features", self.horizontal_features),
            count("horizontal_detected", self.horizontal),
            count("vertical_features", self.vertical_features),
            count("vertical_detected", self.vertical),
            count("cart_adds", self.cart_events.where(F.col("is_add") == 1)),
            count("cart_abandoned", self.abandoned),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def category_map(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One category per product page of the shop, first map line wins."""
    shop = resolve_shop(spark, data_dir, shop)
    return build_category_map(read_table(spark, data_dir, "page_categories"), shop)


def member_sessions(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Each clean mapped hit with its session id, position and dwell."""
    return session_rows(HesitationRun(spark, data_dir, shop).sessions)


def horizontal_hesitation(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Style hesitation: sessions comparing many pages of one category; written as a table."""
    run = HesitationRun(spark, data_dir, shop)
    return storage.replace_table(run.horizontal, "horizontal_hesitation")


def vertical_hesitation(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Spec hesitation: session-page pairs with long or repeated stays; written as a table."""
    run = HesitationRun(spark, data_dir, shop)
    return storage.replace_table(run.vertical.select(*H.VERTICAL_COLUMNS), "vertical_hesitation")


def cart_abandonment(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Price hesitation: cart adds not bought within 24 hours; written as a table."""
    run = HesitationRun(spark, data_dir, shop)
    return storage.replace_table(run.abandoned, "cart_abandonment")


def overall_average_stay(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Shop-wide mean of per-session mean dwell, and the number of sessions."""
    return H.overall_average_stay(HesitationRun(spark, data_dir, shop).horizontal_features)


def product_stay_baseline(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Per page: mean in-session stay, for pages seen in at least five session-page rows."""
    return HesitationRun(spark, data_dir, shop).baseline.select("SalePageId", "avg_product_stay", "sample_count")


def hesitation_types(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One hesitation type per member (style over price over spec) and its pages."""
    return HesitationRun(spark, data_dir, shop).types


def hesitation_run_counts(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Row counts per stage of a hesitation run."""
    return HesitationRun(spark, data_dir, shop).stage_counts()
