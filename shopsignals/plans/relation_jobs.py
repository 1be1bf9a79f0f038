"""Product relation mining jobs for one shop.

``RelationRun`` goes from order lines to the scored relation table: rule
lines, the time-ordered training part, baskets, the top-product restriction,
pair rules, catalog enrichment and the three filters.  Every intermediate is
also a published job so each stage can be audited.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators import baskets as B
from shopsignals.operators import relations as R
from shopsignals.operators.itemsets import closed_itemsets
from shopsignals.sources import read_table, resolve_shop, storage
from shopsignals.sources.catalog import page_directory as build_page_directory
from shopsignals.sources.orders import rule_lines as build_rule_lines


class RelationRun:
    """Relation mining over the whole order history of one shop."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        shop: str | None = None,
        fraction: float = 0.8,
        top_n: int = 500,
        min_support: float = 0.001,
        min_lift: float = 1.0,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.shop = resolve_shop(spark, data_dir, shop)
        self.fraction = fraction
        self.top_n = top_n
        self.min_support = min_support
        self.min_lift = min_lift
        self.raw_orders = read_table(spark, data_dir, "order_lines")
        self.raw_pages = read_table(spark, data_dir, "sale_pages")
        self.tables = storage.RunTables(spark, "relations")

    @cached_property
    def rule_lines(self) -> DataFrame:
        return self.tables.keep("rule_lines", build_rule_lines(self.raw_orders, self.shop))

    @cached_property
    def _flagged(self) -> tuple[DataFrame, int, int]:
        flagged, n, m = B.training_lines(self.rule_lines, self.fraction)
        return self.tables.keep("flagged_lines", flagged), n, m

    @property
    def flagged_lines(self) -> DataFrame:
        return self._flagged[0]

    @property
    def training_lines(self) -> DataFrame:
        return self.flagged_lines.where(F.col("train"))

    @cached_property
    def split_time(self):
        return B.split_time(self.flagged_lines).collect()[0]["split_time"]

    @cached_property
    def baskets(self) -> DataFrame:
        return B.build_baskets(self.training_lines)

    @cached_property
    def restricted(self) -> DataFrame:
        return self.tables.keep("restricted_baskets", B.restrict_baskets(self.baskets, self.top_n))

    @cached_property
    def pair_rules(self) -> DataFrame:
        return B.pair_rules(self.restricted, self.min_support, self.min_lift)

    @cached_property
    def directory(self) -> DataFrame:
        return build_page_directory(self.raw_pages, self.shop)

    @cached_property
    def skus(self) -> DataFrame:
        return R.sku_dimension(B.sku_first_page(self.rule_lines), B.sku_modal_price(self.rule_lines), self.directory)

    @cached_property
    def enriched(self) -> DataFrame:
        return R.enrich_rules(self.pair_rules, self.skus)

    @cached_property
    def after_same_page(self) -> DataFrame:
        return R.drop_same_page(self.enriched)

    @cached_property
    def after_gift(self) -> DataFrame:
        return R.drop_gift_rules(self.after_same_page)

    @cached_property
    def relations(self) -> DataFrame:
        return self.tables.keep("relations", R.score_rules(R.drop_free_complements(self.after_gift)))

    def stage_counts(self, relations: DataFrame | None = None) -> DataFrame:
        rel = relations if relations is not None else self.relations
        stages = [
            ("rule_lines", self._flagged[1]),
            ("training_lines", self._flagged[2]),
            ("baskets", self.baskets.count()),
            ("restricted_baskets", self.restricted.count()),
            ("pair_rules", self.pair_rules.count()),
            ("after_same_page", self.after_same_page.count()),
            ("after_gift", self.after_gift.count()),
            ("after_free_complement", rel.count()),
        ]
        return self.spark.createDataFrame(stages, "stage string, rows bigint")


def training_baskets(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Baskets of the earliest 80% of finished lines, with the split time on every row."""
    run = RelationRun(spark, data_dir, shop)
    st = run.split_time
    return run.baskets.select(
        "TradesGroupCode", "skus", "lines", F.lit(st).cast("timestamp_ntz").alias("split_time")
    )


def top_product_baskets(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Training baskets restricted to the 500 most frequent SKUs."""
    return RelationRun(spark, data_dir, shop).restricted


def pair_rules(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One-to-one rules with support, confidence and lift, before catalog filters."""
    return RelationRun(spark, data_dir, shop).pair_rules


def frequent_itemsets(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Closed frequent SKU sets of every size in the restricted baskets; together they tell the count of every frequent set."""
    run = RelationRun(spark, data_dir, shop)
    return closed_itemsets(run.restricted, run.min_support)


def sku_first_page(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Each SKU's first page in export order."""
    return B.sku_first_page(RelationRun(spark, data_dir, shop).rule_lines)


def sku_modal_price(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Each SKU's most common unit price."""
    return B.sku_modal_price(RelationRun(spark, data_dir, shop).rule_lines)


def product_relations(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """The scored, filtered relation table, written as a replaced table."""
    return storage.replace_table(RelationRun(spark, data_dir, shop).relations, "product_relations")


def top_complements(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Three best complements per target SKU by confidence."""
    return B.top_complements(RelationRun(spark, data_dir, shop).relations, "confidence", 3)


def rule_coverage(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Audit of the relation table's SKU coverage and page overlaps."""
    return R.rule_coverage(RelationRun(spark, data_dir, shop).relations)


def relation_stage_counts(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Row counts at each stage of relation mining."""
    return RelationRun(spark, data_dir, shop).stage_counts()


def page_directory(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One current title and description per product page (all shops when ``shop`` is null)."""
    return build_page_directory(read_table(spark, data_dir, "sale_pages"), shop)
