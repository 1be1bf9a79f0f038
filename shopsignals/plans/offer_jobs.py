"""Offer jobs: catalogs over the relation table and bundles, and the member offer cascade."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import offers as O
from shopsignals.plans.hesitation_jobs import HesitationRun
from shopsignals.plans.recsys_jobs import RecsysRun, bundles
from shopsignals.plans.relation_jobs import RelationRun
from shopsignals.sources import resolve_shop


class OfferRun:
    """Relations, bundles and hesitation of one shop, and the offers built from them.

    Bundles expand ``recommendations``, or the most popular products when none are given.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, shop: str | None = None,
        recsys_run: RecsysRun | None = None, recommendations: DataFrame | None = None,
    ):
        self.spark = spark
        self.shop = resolve_shop(spark, data_dir, shop)
        self.relation_run = RelationRun(spark, data_dir, self.shop)
        self.recsys_run = recsys_run or RecsysRun(spark, data_dir, self.shop)
        self.recommendations = recommendations
        self.hesitation_run = HesitationRun(spark, data_dir, self.shop)

    @cached_property
    def relations(self) -> DataFrame:
        return self.relation_run.relations

    @cached_property
    def bundles(self) -> DataFrame:
        recommended = self.recsys_run.popular if self.recommendations is None else self.recommendations
        return self.recsys_run.tables.keep("bundles", bundles(recommended, self.relations))

    @cached_property
    def titles(self) -> DataFrame:
        return self.recsys_run.tables.keep("product_titles", O.product_titles(self.relations))

    @cached_property
    def prices(self) -> DataFrame:
        return self.recsys_run.tables.keep("product_prices", O.product_prices(self.relations))

    @cached_property
    def pages(self) -> DataFrame:
        return self.recsys_run.tables.keep("page_catalog", O.page_catalog(self.relations))

    @cached_property
    def fallback(self) -> DataFrame:
        return O.global_fallback_offer(self.pages, self.titles, self.prices)

    @cached_property
    def main_products(self) -> DataFrame:
        return O.member_main_products(self.bundles)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.recsys_run.tables.keep("product_catalog", O.recsys_product_catalog(self.bundles, self.titles))

    @cached_property
    def personal(self) -> DataFrame:
        return self.recsys_run.tables.keep("personal_offers", O.personal_offers(self.main_products, self.catalog, self.prices, self.bundles))

    @cached_property
    def types(self) -> DataFrame:
        return self.recsys_run.tables.keep("hesitation_types", self.hesitation_run.types)

    @cached_property
    def matched(self) -> DataFrame:
        return O.matched_offers(self.personal, self.types, O.page_products(self.relations))

    @cached_property
    def by_rule(self) -> DataFrame:
        return O.rule_offers(self.types, self.pages, self.prices)

    @cached_property
    def offers(self) -> DataFrame:
        return O.resolve_offers(
            self.recsys_run.user_features, self.types, self.matched, self.by_rule, self.personal, self.fallback
        )


PAGE_CATALOG_COLUMNS = ["SalePageId", "title", "ProductId", "price", "rule_count", "complements", "best_complement", "best_score"]


def product_titles(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One display title per product from the relation table."""
    return OfferRun(spark, data_dir, shop).titles


def product_prices(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One price per product from the relation table."""
    return OfferRun(spark, data_dir, shop).prices


def page_catalog(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Per target page: representative product and the complements of all its rules."""
    return OfferRun(spark, data_dir, shop).pages.select(*PAGE_CATALOG_COLUMNS)


def relation_catalog(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Per main product: deduplicated complements by score, their count and the best one."""
    return O.relation_catalog(OfferRun(spark, data_dir, shop).relations)


def global_fallback_offer(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """The single page offer used when nothing personal applies."""
    return OfferRun(spark, data_dir, shop).fallback


def member_main_products(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Each member's distinct recommended main products in recommendation order."""
    return OfferRun(spark, data_dir, shop).main_products


def recsys_product_catalog(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Recommended main products with bundle counts and best complement, in Traditional Chinese title order."""
    return OfferRun(spark, data_dir, shop).catalog


def personal_offers(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Offers for each member's recommended main products."""
    return OfferRun(spark, data_dir, shop).personal


def matched_offers(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Personal offers on pages the member hesitated over."""
    return OfferRun(spark, data_dir, shop).matched


def rule_offers(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Best complement of each hesitated page, one per distinct title."""
    return OfferRun(spark, data_dir, shop).by_rule


def member_offers(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One offer per member from the first non-empty tier of the cascade."""
    return OfferRun(spark, data_dir, shop).offers
