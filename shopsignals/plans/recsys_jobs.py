"""Recommender jobs for one shop: features, interactions, baselines, ALS, metrics and bundles.

``RecsysRun`` holds the shared inputs of one run: the shop's clean order
lines split at the 80% time quantile, its members, its hits and its page
directory.  Everything downstream is derived from those, lazily.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.time import micros_to_ntz, ntz_micros
from shopsignals.operators import evaluate as E
from shopsignals.operators import features as Fe
from shopsignals.operators import recommend as R
from shopsignals.operators import sampling as S
from shopsignals.operators.baskets import top_complements
from shopsignals.operators.splits import quantile_time_split
from shopsignals.sources import read_table, resolve_shop, storage
from shopsignals.sources.catalog import page_directory
from shopsignals.sources.hits import shop_hits
from shopsignals.sources.members import clean_members
from shopsignals.sources.orders import clean_order_lines


class RecsysRun:
    """Shared inputs and derived tables of one recommender run."""

    def __init__(self, spark: SparkSession, data_dir: str, shop: str | None = None, k: int = 10, seed: int = 42):
        self.spark = spark
        self.data_dir = data_dir
        self.shop = resolve_shop(spark, data_dir, shop)
        self.k = k
        self.seed = seed
        self.raw_orders = read_table(spark, data_dir, "order_lines")
        self.raw_members = read_table(spark, data_dir, "shop_members")
        self.raw_hits = read_table(spark, data_dir, "behavior_hits")
        self.raw_pages = read_table(spark, data_dir, "sale_pages")
        self.tables = storage.RunTables(spark, "recsys")

    @cached_property
    def lines(self) -> DataFrame:
        return clean_order_lines(self.raw_orders, self.shop)

    @cached_property
    def split_lines(self) -> DataFrame:
        return self.tables.keep("split_lines", quantile_time_split(self.tables.keep("lines", self.lines)))

    @property
    def train_lines(self) -> DataFrame:
        return self.split_lines.where(F.col("split") == "train")

    @property
    def test_lines(self) -> DataFrame:
        return self.split_lines.where(F.col("split") == "test")

    @cached_property
    def cutoff_micros(self) -> int | None:
        """The time that parts training lines from test lines."""
        return self.split_lines.agg(F.max(ntz_micros("cutoff"))).collect()[0][0]

    @cached_property
    def as_of_micros(self) -> int | None:
        row = self.train_lines.agg(F.max(ntz_micros("order_time")).alias("m")).collect()[0]
        return row["m"]

    @property
    def as_of(self):
        return micros_to_ntz(F.lit(self.as_of_micros))

    @cached_property
    def members(self) -> DataFrame:
        return clean_members(self.raw_members, self.shop)

    @cached_property
    def hits(self) -> DataFrame:
        h = shop_hits(self.raw_hits, self.shop).where(F.col("ShopMemberId").isNotNull())
        # Dealt by member and hit, so that the hits of a busy member spread over all tasks, and before any are
        # sorted, so that no task sorts all that it has read.
        return h.repartition("hit_seq", "ShopMemberId").dropDuplicates(["hit_seq", "ShopMemberId"])

    @cached_property
    def directory(self) -> DataFrame:
        return page_directory(self.raw_pages, self.shop)

    @cached_property
    def user_features(self) -> DataFrame:
        feats = Fe.user_features(self.members, self.train_lines, self.hits, self.as_of).select(*Fe.USER_COLUMNS)
        return self.tables.keep("user_features", feats)

    @cached_property
    def product_features(self) -> DataFrame:
        return self.tables.keep("product_features", Fe.product_features(self.train_lines, self.directory))

    @cached_property
    def positives(self) -> DataFrame:
        return self.tables.keep("positives", S.positive_interactions(self.train_lines))

    @cached_property
    def negatives(self) -> DataFrame:
        return S.negative_samples(self.positives, self.product_features.select("ProductId"), 4, self.seed)

    @cached_property
    def user_index(self) -> DataFrame:
        return S.dense_index(self.user_features, "ShopMemberId", "user_index")

    @cached_property
    def item_index(self) -> DataFrame:
        return S.dense_index(self.product_features, "ProductId", "item_index")

    @property
    def bought(self) -> DataFrame:
        return self.positives.select("ShopMemberId", "ProductId")

    @cached_property
    def popular(self) -> DataFrame:
        return self.tables.keep("popular", R.recommend_popular(self.user_features, self.product_features, self.bought, self.k))

    @cached_property
    def random(self) -> DataFrame:
        return R.recommend_random(self.user_features, self.product_features, self.bought, self.k, self.seed)

    @property
    def truth(self) -> DataFrame:
        return self.test_lines.select("ShopMemberId", "ProductId").distinct()

    def metrics(self, recs: DataFrame) -> DataFrame:
        return E.ranking_metrics(recs, self.truth, self.k)

    @cached_property
    def als_vectors(self) -> tuple[DataFrame, DataFrame]:
        return R.train_als(self.positives, self.user_index, self.item_index, seed=self.seed)

    @cached_property
    def als(self) -> DataFrame:
        users, items = self.als_vectors
        return R.recommend_top_k(users, items, self.bought, self.k)


def user_features(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One feature row per member, written as a table and read back."""
    return storage.replace_table(RecsysRun(spark, data_dir, shop).user_features, "user_features")


def member_universe(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Every member to serve: the member table plus buyers missing from it."""
    run = RecsysRun(spark, data_dir, shop)
    return Fe.member_universe(run.members, run.lines)


def rfm_summary(spark: SparkSession, data_dir: str, shop: str | None = None, as_of=None) -> DataFrame:
    """Recency, frequency and spend per buying member as of the latest order."""
    run = RecsysRun(spark, data_dir, shop)
    if as_of is None:
        latest = run.lines.agg(F.max(ntz_micros("order_time")).alias("m")).collect()[0]["m"]
        cut = micros_to_ntz(F.lit(latest))
    else:
        cut = F.lit(as_of).cast("timestamp_ntz")
    return Fe.rfm(run.lines, cut)


def behavior_funnel(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Per member behaviour counts and step conversion rates."""
    return Fe.behavior_funnel(RecsysRun(spark, data_dir, shop).hits)


def product_features(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One row per SKU ordered in training; written with its text vectors."""
    run = RecsysRun(spark, data_dir, shop)
    feats = run.product_features
    vectors = Fe.tfidf_vectors(feats.select("ProductId", "text"))
    written = storage.replace_table(feats.join(vectors, "ProductId", "left"), "product_features")
    return written.select("ProductId", "purchase_count", "avg_price", "SalePageId", "text")


def tfidf_vectors(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """TF-IDF text vectors of product page text, 384 wide."""
    return Fe.tfidf_vectors(RecsysRun(spark, data_dir, shop).product_features.select("ProductId", "text"))


def text_embeddings(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Sentence-encoder vectors of product page text (hashed n-gram encoder by default)."""
    return Fe.embed_text(RecsysRun(spark, data_dir, shop).product_features.select("ProductId", "text"))


def positive_interactions(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Distinct member and product pairs bought in training, label 1."""
    return RecsysRun(spark, data_dir, shop).positives


def negative_samples(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Four seeded unbought catalog SKUs per positive, label 0."""
    return RecsysRun(spark, data_dir, shop).negatives


def category_encoding(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Integer codes of gender and card level, 'UNK' as 0."""
    return Fe.encode_categories(RecsysRun(spark, data_dir, shop).user_features)


def feature_standardization(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Mean and population deviation of each numeric member and product feature."""
    run = RecsysRun(spark, data_dir, shop)
    u = Fe.standardization_stats(run.user_features, Fe.USER_NUMERIC, "user_features")
    p = Fe.standardization_stats(run.product_features, Fe.PRODUCT_NUMERIC, "product_features")
    return u.unionByName(p)


def interaction_index(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Labelled interactions with dense member and product ids; id tables are stored."""
    run = RecsysRun(spark, data_dir, shop)
    users = storage.replace_table(run.user_index, "user_index")
    items = storage.replace_table(run.item_index, "item_index")
    inter = run.positives.unionByName(run.negatives)
    return inter.join(users, "ShopMemberId").join(items, "ProductId").select(
        "ShopMemberId", "ProductId", "user_index", "item_index", "label"
    )


def popular_recommendations(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Most-bought unbought products per member (popularity baseline)."""
    return RecsysRun(spark, data_dir, shop).popular


def random_recommendations(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Seeded random unbought products per member (random baseline)."""
    return RecsysRun(spark, data_dir, shop).random


def ranking_metrics(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Hit rate, precision, recall and NDCG at 10 of the popularity baseline."""
    run = RecsysRun(spark, data_dir, shop)
    return run.metrics(run.popular)


def baseline_evaluation(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Popular and random baselines side by side; also written as a JSON report."""
    run = RecsysRun(spark, data_dir, shop)
    out = (
        run.metrics(run.popular).select(F.lit("Popular").alias("model"), "metric", "k", "value")
        .unionByName(run.metrics(run.random).select(F.lit("Random").alias("model"), "metric", "k", "value"))
    )
    storage.write_json_report(out, "baseline_evaluation")
    return out


def bundle_recommendations(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Each recommended product with its top three complements; written as a table."""
    from shopsignals.plans.relation_jobs import RelationRun

    run = RecsysRun(spark, data_dir, shop)
    relations = RelationRun(spark, data_dir, run.shop).relations
    return storage.replace_table(bundles(run.popular, relations), "bundle_recommendations")


def bundles(recs: DataFrame, relations: DataFrame, by: str = "confidence", n: int = 3) -> DataFrame:
    """Expand recommendations into (main, complement) bundles; recommendations without rules drop out."""
    from shopsignals.functions.joins import broadcast_if_small

    top = top_complements(relations, by, n).select(
        F.col("target_product_id").alias("ProductId"),
        F.col("complementary_product_id").alias("BundleProduct"),
        F.col("rank").alias("complement_rank"),
        F.col("lift").alias("Lift"),
        F.col("confidence").alias("Confidence"),
    )
    return recs.join(broadcast_if_small(top), "ProductId").select(
        "ShopMemberId",
        F.col("ProductId").alias("MainProduct"),
        "BundleProduct",
        F.col("RecommendRank").alias("rank"),
        F.col("complement_rank").cast("int").alias("complement_rank"),
        F.col("Score").alias("RecommendationScore"),
        "Lift",
        "Confidence",
    )


def als_recommendations(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Implicit ALS (rank 64, 20 iterations, reg 0.01, seed 42) top-10 unbought products."""
    return RecsysRun(spark, data_dir, shop).als
