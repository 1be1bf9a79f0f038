"""The whole run for one shop: every stage's table written under one run folder.

Stages share their inputs through the run objects, so sessions, relations,
features and recommendations are computed once and read back by the stages
that follow.  The result lists each written table with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import context as C
from shopsignals.plans.context_jobs import ContextRun, prompts_for
from shopsignals.plans.serving import ServingRun
from shopsignals.plans.two_tower_jobs import train_recommender
from shopsignals.sources import read_table, storage
from shopsignals.sources.hits import write_clean_hits


def shop_signals_run(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Train anew, then write recommendations, offers made from them, prompts and every table they come from."""
    run = ServingRun(spark, data_dir, shop)
    recsys = run.recsys
    folder = f"{recsys.tables.folder}/published"
    written: list[tuple[str, int]] = []

    def publish(name: str, df: DataFrame) -> None:
        written.append((name, storage.replace_table(df, f"{folder}/{name}").count()))

    clean, quarantine = write_clean_hits(read_table(spark, data_dir, "behavior_hits"), recsys.shop, storage.table_location(spark, folder))
    written += [("clean_hits", clean.count()), ("hit_quarantine", quarantine.count())]
    publish("training", train_recommender(spark, data_dir, recsys.shop, recsys=recsys))
    offers = run.offers
    publish("horizontal_hesitation", offers.hesitation_run.horizontal)
    publish("vertical_hesitation", offers.hesitation_run.vertical)
    publish("cart_abandonment", offers.hesitation_run.abandoned)
    publish("hesitation_types", offers.types)
    publish("product_relations", offers.relations)
    publish("user_features", recsys.user_features)
    publish("product_features", recsys.product_features)
    publish("recommendations", run.recommendations)
    publish("bundle_recommendations", offers.bundles)
    publish("member_offers", offers.offers)
    context = ContextRun(spark, data_dir)
    publish("daily_context", context.context)
    publish("offer_prompts", prompts_for(offers, context))
    publish("generated_copy", C.generated_copy(read_table(spark, data_dir, "model_responses")))
    return spark.createDataFrame(written, "table_name string, rows bigint")
