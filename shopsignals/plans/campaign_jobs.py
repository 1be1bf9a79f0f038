"""Campaign jobs: the list of members to message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators import campaigns
from shopsignals.plans.hesitation_jobs import HesitationRun
from shopsignals.sources import members, read_table, storage


def campaign_send_list(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Hesitating members to message now, each with the newest text; written as a table, beside the counts of those left out."""
    run = HesitationRun(spark, data_dir, shop)
    known = members.clean_members(read_table(spark, data_dir, "shop_members"), run.shop)
    rows = run.tables.keep("campaign_candidates", campaigns.candidates(run.types, known, read_table(spark, data_dir, "model_responses")))
    storage.replace_table(campaigns.left_out(rows), "campaign_left_out")
    return storage.replace_table(rows.where(F.col("reason").isNull()).drop("reason"), "campaign_send_list")
