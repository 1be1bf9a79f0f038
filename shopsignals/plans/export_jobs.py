"""Reports made straight from a shop's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.sources import storage
from shopsignals.sources.catalog import page_directory
from shopsignals.sources.csv_io import read_export, scan_event_files, write_report
from shopsignals.sources.hits import shop_hits


def page_views(spark: SparkSession, hit_folder: str, pages_file: str, shop: str, target: str) -> DataFrame:
    """Views and distinct members of every product page of a shop; also written to ``target`` as one CSV file.

    Every hit line counts, re-sent ones too; a view without a member id counts as a view.
    """
    viewed = shop_hits(scan_event_files(spark, hit_folder), shop).where("behavior = 'viewproduct' and SalePageId is not null")
    counts = viewed.groupBy("SalePageId").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("ShopMemberId").alias("members"))
    pages = page_directory(read_export(spark, pages_file, "sale_pages"), shop)
    titled = pages.select("SalePageId", F.col("SalePageTitle").alias("title"), F.col("SaleProductDescShortContent").alias("description"))
    report = titled.join(counts, "SalePageId", "left").fillna(0, ["views", "members"])
    report = storage.replace_table(report, "page_views")
    write_report(report, target)
    return report
