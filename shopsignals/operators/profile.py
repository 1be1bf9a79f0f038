"""Exploration statistics: buyers per period, lines-per-buyer histograms, daily
trends, sales concentration and approximate daily active members.

Medians and histograms are computed from per-value counts (one small row per
distinct lines-per-buyer value), so no period's buyers gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.time import utc_day


def lines_per_buyer(lines: DataFrame) -> DataFrame:
    """(split, ShopMemberId, lines) from split-labelled order lines."""
    return lines.groupBy("split", "ShopMemberId").agg(F.count(F.lit(1)).alias("lines"))


def _median_from_counts(hist: DataFrame) -> DataFrame:
    """Per split: median of ``lines`` weighted by ``buyers`` (even counts average the middle two)."""
    w = Window.partitionBy("split").orderBy("lines").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("buyers").over(w)).withColumn("n", F.sum("buyers").over(Window.partitionBy("split")))
    lo_rank = F.floor((F.col("n") - 1) / 2)
    hi_rank = F.ceil((F.col("n") - 1) / 2)
    start = F.col("cum") - F.col("buyers")
    picked = cum.select(
        "split",
        F.when((lo_rank >= start) & (lo_rank < F.col("cum")), F.col("lines")).alias("lo"),
        F.when((hi_rank >= start) & (hi_rank < F.col("cum")), F.col("lines")).alias("hi"),
    )
    return picked.groupBy("split").agg(((F.max("lo") + F.max("hi")) / 2.0).alias("median_lines"))


def purchase_summary(lines: DataFrame) -> DataFrame:
    """Per split: buyers, mean and median lines per buyer."""
    per = lines_per_buyer(lines)
    hist = per.groupBy("split", "lines").agg(F.count(F.lit(1)).alias("buyers"))
    means = hist.groupBy("split").agg(
        F.sum("buyers").alias("buyers"), (F.sum(F.col("lines") * F.col("buyers")) / F.sum("buyers")).alias("mean_lines")
    )
    return means.join(_median_from_counts(hist), "split").select("split", "buyers", "mean_lines", "median_lines")


def lines_histogram(lines: DataFrame, caps: dict[str, int] | None = None) -> DataFrame:
    """Per split, buyers with at most ``cap`` lines in ``cap`` equal-width bins over the observed range.

    The last bin is closed.  A single observed value gets the range value +- 0.5.
    """
    caps = caps or {"train": 50, "test": 20}
    spark = lines.sparkSession
    cap_df = spark.createDataFrame(list(caps.items()), "split string, cap int")
    per = lines_per_buyer(lines).join(F.broadcast(cap_df), "split").where(F.col("lines") <= F.col("cap"))
    hist = per.groupBy("split", "cap", "lines").agg(F.count(F.lit(1)).alias("n"))
    rng = hist.groupBy("split", "cap").agg(F.min("lines").alias("mn"), F.max("lines").alias("mx"))
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn").cast("double"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx").cast("double"))
    bounds = rng.select("split", "cap", lo.alias("lo"), hi.alias("hi"))
    bins = bounds.select("split", "cap", "lo", "hi", F.explode(F.sequence(F.lit(1), F.col("cap"))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("cap")
    placed = hist.join(bounds, ["split", "cap"]).select(
        "split",
        F.least(F.floor((F.col("lines") - F.col("lo")) / width).cast("int") + 1, F.col("cap")).alias("bin"),
        "n",
    )
    counts = placed.groupBy("split", "bin").agg(F.sum("n").alias("buyers"))
    return bins.join(counts, ["split", "bin"], "left").select(
        "split",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    """Lines per day and split with 0 for empty days between the split's first and last day."""
    daily = lines.groupBy("split", F.to_date("order_time").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    spans = daily.groupBy("split").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = spans.select("split", F.explode(F.sequence("a", "b")).alias("day"))
    return days.join(daily, ["split", "day"], "left").select(
        "split", "day", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    )


def long_tail(sku_lines: DataFrame, head: float = 0.2) -> DataFrame:
    """Share of lines held by the top ``floor(head n)`` SKUs by line count (ties to the smaller SKU)."""
    counts = sku_lines.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("r", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("sku"))))
    total = ranked.agg(F.count(F.lit(1)).alias("skus"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines")).collect()[0]
    skus, all_lines = int(total["skus"]), int(total["lines"])
    head_skus = int(head * skus // 1)
    head_lines = ranked.where(F.col("r") <= head_skus).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("h")).collect()[0]["h"]
    share = (head_lines / all_lines) if all_lines else 0.0
    return sku_lines.sparkSession.createDataFrame(
        [(skus, head_skus, all_lines, int(head_lines), float(share))],
        "skus bigint, head_skus bigint, lines bigint, head_lines bigint, head_share double",
    )


def approx_daily_active(hits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per shop and UTC day: approximate distinct members (HyperLogLog++) and the exact hit count.

    ``rsd`` 0.02 keeps two standard errors under the 5% tolerance.
    """
    return hits.groupBy("ShopId", utc_day("EventTime").alias("day")).agg(
        F.approx_count_distinct("ShopMemberId", rsd).alias("members"), F.count(F.lit(1)).alias("hits")
    )
