"""Order baskets and product rules mined from them.

Baskets are the SKUs of one order in the training part of the rule lines.
Rules are one-to-one (a -> b) with support n_ab / N, confidence n_ab / n_a
and lift n_ab N / (n_a n_b), over baskets taken as sets.

Pair counts are computed per partition as a co-occurrence matrix in NumPy
(Arrow batches) and only the non-zero counts leave the task, so the shuffle
carries partial sums bounded by the square of the restricted catalog, not a
row per pair per basket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignals.functions.runtime import ensure_on_executors
from shopsignals.functions.joins import broadcast_bounded
from shopsignals.operators.splits import first_fraction


def training_lines(rule_lines: DataFrame, fraction: float = 0.8) -> tuple[DataFrame, int, int]:
    """Rule lines flagged ``train`` for the first ``floor(fraction n)`` by time, order, SKU, seq."""
    flagged, n, m = first_fraction(
        rule_lines, fraction, "order_time", [F.asc_nulls_last("TradesGroupCode"), F.asc_nulls_last("sku")], "export_seq"
    )
    return flagged, n, m


def split_time(flagged: DataFrame) -> DataFrame:
    """One row: the time of the first line not kept (null if all kept or it has no time)."""
    return flagged.where(~F.col("train")).agg(F.min("order_time").alias("split_time"))


def build_baskets(train_lines: DataFrame, min_lines: int = 2) -> DataFrame:
    """SKUs per order with repeats, sorted, for orders with at least ``min_lines`` lines."""
    return (
        train_lines.where(F.col("TradesGroupCode").isNotNull())
        .groupBy("TradesGroupCode")
        .agg(F.array_sort(F.collect_list("sku")).alias("skus"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= min_lines)
    )


def top_skus(baskets: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` SKUs with the most basket entries (repeats count), ties to the smaller SKU."""
    counts = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("entries"))
    return counts.orderBy(F.desc("entries"), F.asc("sku")).limit(n)


def restrict_baskets(baskets: DataFrame, n: int = 500, min_entries: int = 2) -> DataFrame:
    """Keep only top-``n`` SKUs in each basket, then baskets with at least ``min_entries`` entries.

    The top list is bounded by ``n`` and broadcast; the regroup reuses the
    baskets' partitioning by order id.
    """
    top = broadcast_bounded(top_skus(baskets, n).select("sku"))
    entries = baskets.select("TradesGroupCode", F.explode("skus").alias("sku")).join(top, "sku", "left_semi")
    return (
        entries.groupBy("TradesGroupCode")
        .agg(F.array_sort(F.collect_list("sku")).alias("skus"))
        .where(F.size("skus") >= min_entries)
    )


def item_counts(baskets: DataFrame) -> DataFrame:
    """Baskets containing each SKU (baskets as sets)."""
    return (
        baskets.select(F.explode(F.array_distinct("skus")).alias("sku"))
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("n"))
    )


_PAIR_SCHEMA = T.StructType(
    [T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("n_ab", T.LongType())]
)


def _cooccurrence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition: co-occurrence counts of distinct SKUs, as (a, b, n) with a < b."""
    vocab: dict[str, int] = {}
    baskets: list[np.ndarray] = []
    for pdf in batches:
        for items in pdf["items"]:
            if items is None or len(items) < 2:
                continue
            baskets.append(np.fromiter((vocab.setdefault(s, len(vocab)) for s in items), dtype=np.int64))
    if not baskets:
        return
    k = len(vocab)
    names = np.array(sorted(vocab, key=vocab.get), dtype=object)
    if k <= 4096:
        counts = np.zeros((k, k), dtype=np.int64)
        for idx in baskets:
            counts[np.ix_(idx, idx)] += 1
        a_idx, b_idx = np.nonzero(np.triu(counts, 1))
        n = counts[a_idx, b_idx]
    else:
        # A wide local vocabulary: accumulate flat pair codes instead of a dense matrix.
        codes = []
        for idx in baskets:
            i, j = np.triu_indices(len(idx), 1)
            codes.append(np.minimum(idx[i], idx[j]) * k + np.maximum(idx[i], idx[j]))
        uniq, n = np.unique(np.concatenate(codes), return_counts=True)
        a_idx, b_idx = uniq // k, uniq % k
    a, b = names[a_idx], names[b_idx]
    swap = a > b
    lo = np.where(swap, b, a)
    hi = np.where(swap, a, b)
    for start in range(0, len(lo), 65536):
        yield pd.DataFrame(
            {"a": lo[start : start + 65536], "b": hi[start : start + 65536], "n_ab": n[start : start + 65536].astype("int64")}
        )


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Baskets holding both SKUs, for each unordered pair a < b that co-occurs."""
    ensure_on_executors(baskets.sparkSession)
    sets = baskets.select(F.array_distinct("skus").alias("items"))
    partial = sets.mapInPandas(_cooccurrence, _PAIR_SCHEMA)
    return partial.groupBy("a", "b").agg(F.sum("n_ab").alias("n_ab"))


def pair_rules(baskets: DataFrame, min_support: float = 0.001, min_lift: float = 1.0) -> DataFrame:
    """One-to-one rules in both directions with support, confidence, lift and pair count."""
    n_baskets = baskets.count()
    items = item_counts(baskets)
    pairs = pair_counts(baskets)
    both = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "n_ab").unionByName(
        pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "n_ab")
    )
    na = items.select(F.col("sku").alias("antecedent"), F.col("n").alias("n_a"))
    nb = items.select(F.col("sku").alias("consequent"), F.col("n").alias("n_b"))
    rules = both.join(na, "antecedent").join(nb, "consequent").withColumn("N", F.lit(n_baskets).cast("long"))
    support = F.col("n_ab") / F.col("N")
    return rules.where(
        (support >= F.lit(min_support)) & (F.col("n_ab") * F.col("N") >= F.lit(min_lift) * F.col("n_a") * F.col("n_b"))
    ).select(
        "antecedent",
        "consequent",
        F.col("n_ab").cast("long").alias("pair_count"),
        support.alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence"),
        (F.col("n_ab") * F.col("N") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def sku_first_page(rule_lines: DataFrame) -> DataFrame:
    """Each SKU's page on its earliest exported line that has a page (test period included)."""
    return (
        rule_lines.where(F.col("SalePageId").isNotNull())
        .groupBy("sku")
        .agg(F.min_by("SalePageId", "export_seq").alias("SalePageId"))
    )


def sku_modal_price(rule_lines: DataFrame) -> DataFrame:
    """Each SKU's most common unit price (smaller on ties) and its line count."""
    per_price = (
        rule_lines.where(F.col("UnitPrice").isNotNull())
        .groupBy("sku", "UnitPrice")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    best = per_price.groupBy("sku").agg(
        F.max_by(F.struct("UnitPrice", "lines"), F.struct("lines", -F.col("UnitPrice"))).alias("m")
    )
    return best.select("sku", F.col("m.UnitPrice").alias("price"), F.col("m.lines").alias("lines"))


def top_complements(relations: DataFrame, by: str = "confidence", n: int = 3) -> DataFrame:
    """Each target's ``n`` best rules by ``by`` (confidence or lift), ties to the smaller complement."""
    if by not in ("confidence", "lift"):
        raise ValueError("by must be 'confidence' or 'lift'")
    w = Window.partitionBy("target_product_id").orderBy(F.desc(by), F.asc("complementary_product_id"))
    return (
        relations.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("target_product_id", "rank", "complementary_product_id", "confidence", "lift")
    )


__all__ = [
    "training_lines", "split_time", "build_baskets", "top_skus", "restrict_baskets", "item_counts",
    "pair_counts", "pair_rules", "sku_first_page", "sku_modal_price", "top_complements",
]
