"""Recommender features: the member universe, recency/frequency/spend, behaviour
funnel, demographics, product statistics and page text vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignals.functions.runtime import ensure_on_executors
from shopsignals.functions.time import MS_PER_DAY, ntz_millis

FUNNEL = {
    "view_count": "ViewProduct",
    "search_count": "Search",
    "cart_count": "AddToCart",
    "checkout_count": "Checkout",
    "purchase_event_count": "Purchase",
}
RATE_COLUMNS = ["cart_to_purchase_rate", "checkout_to_purchase_rate", "view_to_cart_rate"]
USER_NUMERIC = [
    "Age", "IsAppInstalled", "IsEnableEmail", "IsEnablePushNotification", "last_purchase_gap", "purchase_count",
    "total_spending", *FUNNEL, *RATE_COLUMNS,
]
USER_CATEGORICAL = ["Gender", "MemberCardLevel"]
USER_COLUMNS = ["ShopMemberId", *USER_CATEGORICAL, *USER_NUMERIC]
PRODUCT_NUMERIC = ["purchase_count", "avg_price"]
TEXT_DIM = 384


def _rate(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def member_universe(members: DataFrame, buyers: DataFrame) -> DataFrame:
    """Members plus buyers missing from the member table, flagged by origin."""
    m = members.select("ShopMemberId").distinct().withColumn("in_member_table", F.lit(True))
    b = buyers.select("ShopMemberId").distinct().withColumn("in_member_table", F.lit(False))
    return m.unionByName(b.join(m.select("ShopMemberId"), "ShopMemberId", "left_anti"))


def rfm(lines: DataFrame, as_of: Column) -> DataFrame:
    """Per buying member: whole days since the last order, distinct orders, total spend."""
    timed = lines.where(F.col("order_time").isNotNull() & (F.col("order_time") <= as_of))
    return timed.groupBy("ShopMemberId").agg(
        F.floor((ntz_millis(as_of) - ntz_millis(F.max("order_time"))) / MS_PER_DAY).cast("long").alias("recency_days"),
        F.count_distinct("TradesGroupCode").alias("frequency"),
        F.coalesce(F.sum("SubtotalSalesAmount"), F.lit(0.0)).alias("spend"),
    )


def behavior_funnel(hits: DataFrame) -> DataFrame:
    """Per member: exact-name behaviour counts and conversion rates (rates may exceed 1).

    ``hits`` carries the raw behaviour text as ``behavior_text`` and one row per hit.
    """
    counts = hits.groupBy("ShopMemberId").agg(
        *[F.count_if(F.col("behavior_text") == name).alias(col) for col, name in FUNNEL.items()]
    )
    return counts.select(
        "ShopMemberId",
        *FUNNEL,
        _rate("purchase_event_count", "cart_count").alias("cart_to_purchase_rate"),
        _rate("purchase_event_count", "checkout_count").alias("checkout_to_purchase_rate"),
        _rate("cart_count", "view_count").alias("view_to_cart_rate"),
    )


def age_years(birthday: Column, as_of: Column) -> Column:
    """Whole elapsed days from birthday to ``as_of`` / 365.25, to two places; -1 if unknown."""
    days = F.floor((ntz_millis(as_of) - F.unix_date(birthday).cast("long") * MS_PER_DAY) / MS_PER_DAY)
    return F.coalesce(F.bround(days / 365.25, 2), F.lit(-1.0))


def user_features(
    members: DataFrame, train_lines: DataFrame, hits: DataFrame, as_of: Column
) -> DataFrame:
    """One row per member of the universe with 2 categorical and 15 numeric inputs."""
    buyers = train_lines.select("ShopMemberId").distinct()
    universe = member_universe(members, buyers).select("ShopMemberId")
    demo = members.select(
        "ShopMemberId", *USER_CATEGORICAL, "Birthday", "IsAppInstalled", "IsEnableEmail", "IsEnablePushNotification"
    )
    orders = train_lines.groupBy("ShopMemberId").agg(
        F.max("order_time").alias("last_order"),
        F.count_distinct("TradesGroupCode").alias("purchase_count"),
        F.sum("SubtotalSalesAmount").alias("total_spending"),
    )
    funnel = behavior_funnel(hits)
    joined = universe.join(demo, "ShopMemberId", "left").join(orders, "ShopMemberId", "left").join(
        funnel, "ShopMemberId", "left"
    )
    gap = F.floor((ntz_millis(as_of) - ntz_millis("last_order")) / MS_PER_DAY)
    return joined.select(
        "ShopMemberId",
        F.coalesce("Gender", F.lit("UNK")).alias("Gender"),
        F.coalesce("MemberCardLevel", F.lit("UNK")).alias("MemberCardLevel"),
        age_years(F.col("Birthday"), as_of).alias("Age"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("IsAppInstalled", "IsEnableEmail", "IsEnablePushNotification")],
        F.coalesce(gap, F.lit(0)).cast("long").alias("last_purchase_gap"),
        F.coalesce("purchase_count", F.lit(0)).cast("long").alias("purchase_count"),
        F.coalesce("total_spending", F.lit(0.0)).alias("total_spending"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in FUNNEL],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in RATE_COLUMNS],
    )


def product_features(train_lines: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per SKU on training lines: line count, mean price (null as 0), main page and text."""
    stats = train_lines.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.avg(F.coalesce("UnitPrice", F.lit(0.0))).alias("avg_price"),
    )
    per_page = (
        train_lines.where(F.col("SalePageId").isNotNull())
        .groupBy("ProductId", "SalePageId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_lines = Window.partitionBy("ProductId").orderBy(F.desc("n"), F.asc("SalePageId"))
    main_page = per_page.withColumn("_k", F.row_number().over(by_lines)).where("_k = 1").select("ProductId", "SalePageId")
    texts = directory.select("SalePageId", "text")
    return (
        stats.join(main_page, "ProductId", "left")
        .join(texts, "SalePageId", "left")
        .select("ProductId", "purchase_count", "avg_price", "SalePageId", F.coalesce("text", F.lit("")).alias("text"))
    )


def tfidf_vectors(docs: DataFrame, max_features: int = TEXT_DIM, dim: int = TEXT_DIM) -> DataFrame:
    """TF-IDF vectors over the most frequent terms, smooth idf plus one, L2-normalised.

    Tokens are maximal runs of two or more Unicode word characters of the
    lower-cased text.  The vocabulary is bounded by ``max_features`` and is
    broadcast; each document's non-zero entries are bounded by it too.
    """
    tokens = docs.select("ProductId", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w{2,}"), 0)).alias("term"))
    tf = tokens.groupBy("ProductId", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = docs.count()
    top = (
        tf.groupBy("term")
        .agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
        .orderBy(F.desc("total"), F.asc("term"))
        .limit(max_features)
    )
    vocab = top.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")).withColumn(
        "idf", F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0
    )
    weights = tf.join(F.broadcast(vocab.select("term", "idx", "idf")), "term").select(
        "ProductId", "idx", (F.col("tf") * F.col("idf")).alias("w")
    )
    per_doc = weights.groupBy("ProductId").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "w"))).alias("m"),
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"),
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.coalesce(F.col("m")[i] / F.col("norm"), F.lit(0.0)).cast("float"),
    )
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return docs.select("ProductId").join(per_doc, "ProductId", "left").select(
        "ProductId", F.when(F.col("m").isNull(), zeros).otherwise(dense).alias("vector")
    )


def hashed_ngram_encoder(texts: list[str], dim: int = TEXT_DIM) -> np.ndarray:
    """A sentence encoder with no model files: hashed character 1-3-grams, L2-normalised.

    Captures shared characters and short phrases, which is what product titles
    in any script have in common; callers can pass a neural encoder instead.
    """
    import zlib

    out = np.zeros((len(texts), dim), dtype=np.float32)
    for row, text in enumerate(texts):
        s = (text or "").lower()
        for n in (1, 2, 3):
            for i in range(len(s) - n + 1):
                gram = s[i : i + n]
                if gram.isspace():
                    continue
                h = zlib.crc32(gram.encode("utf-8"))
                out[row, h % dim] += 1.0 if (h >> 31) & 1 == 0 else -1.0
        norm = np.linalg.norm(out[row])
        if norm > 0:
            out[row] /= norm
    return out


def embed_text(
    docs: DataFrame,
    text_col: str = "text",
    encoder: Callable[[list[str]], np.ndarray] | None = None,
    dim: int = TEXT_DIM,
) -> DataFrame:
    """Encode text in Arrow batches on the executors; vectors are L2-normalised and fit to ``dim``.

    Null text is encoded as ''.  Wider encoder outputs are truncated and
    narrower ones zero-padded, without renormalising.
    """
    enc = encoder or hashed_ngram_encoder
    ensure_on_executors(docs.sparkSession)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(texts: pd.Series) -> pd.Series:
        vecs = np.asarray(enc(texts.fillna("").tolist()), dtype=np.float32)
        norms = np.linalg.norm(vecs, axis=1, keepdims=True)
        vecs = np.where(norms > 0, vecs / np.where(norms > 0, norms, 1), vecs)
        if vecs.shape[1] >= dim:
            vecs = vecs[:, :dim]
        else:
            vecs = np.hstack([vecs, np.zeros((len(vecs), dim - vecs.shape[1]), dtype=np.float32)])
        return pd.Series(list(vecs))

    return docs.select("ProductId", _encode(F.col(text_col)).alias("vector"))


def fit_width(vec: Column, dim: int = TEXT_DIM) -> Column:
    """Zero-pad or truncate an array to ``dim`` entries; all zeros when null."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return F.slice(F.concat(F.coalesce(vec, F.array().cast("array<float>")), zeros), 1, dim)


def encode_categories(users: DataFrame, columns: list[str] = USER_CATEGORICAL) -> DataFrame:
    """Codes per column: 'UNK' is 0, other values 1.. in code-point order, no gaps."""
    parts = []
    for c in columns:
        vals = users.select(F.coalesce(F.col(c), F.lit("UNK")).alias("value")).distinct().where("value <> 'UNK'")
        coded = vals.withColumn("code", F.dense_rank().over(Window.orderBy("value")).cast("int"))
        unk = users.sparkSession.createDataFrame([("UNK", 0)], "value string, code int")
        parts.append(coded.unionByName(unk).select(F.lit(c).alias("column_name"), "value", "code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str] = USER_CATEGORICAL) -> DataFrame:
    """Replace categorical values by their codes; null or unseen becomes 0."""
    out = df
    for c in columns:
        m = F.broadcast(codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code")))
        out = out.join(m, c, "left").withColumn(f"{c}_code", F.coalesce(f"{c}_code", F.lit(0)))
    return out


def standardization_stats(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Mean and population deviation (0 replaced by 1) per column, nulls as 0."""
    aggs = []
    for c in columns:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(f"{c}__mean"), F.lit(0.0)).alias("mean"),
                F.when(F.coalesce(F.col(f"{c}__std"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias("std"),
            )
            for c in columns
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select(F.lit(table_name).alias("table_name"), "r.*")


def standardize(df: DataFrame, stats: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Scale columns with stored statistics: (x - mean) / std, nulls as 0."""
    s = {r["column_name"]: (r["mean"], r["std"]) for r in stats.where(F.col("table_name") == table_name).collect()}
    return df.select(
        *[c for c in df.columns if c not in columns],
        *[((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(s[c][0])) / F.lit(s[c][1])).alias(c) for c in columns],
    )
