"""Helpers on whole tables: intermediates kept in shared storage, and gapless numbering."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.functions.runtime import ensure_on_executors
from shopsignals.sources.storage import checkpoint_dir

BUCKETS = 1024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, with this package made importable on the executors."""
    ensure_on_executors(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Write an intermediate once to the shared checkpoint folder and read it back from there.

    Later stages and retries after a lost executor start from these files.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number(df: DataFrame, keys: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each combination of ``keys`` (nulls form one).

    A key may hold most of the rows, so its rows are numbered in many buckets by a hash
    of ``order``, and each bucket starts where the ones before it end. Rows that agree
    in ``order`` are numbered in any order.
    """
    rows = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)).cast("int"))
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    before = F.sum("_count").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_count")
    starts = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_bucket").alias("_b"), before.alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy("_hash"))
    joined = rows.withColumn("_within", within)
    on = [joined[k].eqNullSafe(starts[f"_k{i}"]) for i, k in enumerate(keys)] + [joined["_bucket"] == starts["_b"]]
    return joined.join(starts, on).select(*df.columns, (F.col("_start") + F.col("_within") - 1).alias(name))
