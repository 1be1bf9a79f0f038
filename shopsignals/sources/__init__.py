"""Readers, cleaners and sinks for the shop exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id
from shopsignals.sources.tables import SCHEMAS, MissingColumnError, read_table

__all__ = ["SCHEMAS", "MissingColumnError", "read_table", "primary_shop", "resolve_shop"]


def primary_shop(hits: DataFrame) -> str | None:
    """The shop with the most hits (ties to the smaller id): the default shop of a run.

    One aggregate row per shop reaches the driver, and only the top one.
    """
    top = (
        hits.select(clean_id("ShopId").alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("s")
        .count()
        .orderBy(F.desc("count"), F.asc("s"))
        .limit(1)
        .collect()
    )
    return top[0][0] if top else None


_SHOP_CACHE: dict[tuple[str, tuple], str] = {}


def _table_signature(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of a table's files, so a changed table is seen as new."""
    files = spark.read.parquet(path).inputFiles()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for f in sorted(files):
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        sig.append((f, int(st.getLen()), int(st.getModificationTime())))
    return tuple(sig)


def resolve_shop(spark: SparkSession, data_dir: str, shop: str | None) -> str:
    """Use the given shop, else the busiest shop of the hit table (remembered per unchanged table)."""
    if shop is not None:
        return shop
    from shopsignals.sources.tables import table_path

    path = table_path(data_dir, "behavior_hits")
    key = (path, _table_signature(spark, path))
    if key not in _SHOP_CACHE:
        found = primary_shop(read_table(spark, data_dir, "behavior_hits", required=("ShopId",)))
        if found is None:
            raise ValueError("no shop found in behavior_hits")
        _SHOP_CACHE[key] = found
    return _SHOP_CACHE[key]
