"""Member exports: normalised member table and an insert-or-update merge.

Flags arrive as ``1``, ``0``, ``True``, ``Y``, empty or null; only ``'1'``
means yes.  Gender and card level keep their case; a missing value is
``'UNK'`` so it gets its own category code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id
from shopsignals.functions.time import parse_date, parse_wall_time
from shopsignals.sources import storage
from shopsignals.sources.tables import conform

FLAGS = ["IsAppInstalled", "IsEnableEmail", "IsEnablePushNotification", "IsEnableShortMessage"]
TIMES = ["RegisterDateTime", "FirstAppOpenDateTime", "LastAppOpenDateTime"]
MEMBER_COLUMNS = [
    "ShopId", "ShopMemberId", "Gender", "MemberCardLevel", "Birthday", *TIMES, *FLAGS,
]
KEY = ["ShopId", "ShopMemberId"]


def _flag(c: str) -> Column:
    return F.when(F.col(c) == "1", F.lit(1.0)).otherwise(F.lit(0.0))


def _label(c: str) -> Column:
    return F.coalesce(clean_id(c), F.lit("UNK"))


def normalize_members(raw: DataFrame) -> DataFrame:
    """Typed member rows, one per raw row."""
    return conform(raw, "shop_members").select(
        clean_id("ShopId").alias("ShopId"),
        clean_id("ShopMemberId").alias("ShopMemberId"),
        _label("Gender").alias("Gender"),
        _label("MemberCardLevel").alias("MemberCardLevel"),
        parse_date("Birthday").alias("Birthday"),
        *[parse_wall_time(c).alias(c) for c in TIMES],
        *[_flag(c).alias(c) for c in FLAGS],
    ).where(F.col("ShopId").isNotNull() & F.col("ShopMemberId").isNotNull())


def _one_per_key(df: DataFrame, order: Column) -> DataFrame:
    cols = [c for c in df.columns if c not in KEY]
    return df.groupBy(*KEY).agg(F.max_by(F.struct(*cols), order).alias("_m")).select(*KEY, "_m.*")


def clean_members(raw: DataFrame, shop: str | None = None) -> DataFrame:
    """One row per (trimmed shop, trimmed member) of the shop (all shops when null)."""
    m = normalize_members(raw)
    if shop is not None:
        m = m.where(F.col("ShopId") == F.lit(shop))
    # Rows sharing a key are copies; the struct order only makes the pick deterministic.
    tie = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in MEMBER_COLUMNS[2:]])
    return _one_per_key(m, tie).select(*MEMBER_COLUMNS)


class MemberTable:
    """A keyed member table stored as Parquet versions under one folder.

    ``merge`` inserts new keys and updates existing ones.  Each row carries the
    batch number it came from and a key keeps the row of its highest batch, so
    replaying a batch, or merging batches out of order, gives the same table.
    Every merge writes a new version; the pointer file names the current one.
    """

    def __init__(self, spark, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _pointer(self) -> str:
        return f"{self.location}/_current"

    def current_version(self) -> int | None:
        return max(map(int, storage.commits(self.spark, self._pointer())), default=None)

    def read(self) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.location}/version_{v}")

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        rows = clean_members(batch).withColumn("batch_id", F.lit(int(batch_id)))
        current = self.read()
        merged = rows if current is None else current.unionByName(rows)
        order = F.struct(
            F.col("batch_id"), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in MEMBER_COLUMNS[2:]]
        )
        latest = _one_per_key(merged, order).select(*MEMBER_COLUMNS, "batch_id")
        version = (self.current_version() or 0) + 1
        path = f"{self.location}/version_{version}"
        latest.write.mode("overwrite").parquet(path)
        storage.commit(self.spark, self._pointer(), str(version))
        return self.spark.read.parquet(path)


def member_city(addresses: DataFrame) -> DataFrame:
    """One city per shop member: that of the address changed last (ties to the larger ``address_id``).

    Addresses without a member, a shop or a city do not count; one without a change time is older than all others.
    """
    cleaned = addresses.select(clean_id("ShopId").alias("ShopId"), clean_id("ShopMemberId").alias("ShopMemberId"), clean_id("city").alias("city"), "updated_at", "address_id")
    return cleaned.dropna(subset=["ShopId", "ShopMemberId", "city"]).groupBy("ShopId", "ShopMemberId").agg(
        F.max_by("city", F.struct("updated_at", "address_id")).alias("city")
    )
