"""Declared schemas of the shop exports and a strict reader.

Every job reads its inputs through :func:`read_table`, which applies the
declared schema (no inference), tolerates optional columns that a file lacks
(they read as null) and fails when a required column is missing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "behavior_hits": _schema(
        ("hit_seq", L), ("ShopId", S), ("ShopMemberId", S), ("EventTime", L), ("HitTime", L),
        ("Behavior", S), ("CategoryId", S), ("SalePageId", S), ("UTMSource", S), ("UTMMedium", S),
        ("UnitPrice", D), ("Qty", D), ("TotalSalesAmount", D), ("src_file", S),
    ),
    "order_lines": _schema(
        ("export_seq", L), ("ShopId", S), ("ShopMemberId", S), ("TradesGroupCode", S),
        ("OrderDateTime", S), ("OrderFinishDateTime", S), ("ChannelType", S), ("ChannelDetail", S),
        ("PaymentType", S), ("ShippingType", S), ("OuterProductSkuCode", S), ("ProductSkuCode", S),
        ("SalePageId", S), ("Qty", D), ("UnitPrice", D), ("SubtotalSalesAmount", D), ("SubtotalPrice", D),
        ("SubtotalPromotionDiscount", D), ("SubtotalCouponDiscount", D),
        ("SubtotalLoyaltyPointDiscount", D), ("StatusDef", S),
    ),
    "shop_members": _schema(
        ("ShopMemberId", S), ("ShopId", S), ("RegisterSourceTypeDef", S), ("RegisterDateTime", S),
        ("Gender", S), ("Birthday", S), ("APPRefereeId", S), ("APPRefereeLocationId", S),
        ("IsAppInstalled", S), ("IsEnableEmail", S), ("IsEnablePushNotification", S),
        ("IsEnableShortMessage", S), ("FirstAppOpenDateTime", S), ("LastAppOpenDateTime", S),
        ("MemberCardLevel", S), ("CountryAliasCode", S),
    ),
    "sale_pages": _schema(
        ("SalePageId", S), ("ShopId", S), ("SalePageTitle", S), ("SaleProductDescShortContent", S),
        ("updated_at", T.TimestampNTZType()),
    ),
    "page_categories": _schema(("row_seq", L), ("ShopId", S), ("SalePageId", S), ("ProductCategory", S)),
    "holiday_calendar": _schema(("date", T.DateType()), ("name", S), ("type", S)),
    "context_payloads": _schema(
        ("payload_id", L), ("dataset_id", S), ("city", S), ("as_of", T.DateType()), ("body", S),
    ),
    "model_responses": _schema(
        ("response_id", L), ("ShopMemberId", S), ("created_at", T.TimestampNTZType()), ("body", S),
    ),
}

# Columns a job cannot run without; the rest are optional and read as null.
REQUIRED: dict[str, tuple[str, ...]] = {
    "behavior_hits": ("hit_seq", "ShopId", "ShopMemberId", "EventTime", "Behavior", "SalePageId", "src_file"),
    "order_lines": ("export_seq", "ShopId", "ShopMemberId", "StatusDef"),
    "shop_members": ("ShopId", "ShopMemberId"),
    "sale_pages": ("SalePageId", "ShopId", "updated_at"),
    "page_categories": ("row_seq", "ShopId", "SalePageId", "ProductCategory"),
    "holiday_calendar": ("date", "name", "type"),
    "context_payloads": ("payload_id", "dataset_id", "city", "as_of", "body"),
    "model_responses": ("response_id", "ShopMemberId", "body"),
    "member_addresses": ("address_id", "ShopId", "ShopMemberId", "city", "updated_at"),
}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read ``name`` under ``data_dir`` with its declared schema.

    The file's own footer is inspected once (no data is read) so that a missing
    required column fails fast; optional columns that the file lacks become null.
    """
    path = table_path(data_dir, name)
    present = set(spark.read.parquet(path).columns)
    need = tuple(required) if required is not None else REQUIRED.get(name, ())
    missing = [c for c in need if c not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing required column(s) {missing}")
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Add declared columns that ``df`` lacks as typed nulls (optional columns)."""
    schema = SCHEMAS[name]
    present = {c.lower() for c in df.columns}
    missing = [f for f in schema.fields if f.name.lower() not in present]
    if not missing:
        return df
    from pyspark.sql import functions as F

    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
