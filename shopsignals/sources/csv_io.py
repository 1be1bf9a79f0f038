"""CSV exports: hit files grouped by header, lenient reads, CSV sinks, and loaders for
relation and bundle files whose column names vary.

A multi-file CSV read matches columns by position, so hit files are grouped
by their header line first and each group is read with its own column list;
the groups are then united by name.  Every value is read as text and typed
afterwards with ``try_cast``, so a bad value becomes null instead of failing
the job.  Short rows are padded with nulls and long rows cut (permissive
mode), as a lenient CSV reader does.
"""

from __future__ import annotations

import fnmatch
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignals.functions.text import clean_id
from shopsignals.sources.tables import REQUIRED, SCHEMAS, MissingColumnError

#: Of a hit number made for CSV files, the low bits that hold the place in the file.
FILE_ROW_BITS = 36
BOM = "﻿"
HIT_REQUIRED = ("ShopId", "ShopMemberId", "EventTime", "Behavior", "CategoryId", "SalePageId", "UTMSource", "UTMMedium")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if fnmatch.fnmatch(os.path.basename(n), pattern))


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names from a file's first line (BOM and padding removed); one line is read."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine() or ""
    finally:
        stream.close()
    line = line.lstrip(BOM).rstrip("\r\n")
    return [c.strip().strip('"').strip() for c in line.split(",")] if line.strip() else []


def _read_group(spark: SparkSession, files: list[str], columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(files)
        .withColumn("src_file", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    )


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            # Numbers may arrive as "1704067200000.0"; cast through double, then keep finite values.
            d = F.col(f.name).try_cast("double")
            cols.append(F.when(~F.isnan(d) & (F.abs(d) < 9.2e18), d.cast("long")).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.col(f.name).try_cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_event_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    required: tuple[str, ...] = HIT_REQUIRED,
) -> DataFrame:
    """All hit CSVs in ``folder`` matching ``pattern``, typed to the hit schema and tagged with the file name.

    No matching file, or a file lacking a required column, is an error.
    Files are grouped by header so columns always match by name.  Hits of files without a hit_seq
    column are numbered by file name and place in the file, so a file read
    again under the same names gives the same numbers.  They lie above 2^36 and so above those of trackers.
    """
    files = list_files(spark, folder, pattern)
    if not files:
        raise FileNotFoundError(f"no files match {pattern} in {folder}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        cols = header_of(spark, f)
        missing = [c for c in required if c not in cols]
        if missing:
            raise MissingColumnError(f"{os.path.basename(f)}: missing required column(s) {missing}")
        groups.setdefault(tuple(cols), []).append(f)
    numbered = spark.createDataFrame([(os.path.basename(f), i << FILE_ROW_BITS) for i, f in enumerate(files, 1)], "src_file string, _first long")
    out = None
    for cols, names in groups.items():
        part = _read_group(spark, names, list(cols))
        if "hit_seq" not in cols:
            # A file with quoted line breaks is read by one task, so ids rise with the place in the file.
            place = F.row_number().over(Window.partitionBy("src_file").orderBy("_id"))
            part = part.withColumn("_id", F.monotonically_increasing_id()).withColumn("_place", place)
            part = part.join(numbered, "src_file").withColumn("hit_seq", F.col("_first") + F.col("_place"))
        part = _typed(part, SCHEMAS["behavior_hits"])
        out = part if out is None else out.unionByName(part)
    return out


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One CSV file typed to the declared schema of ``table``; text keeps its spaces, quotes and line breaks.

    A missing required column is an error, and a value that does not fit its type is null.
    """
    cols = header_of(spark, path)
    missing = [c for c in REQUIRED.get(table, ()) if c not in cols]
    if missing:
        raise MissingColumnError(f"{os.path.basename(path)}: missing required column(s) {missing}")
    return _typed(_read_group(spark, [path], cols), SCHEMAS[table])


def read_csv_lenient(spark: SparkSession, path: str, wanted: list[str]) -> DataFrame:
    """The wanted columns that exist, as trimmed strings; bad lines never fail the read."""
    cols = header_of(spark, path)
    present = [c for c in wanted if c in cols]
    df = _read_group(spark, [path], cols)
    return df.select(*[clean_id(c).alias(c) for c in present])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header line in each file ('overwrite' replaces, 'append' adds)."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small result as one CSV file with one header line, also when it has no rows."""
    df.repartition(1).write.mode("overwrite").option("header", True).option("escape", '"').option("emptyValue", "").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)


def _first_present(df: DataFrame, names: list[str]) -> Column | None:
    for n in names:
        if n in df.columns:
            return F.col(n)
    return None


def load_relations(df: DataFrame) -> DataFrame:
    """Bring a rule table to the relation schema, accepting the known column aliases.

    Main SKU: target_product_id, MainProduct or ProductId; complement:
    complementary_product_id, BundleProduct or RelatedProduct.  Titles default
    to the ids and a missing score to 0.  Without both SKU columns it fails.
    """
    main = _first_present(df, ["target_product_id", "MainProduct", "ProductId"])
    comp = _first_present(df, ["complementary_product_id", "BundleProduct", "RelatedProduct"])
    if main is None or comp is None:
        raise MissingColumnError("relation file needs a main and a complementary product column")

    def opt(names: list[str], cast: str) -> Column:
        c = _first_present(df, names)
        return (c.try_cast(cast) if c is not None else F.lit(None).cast(cast))

    m, c = clean_id(main), clean_id(comp)
    return df.select(
        m.alias("target_product_id"),
        c.alias("complementary_product_id"),
        opt(["target_salepage_id"], "string").alias("target_salepage_id"),
        opt(["complementary_salepage_id"], "string").alias("complementary_salepage_id"),
        F.coalesce(opt(["target_title", "MainTitle"], "string"), m).alias("target_title"),
        F.coalesce(opt(["complementary_title", "BundleTitle"], "string"), c).alias("complementary_title"),
        opt(["target_price"], "double").alias("target_price"),
        opt(["complementary_price"], "double").alias("complementary_price"),
        F.coalesce(opt(["score", "Score"], "double"), F.lit(0.0)).alias("score"),
        opt(["confidence", "Confidence"], "double").alias("confidence"),
        opt(["lift", "Lift"], "double").alias("lift"),
        opt(["support", "Support"], "double").alias("support"),
    ).where(F.col("target_product_id").isNotNull() & F.col("complementary_product_id").isNotNull())


def load_bundles(df: DataFrame) -> DataFrame:
    """Bundles with Pascal-case or snake-case names; rows without main or bundle product dropped.

    The score defaults to 0; lift and confidence stay null when absent.
    """

    def pick(names: list[str], cast: str) -> Column:
        c = _first_present(df, names)
        return c.try_cast(cast) if c is not None else F.lit(None).cast(cast)

    return df.select(
        clean_id(pick(["ShopMemberId", "shop_member_id"], "string")).alias("ShopMemberId"),
        clean_id(pick(["MainProduct", "main_product"], "string")).alias("MainProduct"),
        clean_id(pick(["BundleProduct", "bundle_product"], "string")).alias("BundleProduct"),
        F.coalesce(pick(["RecommendationScore", "recommendation_score"], "double"), F.lit(0.0)).alias("RecommendationScore"),
        pick(["Lift", "lift"], "double").alias("Lift"),
        pick(["Confidence", "confidence"], "double").alias("Confidence"),
    ).where(F.col("MainProduct").isNotNull() & F.col("BundleProduct").isNotNull())


def union_event_history(frames: list[DataFrame], cutoff: Column) -> DataFrame:
    """Bag union by name of event tables, each cut at ``cutoff`` (epoch ms) on EventTime, else HitTime."""
    out = None
    for f in frames:
        t = "EventTime" if "EventTime" in f.columns else "HitTime"
        cut = f.where(F.col(t) <= cutoff)
        out = cut if out is None else out.unionByName(cut, allowMissingColumns=True)
    if out is None:
        raise ValueError("no event tables given")
    return out
