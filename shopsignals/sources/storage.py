"""Where jobs write their tables, and how they replace them.

Tables go under a shared folder that every executor can reach.  The folder is
``spark.shopsignals.outputDir`` when set, else a ``shopsignals`` folder beside
the cluster's ``spark.checkpoint.dir``.  Only a local-mode session without
either setting gets a fresh folder of its own, so a cluster job never writes
to machine-local disk.
"""

from __future__ import annotations

import json
import os
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.shopsignals.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets its own."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="shopsignals-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    ckpt = checkpoint_dir(spark)
    root = ckpt.rstrip("/").rsplit("/", 1)[0] + "/shopsignals-tables"
    spark.conf.set(OUTPUT_CONF, root)
    return root


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def commit(spark: SparkSession, path: str, entry: str) -> None:
    """Add one entry to the commit log at ``path``; entries are never rewritten, so a crash loses none."""
    spark.createDataFrame([(entry,)], "entry string").coalesce(1).write.mode("append").text(path)


def commits(spark: SparkSession, path: str) -> list[str]:
    """All entries of a commit log (one short line for each write), in no order."""
    return [r[0] for r in spark.read.text(path).collect()] if exists(spark, path) else []


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write ``df`` as the new current version of table ``name`` and read it back.

    Each write goes to a fresh version folder and then moves the table's
    ``_current`` pointer, so a rerun replaces the table's contents (readers of
    the pointer see only the new rows) while DataFrames returned by earlier
    runs keep reading their own files.  Reading the written table back cuts
    the lineage, so later stages and retries start from durable files.
    """
    import uuid

    spark = df.sparkSession
    base = table_location(spark, name, root)
    version = f"version-{uuid.uuid4().hex[:16]}"
    path = f"{base}/{version}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(spark, f"{base}/_current", f"{time.time_ns():020d} {version}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table_version(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    base = table_location(spark, name, root)
    entries = commits(spark, f"{base}/_current")
    if not entries:
        raise FileNotFoundError(base)
    return spark.read.parquet(f"{base}/{max(entries).split()[1]}")


def write_json_report(df: DataFrame, name: str, root: str | None = None) -> str:
    """Write a small report as one JSON-lines file set, replacing earlier runs."""
    spark = df.sparkSession
    path = table_location(spark, name, root)
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_manifest(spark: SparkSession, name: str, manifest: dict, root: str | None = None) -> str:
    """Store a JSON manifest (a handful of scalars) as a one-row table."""
    path = table_location(spark, name, root)
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
    return path


def read_manifest(spark: SparkSession, name: str, root: str | None = None) -> dict:
    path = table_location(spark, name, root)
    rows = spark.read.text(path).collect()
    if not rows:
        raise FileNotFoundError(path)
    return json.loads(rows[0][0])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used by local tools."""
    return path[5:] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "checkpoint_dir",
    "output_root",
    "table_location",
    "replace_table",
    "write_json_report",
    "write_manifest",
    "read_manifest",
    "exists",
    "local_path",
    "os",
]


class RunTables:
    """Shared intermediates of one run, written once under a folder of their own.

    A run's later stages read these tables instead of recomputing their
    lineage, and a lost executor only repeats the stage it was in.  Each run
    gets a fresh folder, so concurrent runs never overwrite each other.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        import uuid

        self.spark = spark
        self.folder = f"runs/{prefix}-{uuid.uuid4().hex[:12]}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{self.folder}/{name}")
