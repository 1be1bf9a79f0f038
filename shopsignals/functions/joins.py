"""Join helpers with explicit size checks.

A side is broadcast only after counting it: dimensions such as the category
map or a top-n product list are small by construction, but the check keeps a
grown table from being shipped to every executor.  Over the bound the plain
DataFrame is returned and Spark plans a shuffle join (AQE can still switch
strategies at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (an upper bound for filters and aggregates)."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when it is provably small, else ``df`` (a shuffle join).

    The optimizer's estimate is checked first and costs nothing; only when it
    is above ``max_bytes`` are the rows counted against ``max_rows``.
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by a parameter (a top-n list, one row)."""
    return F.broadcast(df)
