"""Train/test splits by time: fixed cutoff, exact quantile, approximate quantile, and
"first 80% of lines" for rule mining.

Exact order statistics are found without sorting the whole history in one
task.  Values are bucketed by day, the bucket holding the wanted rank is
found from per-bucket counts (one small row per day), and the search narrows
to seconds, then to exact values.  Each pass is a filtered scan plus an
aggregate whose result is bounded by the bucket width, never by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.joins import broadcast_if_small
from shopsignals.functions.time import micros_to_ntz, ntz_micros

DAY_US = 86_400_000_000
SECOND_US = 1_000_000
TIERS = (DAY_US, SECOND_US, 1)
NULL_BUCKET = 2**62


SMALL_BUCKET = 100_000


def _locate_many(
    df: DataFrame, v: Column, ranks: list[int], tiers=TIERS, first_counts: list[tuple[int, int]] | None = None
) -> tuple[list[tuple[int | None, int]], int]:
    """Values at several 0-based ranks of ``v`` ascending (nulls last), and the row count.

    Each pass counts rows per bucket over the buckets still holding a wanted
    rank; all ranks share the passes.  When the buckets left are small, the
    search goes straight to exact values.  ``first_counts`` may hold the
    first tier's (bucket, count) rows when the caller already has them.
    Returns, per rank, the value (None among nulls) and how many rows with
    that value precede the rank.
    """
    state = [{"lo": None, "hi": None, "rem": r, "done": False, "val": None} for r in ranks]
    total = None
    level = 0
    while level < len(tiers):
        width = tiers[level]
        live = [st for st in state if not st["done"]]
        if not live:
            break
        scope = df
        ranges = {(st["lo"], st["hi"]) for st in live}
        if None not in {r[0] for r in ranges}:
            cond = None
            for lo, hi in ranges:
                c = (v >= lo) & (v < hi)
                cond = c if cond is None else (cond | c)
            scope = df.where(cond)
        bucket = F.coalesce(F.floor(v / F.lit(width)), F.lit(NULL_BUCKET))
        if level == 0 and first_counts is not None:
            counts = sorted(first_counts)
        else:
            counts = [(r["b"], r["count"]) for r in scope.groupBy(bucket.alias("b")).count().orderBy("b").collect()]
        if total is None:
            total = sum(int(c) for _, c in counts)
        for st in live:
            lo_b = None if st["lo"] is None else st["lo"] // width
            hi_b = None if st["hi"] is None else st["hi"] // width
            cum, chosen, size = 0, None, 0
            for b, c in counts:
                if lo_b is not None and not (lo_b <= b < max(hi_b, lo_b + 1)):
                    continue
                if st["rem"] < cum + c:
                    chosen, size = b, c
                    break
                cum += c
            if chosen is None:
                raise ValueError("rank is past the end of the data")
            st["rem"] -= cum
            if chosen == NULL_BUCKET:
                st["done"], st["val"] = True, None
            elif width == 1:
                st["done"], st["val"] = True, chosen
            else:
                st["lo"], st["hi"], st["size"] = chosen * width, (chosen + 1) * width, size
        live = [st for st in state if not st["done"]]
        if live and all(st.get("size", SMALL_BUCKET + 1) <= SMALL_BUCKET for st in live):
            level = len(tiers) - 1
        else:
            level += 1
    return [(st["val"], st["rem"]) for st in state], (total or 0)


def _locate(df: DataFrame, v: Column, rank: int, tiers=TIERS) -> tuple[int | None, int]:
    """Value of the ``rank``-th (0-based) row by ``v`` ascending, nulls last (see :func:`_locate_many`)."""
    return _locate_many(df, v, [rank], tiers)[0][0]


def exact_quantile_micros(df: DataFrame, micros: Column, q: float) -> int | None:
    """Linearly interpolated quantile ``q`` of non-null ``micros`` (positions 0..n-1)."""
    vals = df.where(micros.isNotNull())
    day = F.floor(micros / F.lit(DAY_US))
    hist = [(int(r["b"]), int(r["count"])) for r in vals.groupBy(day.alias("b")).count().collect()]
    n = sum(c for _, c in hist)
    if n == 0:
        return None
    pos = q * (n - 1)
    lo_rank = math.floor(pos)
    frac = pos - lo_rank
    ranks = [lo_rank] if frac == 0 or lo_rank + 1 >= n else [lo_rank, lo_rank + 1]
    found, _ = _locate_many(vals, micros, ranks, first_counts=hist)
    v_lo = found[0][0]
    if len(found) == 1:
        return v_lo
    v_hi = found[1][0]
    return int(math.floor(v_lo + frac * (v_hi - v_lo)))


def quantile_time_split(
    lines: DataFrame, q: float = 0.8, cutoff_micros: int | None = None, time_col: str = "order_time"
) -> DataFrame:
    """Split lines with a time at the interpolated ``q`` quantile of ``time_col``.

    A stored cutoff (microseconds of the zone-less time) takes precedence.
    Ties with the cutoff go to train.  Adds ``split`` and ``cutoff``.
    """
    timed = lines.where(F.col(time_col).isNotNull())
    us = ntz_micros(time_col)
    if cutoff_micros is None:
        cutoff_micros = exact_quantile_micros(timed, us, q)
    cut = micros_to_ntz(F.lit(cutoff_micros)) if cutoff_micros is not None else F.lit(None).cast("timestamp_ntz")
    return timed.withColumn("cutoff", cut).withColumn(
        "split", F.when(F.col(time_col) <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("test"))
    )


def approx_quantile_micros(df: DataFrame, micros: Column, q: float, rel_error: float = 0.01) -> int | None:
    """A value whose rank is within ``rel_error * n`` of ``q * n`` (Greenwald-Khanna sketch)."""
    accuracy = max(1, int(math.ceil(1.0 / rel_error)) * 10)
    row = df.where(micros.isNotNull()).agg(F.percentile_approx(micros, q, accuracy).alias("c")).collect()[0]
    return None if row["c"] is None else int(row["c"])


def approx_quantile_time_split(
    lines: DataFrame, q: float = 0.8, rel_error: float = 0.01, time_col: str = "order_time"
) -> DataFrame:
    """As :func:`quantile_time_split` with a sketch-based cutoff for very large histories."""
    timed = lines.where(F.col(time_col).isNotNull())
    cutoff = approx_quantile_micros(timed, ntz_micros(time_col), q, rel_error)
    return quantile_time_split(timed, q, cutoff_micros=cutoff, time_col=time_col)


def first_fraction(
    lines: DataFrame, fraction: float, time_col: str, tie_cols: list[str], id_col: str
) -> tuple[DataFrame, int, int]:
    """Flag the first ``floor(fraction * n)`` lines by (time nulls last, *tie_cols).

    Only the lines sharing the boundary time are ranked one by one; every
    other line is classified by comparing its time with the boundary.
    Returns the lines with a boolean ``train`` column, n and the kept count.
    """
    us = ntz_micros(time_col)
    day = F.coalesce(F.floor(us / F.lit(DAY_US)), F.lit(NULL_BUCKET))
    hist = [(int(r["b"]), int(r["count"])) for r in lines.groupBy(day.alias("b")).count().collect()]
    n = sum(c for _, c in hist)
    m = int(math.floor(fraction * n))
    if m == 0:
        return lines.withColumn("train", F.lit(False)), n, m
    if m >= n:
        return lines.withColumn("train", F.lit(True)), n, m
    (boundary, need), = _locate_many(lines, us, [m - 1], first_counts=hist)[0]
    # Rows tied with the boundary value; the last kept one is number need + 1.
    same = us.isNull() if boundary is None else (us == F.lit(boundary))
    before = us.isNotNull() if boundary is None else (us < F.lit(boundary))
    tied = lines.where(same).withColumn("_rn", F.row_number().over(Window.orderBy(*tie_cols, id_col)))
    kept_tied = tied.where(F.col("_rn") <= need + 1).select(F.col(id_col).alias("_kid"))
    flagged = lines.join(broadcast_if_small(kept_tied), F.col(id_col) == F.col("_kid"), "left")
    flagged = flagged.withColumn("train", before | F.col("_kid").isNotNull()).drop("_kid")
    return flagged, n, m


def cutoff_split(times: Column, cutoff: Column) -> Column:
    """'train' at or before the cutoff, 'test' after, null without a time."""
    return F.when(times.isNull(), F.lit(None)).when(times <= cutoff, F.lit("train")).otherwise(F.lit("test"))
