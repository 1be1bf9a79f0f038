"""Split a corpus into shards of near equal size, keeping equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the shard with the least bytes so far, taken from a heap. The driver
only sees how many groups there are of each size, with sizes kept to 12
significant bits, so its work is bounded by the number of such sizes (some
tens of thousands for any corpus) and not by the number of groups. Groups of
one size are interchangeable and take the places of that size by number.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm.tables import documents, number

SHARDS = 16


def least_loaded(sizes: list[tuple[int, int, int]], shards: int) -> dict[int, list[int]]:
    """For each (level, number of groups, their bytes): how many of its groups the first i + 1 shards take.

    Whole rounds of a level are dealt at once: as long as every shard would get a
    group before any gets its second, dealing them one by one gives the same.
    """
    heap = [(0.0, s) for s in range(shards)]
    plan = {}
    for level, groups, total in sorted(sizes, reverse=True):
        each, taken = total / groups, [0] * shards
        spread = (max(heap)[0] - heap[0][0]) / each if each else 0
        rounds = max(0, int(groups / shards - spread) - 1)
        if rounds:
            taken = [rounds] * shards
            heap = [(load + rounds * each, s) for load, s in heap]
        for _ in range(groups - rounds * shards):
            load, s = heap[0]
            heapq.heapreplace(heap, (load + each, s))
            taken[s] += 1
        for s in range(1, shards):
            taken[s] += taken[s - 1]
        plan[level] = taken
    return plan


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text; others are ignored).

    Returns doc_id, size (UTF-8 bytes and 1), text_crc32, law ("bytes"), shard, slot (gapless
    from 0 in each shard) and grown_shard (null: sizes decide, not keys). A null text counts as an
    empty one; repeated rows stay together; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    same = ["size", "text_crc32", "text_hash"]
    groups = rows.groupBy(*same).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    groups = groups.withColumn("low", F.expr("greatest(length(bin(bytes)) - 12, 0)"))
    groups = groups.select(*same, "bytes", F.expr("shiftleft(shiftright(bytes, low), low)").alias("level"))
    levels = groups.groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("total")).collect()
    plan = least_loaded([tuple(r) for r in levels], shards)
    places = docs.sparkSession.createDataFrame(list(plan.items()), "level long, upto array<long>")
    ranked = number(groups, ["level"], same, "place").join(places, "level")
    placed = ranked.select(*same, F.expr("size(filter(upto, x -> x <= place))").alias("shard"))
    out = number(rows.join(placed, same), ["shard"], ["doc_id", *same], "slot")
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return assign_shards(documents(spark, data_dir))
