"""Interleave sources so that every stretch of the corpus holds each source by its target weight.

Pfair scheduling. A source of weight w out of a total W owns w of every W
slots. Its k-th block may not start before slot floor(k W / w) and must be
done by slot ceil((k + 1) W / w); of the blocks that may start, the one with
the earliest deadline goes first. A source is then never a whole block ahead of
or behind its share. Such a schedule repeats after W slots, so the driver
computes one period per phase, whatever the size of the corpus. A phase ends
when a source runs out; the others go on by their weights.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm.tables import documents, number

BLOCK = 16
PERIOD = 1000


def period(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one period of sum(weights) slots, by earliest deadline."""
    total = sum(weights.values())
    waiting = [(0, -(-total // w), s, 0) for s, w in weights.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, str, int]] = []
    slots: dict[str, list[int]] = {s: [] for s in weights}
    for t in range(total):
        while waiting and waiting[0][0] <= t:
            _, due, s, k = heapq.heappop(waiting)
            # Of two blocks with one deadline, the one whose successor may start before it goes first.
            overlap = (k + 1) * total % weights[s] != 0
            heapq.heappush(ready, (due, not overlap, s, k))
        _, _, s, k = heapq.heappop(ready)
        slots[s].append(t)
        if k + 1 < weights[s]:
            heapq.heappush(waiting, ((k + 1) * total // weights[s], -(-(k + 2) * total // weights[s]), s, k + 1))
    return slots


def phases(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple[str, int, int, int, int, list[int]]]:
    """Per phase and source: (source, its first block, first slot, slots per period, blocks taken, slots in a period)."""
    done, start, out = dict.fromkeys(blocks, 0), 0, []
    while active := {s: weights[s] for s in blocks if done[s] < blocks[s]}:
        slots, total = period(active), sum(active.values())
        last = min(((blocks[s] - done[s] - 1) // w * total + slots[s][(blocks[s] - done[s] - 1) % w]) for s, w in active.items())
        for s, w in active.items():
            taken = last // total * w + bisect_left(slots[s], last % total + 1)
            out.append((s, done[s], start, total, taken, slots[s]))
            done[s] += taken
        start += last + 1
    return out


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """All rows and columns of ``docs`` with ``mix_slot`` and ``mix_place``, the order to read them in.

    ``weights`` maps a source to its target weight; without it, weights go by the square root
    of the sources' sizes, which lifts small sources. A source it doesn't name (a null source is one
    called "") gets the smallest weight in it. Weights are rounded to whole shares of about
    ``PERIOD``, 1 at least. No row is dropped or repeated. Each block holds ``block`` documents of one
    source (its last may hold fewer); ``mix_slot`` numbers the blocks and ``mix_place`` the
    documents of a block. An empty table gives an empty result. Sources are taken to be a bounded list,
    as weights are set for them.
    """
    named = docs.withColumn("_source", F.coalesce(F.col("source"), F.lit("")))
    counts = {r["_source"]: r["count"] for r in named.groupBy("_source").count().collect()}
    target = weights or {s: n**0.5 for s, n in counts.items()}
    target = {s: target.get(s, min(target.values())) for s in counts}
    whole = sum(target.values())
    shares = {s: max(1, round(PERIOD * w / whole)) for s, w in target.items()}
    plan = phases({s: -(-n // block) for s, n in counts.items()}, shares)
    schema = "_s string, _first long, _start long, _period long, _taken long, _slots array<long>"
    plan = docs.sparkSession.createDataFrame(plan, schema)
    ranked = number(named, ["_source"], ["doc_id", F.xxhash64("text")], "_rank")
    blocks = ranked.withColumn("_block", F.floor(F.col("_rank") / block))
    here = (F.col("_source") == F.col("_s")) & (F.col("_block") >= F.col("_first")) & (F.col("_block") < F.col("_first") + F.col("_taken"))
    slot = F.expr("_start + (_block - _first) div size(_slots) * _period + _slots[cast((_block - _first) % size(_slots) as int)]")
    return blocks.join(F.broadcast(plan), here).select(*docs.columns, slot.alias("mix_slot"), (F.col("_rank") % block).cast("int").alias("mix_place"))


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's source and its place in the mixed corpus."""
    return mix(documents(spark, data_dir)).select("doc_id", "source", "mix_slot", "mix_place")
