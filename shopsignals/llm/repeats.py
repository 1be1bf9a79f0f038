"""Remove long passages that occur more than once in a corpus, byte for byte.

Windows of 400 bytes (or another length) can only be equal if they share their anchor, so texts are
cut into runs of windows with one anchor. A run that occurs again as a whole is repeated throughout.
Runs that share an anchor but differ somewhere are laid out in shards, and a suffix array of
each shard, built by induced sorting, shows which of their windows occur twice. Where very many runs
share an anchor they are dealt to several shards, and the different windows of each shard are
matched with those of the others by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm import words
from shopsignals.llm.anchors import LENGTH, Hasher, runs
from shopsignals.llm.suffixes import repeated
from shopsignals.llm.tables import documents, keep

#: Runs with one anchor that go to one shard, and bytes of a shard, about.
TOGETHER = 1024
SHARD_BYTES = 1 << 20
TEXT = "coalesce(text, '')"
#: Bytes of text whose windows are hashed together; a task needs about 75 times as much memory.
FIND_BYTES = 1 << 19
#: Windows that are matched across shards together, by the bytes they all cover.
BLOCK = 16
MATCHED = ["text_key", "first", "last", "core", "windows"]


def batch_of(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.slices(batch.column("text"), FIND_BYTES):
            own = runs(texts, length)
            key = batch.column("text_key").to_numpy()[texts.first + own.text]
            yield batch_of(text_key=key, first=own.first, last=own.last, place=own.place, anchor=own.anchor.view(np.int64), whole=own.whole.view(np.int64))


def lay_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted run."""
    for batch in batches:
        data, bounds = words.flat(batch.column("text"))
        for i, wanted in enumerate(batch.column("runs").to_pylist()):
            text = data[bounds[i] : bounds[i + 1]]
            body = [text[r["first"] : r["last"] + length].tobytes() for r in wanted]
            names = ["anchor", "shard", "shards", "first", "place"]
            key = pa.array([batch.column("text_key")[i].as_py()] * len(wanted), pa.int64())
            yield pa.RecordBatch.from_arrays([key, *(pa.array([r[n] for r in wanted], pa.int64()) for n in names), pa.array(body, pa.binary())], ["text_key", *names, "body"])


def match(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches of repeated windows among the runs of one partition, and one of each window of runs dealt to several, in blocks."""
    table = pa.Table.from_batches(found) if (found := list(batches)) else None
    if not table:
        return
    data, bounds = words.flat(table.column("body").combine_chunks())
    key, first, shards = (table.column(c).to_numpy() for c in ("text_key", "first", "shards"))
    run = np.repeat(np.arange(len(key)), np.diff(bounds))
    place = np.arange(len(data))
    valid = place <= bounds[run + 1] - length
    twice, later = repeated(data, valid, length)
    starts = np.flatnonzero(twice & ~(np.append(False, twice[:-1]) & np.append(False, run[1:] == run[:-1])))
    ends = np.flatnonzero(twice & ~(np.append(twice[1:], False) & np.append(run[1:] == run[:-1], False)))
    at = run[starts]
    same = pa.array([[]] * len(at), pa.list_(pa.int64()))
    columns = [pa.array(key[at]), pa.array(first[at] + starts - bounds[at]), pa.array(first[at] + ends - bounds[at]), pa.array(np.zeros(len(at), np.int64)), same]
    yield pa.RecordBatch.from_arrays(columns, MATCHED)
    once = np.flatnonzero(valid & ~later & (shards[run] > 1))
    if len(once):
        at, hasher = run[once], Hasher(data)
        anchor = bounds[at] + (table.column("place").to_numpy() - first)[at]
        # Blocks lie alike around equal anchors, so equal windows are in blocks with equal cores.
        block = (anchor - once) // BLOCK
        heads = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (np.diff(once) > 1) | (at[1:] != at[:-1])))
        core = (anchor - BLOCK * block)[heads]
        core = hasher.of(core, core + length - BLOCK + 1).view(np.int64) | 1
        windows = pa.ListArray.from_arrays(pa.array(np.append(heads, len(once)), pa.int32()), pa.array(hasher.every(length)[once].view(np.int64)))
        own = (first[at] + once - bounds[at])[heads]
        yield pa.RecordBatch.from_arrays([pa.array(key[at[heads]]), pa.array(own), pa.array(own), pa.array(core), windows], MATCHED)


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All windows of ``length`` bytes that start more than once: text_key (a hash of the text) and an array of first and last starts."""
    texts = docs.select(F.expr(f"xxhash64({TEXT})").alias("text_key"), F.expr(TEXT).alias("text")).filter(F.octet_length("text") >= length)
    found = keep(texts.mapInArrow(lambda b: find_runs(b, length), "text_key long, first long, last long, place long, anchor long, whole long"))
    one = F.min(F.struct("text_key", "first", "last", "place")).alias("one")
    kinds = keep(found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), one))
    again = found.join(kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("text_key", "first", "last")

    crowds = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    shards = F.ceil(F.col("kinds") / TOGETHER)
    open_runs = kinds.join(crowds, "anchor").select("anchor", F.pmod("whole", shards).alias("shard"), shards.alias("shards"), "one.*")
    open_runs = keep(open_runs)
    size = open_runs.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    wanted = open_runs.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "shard", "shards", "first", "last", "place")).alias("runs"))
    one_each = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    laid = one_each.join(wanted, "text_key").mapInArrow(lambda b: lay_out(b, length), "text_key long, anchor long, shard long, shards long, first long, place long, body binary")
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // SHARD_BYTES))
    matched = keep(laid.repartition(parts, "anchor", "shard").mapInArrow(lambda b: match(b, length), "text_key long, first long, last long, core long, windows array<long>"))
    blocks = matched.filter("core <> 0")
    shared = blocks.join(blocks.groupBy("core").count().filter("count > 1").select("core"), "core")
    single = shared.select("text_key", "first", F.posexplode("windows").alias("step", "window"))
    across = single.join(single.groupBy("window").count().filter("count > 1").select("window"), "window")
    across = across.select("text_key", (F.col("first") + F.col("step")).alias("first"), (F.col("first") + F.col("step")).alias("last"))
    stretches = again.unionByName(matched.filter("core = 0").select("text_key", "first", "last")).unionByName(across)
    return stretches.distinct().groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("repeats"))


def covered(repeats: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """The byte ranges that repeated windows cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for r in repeats or []:
        start, end = r["first"], r["last"] + length
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows and columns of ``docs`` with every repeated passage cut out of ``text``.

    A byte goes if some string of ``length`` bytes over it also starts elsewhere in the corpus, be it in the same text; all
    occurrences go, judged on the texts as given. Adds cut_bytes, cut_removed, cut_spans and cut_sha256 (of the
    bytes left). Characters cut in half are left out of the text. Null and short texts stay as they are, repeated
    rows lose all they share, and an empty table gives an empty result.
    """
    keyed = docs.withColumn("_key", F.expr(f"xxhash64({TEXT})"))
    repeats = repeated_windows(docs, length).withColumnRenamed("text_key", "_key").withColumnRenamed("repeats", "_repeats")
    rows = keyed.join(repeats, "_key", "left").drop("_key")
    kept = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, out = batch.column("text"), []
            for value, repeats in zip(text, batch.column("_repeats").to_pylist(), strict=True):
                data = (value.as_py() or "").encode()
                spans = covered(repeats, length)
                bounds = [0, *(x for s in spans for x in s), len(data)]
                left = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
                new = left.decode(errors="ignore") if value.is_valid else None
                out.append((new, len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest()))
            new, *rest = zip(*out, strict=True) if out else [()] * 5
            columns = [pa.array(new, text.type) if n == "text" else batch.column(n) for n in kept]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, rest, kinds)], [*kept, "cut_bytes", "cut_removed", "cut_spans", "cut_sha256"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return rows.mapInArrow(cut, f"{schema}, cut_bytes long, cut_removed long, cut_spans long, cut_sha256 string")


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages that occur more than once, and the text it keeps."""
    cut = remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "text", *(F.col(f"cut_{a}").alias(b) for a, b in (("bytes", "n_bytes"), ("removed", "n_removed"), ("spans", "n_spans"), ("sha256", "kept_sha256"))))
