"""Link documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

The Jaccard distance is a metric, so distances to a pivot bound those between other
texts: two texts at most 0.25 apart are at distances from any pivot that differ by at most 0.25.
Over a whole corpus that tells little, as most texts share nothing and all lie at distance
1. Texts are therefore first brought together by their rarest common shingles, and pivots divide the
cells that this leaves:

1. Equal sets become one.
2. Of each set the ``SKETCH`` shingles with the smallest hashes are ordered by how rare they are. Two similar
   sets share so many of these that they must share one of the first few; those name the cells.
3. A cell is joined by pivots: the first text is compared with all others, and each further one only with
   those outside its component that the triangle inequality leaves. Cells too large for one
   task are cut into regions that all hold the same pivots. Of the texts that stay outside the pivots' component,
   those that share too few of their shingles with all others together have no partner; the rest are
   then joined with every region, so that no link is lost.

If a sketch of a pair holds its whole set, the two always share the required shingles. For two longer texts the
chance that a similar pair shares fewer is under 1e-11.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm import words
from shopsignals.llm.components import components
from shopsignals.llm.tables import documents, keep

SHINGLE = 5
#: Percent of the union that two linked sets share at least.
LEAST = 75
SKETCH = 64
#: Of a full sketch's shingles, how many a similar pair shares at least (a binomial tail of 1e-11 for 64 draws at 0.75).
SHARED = 22
#: The smallest hashes of similar sets agree so often that a text sharing none of so many has no partner (a chance of 1e-15).
FIRST = 24
#: Of the cells with more than ``CROWD`` sets, how many a set is in at most (a pair misses all with a chance of 1e-9), and
#: how many of those are joined at first.
WIDE = 16
TRIED = 2
CROWD = 256
REGION = 512
PIVOTS = 8
TEXT_KEY = "xxhash64(coalesce(text, ''))"
ROW_KEY = "xxhash64(doc_id, coalesce(text, ''))"
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0x27D4EB2F165667C5], np.uint64)


def shingle_sets(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order of hash, and where each text's begin (one more at the end).

    A text with fewer words than a shingle has its whole row of words as the only one; one without words has none.
    """
    own, firsts = words.word_hashes(texts)
    count = np.diff(firsts)
    n = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(text)) + np.repeat(firsts[:-1] - (np.cumsum(n) - n), n)
    length = np.minimum(count[text], SHINGLE)
    padded = np.append(own, np.zeros(SHINGLE, np.uint64))
    value = length.astype(np.uint64)
    for i, m in enumerate(_MIXERS):
        value = value + np.where(i < length, padded[start + i], np.uint64(0)) * m
    value = words.mix(value) >> np.uint64(24)
    # 40 bits of hash below the number of the text: one sort orders all sets.
    bits = np.uint64(40)
    keys = np.unique((text.astype(np.uint64) << bits) | value)
    return keys & np.uint64((1 << 40) - 1), np.searchsorted(keys >> bits, np.arange(len(n) + 1))


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.slices(batch.column("text")):
            values, bounds = shingle_sets(texts)
            size = np.diff(bounds)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(values))])
            whole = words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64)).view(np.int64)
            kept = np.minimum(size, SKETCH)
            upto = np.concatenate([[0], np.cumsum(kept)])
            rows = np.arange(upto[-1]) + np.repeat(bounds[:-1] - upto[:-1], kept)
            lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(values[rows].astype(np.int64)))
            ids = [batch.column(c).slice(texts.first, len(size)) for c in ("doc_id", "text_key", "row_key")]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(size), pa.array(whole), lists], ["doc_id", "text_key", "row_key", "size", "set_key", "sketch"])


def cells(sets: DataFrame) -> DataFrame:
    """The cells in which similar sets meet: cell, set_key, turn (how many larger cells the set is in before it) and regions. Sets that can't have a partner are in none."""
    first = sets.select("set_key", F.explode(F.slice("sketch", 1, FIRST)).alias("shingle"))
    shared = first.join(first.groupBy("shingle").count().filter("count > 1"), "shingle").select("set_key").distinct()
    near = keep(sets.join(shared, "set_key"))
    every = near.select("set_key", F.explode("sketch").alias("shingle"))
    held = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    # Shingles of one set alone come first in the order; only their number matters.
    ordered = every.join(held, "shingle").groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct(F.least("held", F.lit(CROWD + 1)).alias("held"), "shingle"))).alias("common"))
    # Besides what it shares, a partner holds a third of the set's size at most; a full sketch can hold all of that.
    whole = F.least(F.ceil(F.col("size") * LEAST / 100), SKETCH - F.floor(F.col("size") * (100 - LEAST) / LEAST))
    need = F.when(F.col("size") <= SKETCH, whole).otherwise(F.lit(SHARED))
    upto = F.greatest(F.size("common") - need + 1, F.lit(0)).cast("int")
    first_few = near.join(ordered, "set_key").select("set_key", F.slice("common", F.lit(1), upto).alias("common"))
    rare = F.filter("common", lambda x: x["held"] <= CROWD)
    # Widely held shingles are in order of hash, so a similar set lacks each of them with a chance of 1/4 at most.
    wide = F.slice(F.filter("common", lambda x: x["held"] > CROWD), 1, WIDE)
    keys = first_few.select("set_key", F.explode(F.concat(F.transform(rare, lambda x: F.struct(F.lit(0).alias("turn"), x["shingle"].alias("shingle"))), F.transform(wide, lambda x, i: F.struct(i.alias("turn"), x["shingle"].alias("shingle"))))).alias("key"))
    keys = keep(keys.select("set_key", "key.*"))
    members = keys.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("set_key").cast("decimal(20,0)")).alias("who")).filter("n > 1")
    # Shingles held by exactly the same sets name one cell.
    named = members.groupBy("n", "who").agg(F.min("shingle").alias("shingle"))
    return keys.join(named, "shingle").select(F.col("shingle").alias("cell"), "set_key", "turn", F.ceil(F.col("n") / REGION).cast("int").alias("regions"))


def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of many sets: by how many sets each is held, and one of these."""
    for batch in batches:
        for texts in words.slices(batch.column("text")):
            values, bounds = shingle_sets(texts)
            keys = np.repeat(batch.column("set_key").slice(texts.first, len(bounds) - 1).to_numpy(), np.diff(bounds))
            distinct, first, held = np.unique(values, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.astype(np.int64)), pa.array(held), pa.array(keys[first])], ["shingle", "held", "set_key"])


def own_shingles(texts: DataFrame, members: DataFrame) -> DataFrame:
    """How many shingles a set of ``members`` (text_key, set_key) shares with no other of them: set_key, own. Sets without any are left out."""
    held = texts.join(members.select("text_key", "set_key").distinct(), "text_key").select("set_key", "text").mapInArrow(holders, "shingle long, held long, set_key long")
    alone = held.groupBy("shingle").agg(F.sum("held").alias("held"), F.min("set_key").alias("set_key")).filter("held = 1")
    return alone.groupBy("set_key").agg(F.count(F.lit(1)).alias("own"))


def join_region(values: np.ndarray, size: np.ndarray, apart: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever is similar among non-empty sets, as pairs of their numbers.

    ``values`` holds the sets' elements end to end, ``size`` how many each has. With ``apart``, only pairs with one
    of the marked sets are looked for.
    """
    # Elements numbered from 0, so that marking those of one set tells which elements of the others it shares.
    numbers = np.unique(values, return_inverse=True)[1].astype(np.int32)
    sets = np.split(numbers, np.cumsum(size)[:-1])
    marked = np.zeros(len(numbers), bool)
    label, links, pivots = np.arange(len(sets)), [], []
    order = np.arange(len(sets)) if apart is None else np.flatnonzero(apart)
    done = np.zeros(len(sets), bool)
    for i in order.tolist():
        done[i] = True
        # Sizes and the distances to earlier pivots leave out pairs that can't be similar; an unknown distance leaves out none.
        open_ = ~done & (label != label[i]) & (100 * np.minimum(size, size[i]) >= LEAST * np.maximum(size, size[i]))
        for distance in pivots:
            open_ &= ~(np.abs(distance - distance[i]) > 1 - LEAST / 100 + 1e-9)
        rows = np.flatnonzero(open_)
        if not len(rows):
            continue
        marked[sets[i]] = True
        both = np.add.reduceat(marked[np.concatenate([sets[j] for j in rows])], np.cumsum(size[rows]) - size[rows], dtype=np.int64)
        marked[sets[i]] = False
        union = size[rows] + size[i] - both
        for j in rows[100 * both >= LEAST * union].tolist():
            links.append((i, j))
            label[label == label[j]] = label[i]
        if len(pivots) < PIVOTS and len(rows) >= 16:
            distance = np.full(len(sets), np.nan)
            distance[rows] = 1 - both / union
            distance[i] = 0.0
            pivots.append(distance)
    return links


def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set once for every region it belongs to, as 5 bytes a shingle."""
    for batch in batches:
        places = batch.column("places")
        for texts in words.slices(batch.column("text")):
            values, bounds = shingle_sets(texts)
            data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :5])
            out = [(p["cell"], p["region"], p["other"], key, data[bounds[i] : bounds[i + 1]].tobytes())
                   for i, key in enumerate(batch.column("set_key").slice(texts.first, len(bounds) - 1).to_pylist())
                   for p in places[texts.first + i].as_py()]
            columns = zip(*out, strict=True) if out else [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["cell", "region", "other", "set_key", "shingles"])


def join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each region; its rows come one after another."""

    def flush(keys: list[int], sets: list[bytes], other: list[bool]) -> pa.RecordBatch:
        raw = np.frombuffer(b"".join(sets), np.uint8).reshape(-1, 5)
        values = np.pad(raw, ((0, 0), (0, 3))).view(np.uint64).ravel()
        found = join_region(values, np.array([len(s) // 5 for s in sets]), np.array(other) if any(other) else None)
        return pa.RecordBatch.from_arrays([pa.array([keys[i] for i, _ in found], pa.int64()), pa.array([keys[j] for _, j in found], pa.int64())], ["a", "b"])

    at, keys, sets, other = None, [], [], []
    for batch in batches:
        for cell, region, apart, key, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (cell, region) != at:
                if len(keys) > 1:
                    yield flush(keys, sets, other)
                at, keys, sets, other = (cell, region), [], [], []
            if not keys or key != keys[-1]:
                keys.append(key)
                sets.append(data)
                other.append(apart)
    if len(keys) > 1:
        yield flush(keys, sets, other)


def links_of(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Links between the sets placed in regions (cell, region, other, set_key), as set_keys a and b."""
    wanted = places.groupBy("text_key", "set_key").agg(F.collect_list(F.struct("cell", "region", "other")).alias("places"))
    laid = texts.join(wanted, "text_key").select("set_key", "text", "places").mapInArrow(lay_out, "cell long, region int, other boolean, set_key long, shingles binary")
    return keep(laid.repartition("cell", "region").sortWithinPartitions("cell", "region", "set_key").mapInArrow(join_regions, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """The class of every row of ``docs`` (columns doc_id and text; others are ignored).

    Returns doc_id, n_shingles, component_id, the smallest doc_id that is reachable by links, and row_key, a hash of id and text. A-Z count as a-z. Texts
    without words (or null) have no shingles and no links, not even with each other. Repeated rows
    are in one class. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.expr("coalesce(text, '')").alias("text"), F.expr(TEXT_KEY).alias("text_key"), F.expr(ROW_KEY).alias("row_key"))
    kept = keep(rows.mapInArrow(sketch, "doc_id long, text_key long, row_key long, size long, set_key long, sketch array<long>"))
    full = kept.filter("size > 0")
    sets = full.groupBy("set_key").agg(F.min("text_key").alias("text_key"), F.min("size").alias("size"), F.first("sketch").alias("sketch"))
    sets = keep(sets)
    met = keep(cells(sets).join(sets.select("set_key", "text_key"), "set_key"))
    texts = rows.filter("text <> ''").groupBy("text_key").agg(F.first("text").alias("text"))

    region = F.pmod(F.xxhash64("set_key"), F.col("regions")).cast("int")
    inner = met.select("cell", region.alias("region"), F.lit(False).alias("other"), "set_key", "text_key")
    tried = inner.join(met.filter((F.col("regions") > 1) & (F.col("turn") >= TRIED)).select("cell", "set_key"), ["cell", "set_key"], "left_anti").select(inner.columns)
    # Cells of several regions: the same few texts go to all of them, so that what is close to these meets.
    large = met.filter("regions > 1")
    drawn = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("regions") * (REGION // PIVOTS)) == 0
    first = large.filter(drawn).groupBy("cell", "regions").agg(F.slice(F.array_sort(F.collect_set(F.struct("set_key", "text_key"))), 1, 2 * PIVOTS).alias("pivots"))
    spread = first.select("cell", F.explode(F.sequence(F.lit(0), F.col("regions") - 1)).alias("region"), F.lit(False).alias("other"), F.explode("pivots").alias("p")).select("cell", "region", "other", "p.*")
    links = links_of(texts, tried.unionByName(spread).distinct())
    roots = keep(components(links))

    # Texts outside the largest component of such a cell may still have partners in any of its regions.
    named = large.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    sizes = named.groupBy("cell", "root").count().groupBy("cell").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    outside = keep(named.join(sizes, "cell").filter("root <> main").select("cell", "regions", "set_key", "text_key"))
    # A partner alone holds ``LEAST`` percent of a set's shingles, so all other sets together hold no fewer.
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    able = sets.select("set_key", "size").join(own_shingles(texts, large), "set_key", "left").filter(100 * shared >= LEAST * F.col("size"))
    guests = outside if outside.isEmpty() else keep(outside.join(able.select("set_key"), "set_key", "left_semi"))
    if not guests.isEmpty():
        everywhere = guests.select("cell", F.explode(F.sequence(F.lit(0), F.col("regions") - 1)).alias("region"), F.lit(True).alias("other"), "set_key", "text_key")
        rest = inner.join(guests.select("cell").distinct(), "cell").join(outside.select("cell", "set_key"), ["cell", "set_key"], "left_anti")
        more = links_of(texts, everywhere.unionByName(rest.select(everywhere.columns)))
        roots = keep(components(links.unionByName(more)))

    of_set = kept.select("doc_id", "row_key", "size", F.when(F.col("size") > 0, F.col("set_key")).alias("node"))
    joined = of_set.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = joined.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(lowest, "root", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "row_key")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all near copies but the one with the smallest doc_id.

    Of repeated rows one stays. Texts without words have no copies and stay.
    """
    stay = near_copies(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("row_key").alias("_row"))
    return docs.withColumn("_row", F.expr(ROW_KEY)).join(stay.distinct(), "_row").dropDuplicates(["_row"]).select(*docs.columns)


def corpus_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies."""
    return near_copies(documents(spark, data_dir))
