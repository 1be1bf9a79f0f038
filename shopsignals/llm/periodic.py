"""Find stretches of words that repeat with a period, and cut them down to their first period.

A stretch of smallest period q that cannot be extended is a maximal pair: the words at its start
and the words q places later agree for length - q words, and neither the word before nor the word after them does.
So the pairs come from a tree of LCP intervals, built bottom-up over the sorted suffixes of a text. Each interval
holds its places in order; when two intervals meet, a place pairs with the nearest place of the
other one if their left words differ and their distance is at most the common prefix. Only
suffixes whose first words occur after at least two different left words can start such a pair; no others are sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm import words

LEAST_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def window_keys(hashes: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where ``length`` words of one text start, and a key that equal windows of the same text share."""
    texts = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    ends = np.repeat(firsts[1:], np.diff(firsts))
    places = np.flatnonzero(np.arange(len(hashes)) + length <= ends)
    if not len(places):
        return places, np.zeros(0, np.uint64)
    keys = hashes.copy()
    for i in range(1, length):
        keys[:-i] = keys[:-i] + hashes[i:] * np.cumprod(np.full(i, _STEP))[-1]
    return places, words.mix(words.mix(keys[places]) + texts[places])


def branching(hashes: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """The places whose next ``length`` words stand in the same text after different left words (or at its start), in rising order."""
    places, keys = window_keys(hashes, firsts, length)
    if not len(places):
        return places
    left = np.roll(hashes, 1)
    # A text's first word has no left word: a value of its own, as no two first words share a text.
    left[firsts[:-1][np.diff(firsts) > 0]] = 0
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lefts = left[places]
    mixed = np.minimum.reduceat(lefts, heads) != np.maximum.reduceat(lefts, heads)
    return np.sort(places[np.repeat(mixed, np.diff(np.append(heads, len(places))))])


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given places ordered by text and suffix, and how many words each shares with the one before (0 across texts).

    Blocks of 1, 2, 4... words get ranks until the ranks tell all places of a text apart.
    """
    at = np.arange(len(symbols))
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    while True:
        own = np.lexsort((ranks[-1][places], ends[places]))
        order = places[own]
        same_text = ends[order[1:]] == ends[order[:-1]]
        if not (same_text & (ranks[-1][order[1:]] == ranks[-1][order[:-1]])).any():
            break
        width, last = 1 << (len(ranks) - 1), ranks[-1].astype(np.int64)
        follow = np.where(at + width < ends, last[np.minimum(at + width, len(last) - 1)] + 1, 0)
        ranks.append(np.unique(last * (last.max() + 2) + follow, return_inverse=True)[1].astype(np.int32))
    one, two, common = order[:-1], order[1:], np.zeros(max(len(order) - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + common, two + common
        inside = same_text & (a < ends[one]) & (b < ends[two])
        rank = ranks[level]
        common += np.where(inside & (rank[np.minimum(a, len(rank) - 1)] == rank[np.minimum(b, len(rank) - 1)]), 1 << level, 0)
    return order, np.append(0, common)


def periodic_pairs(places: list[int], common: list[int], left: dict[int, int], least: int) -> dict[tuple[int, int], int]:
    """Walk the LCP intervals bottom-up: the smallest period of every (start, end) of at least ``least`` words and two periods."""
    found: dict[tuple[int, int], int] = {}

    def meet(one: list[int], two: list[int], depth: int) -> list[int]:
        small, large = sorted((one, two), key=len)
        for place in small if 2 * depth >= least else ():
            at = bisect(large, place)
            for other in large[max(at - 1, 0) : at + 1]:
                period = abs(place - other)
                if period <= depth and period + depth >= least and left[place] != left[other]:
                    start = min(place, other)
                    span = (start, start + period + depth)
                    found[span] = min(period, found.get(span, period))
        for place in small:
            insort(large, place)
        return large

    open_: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for place, depth in [*zip(places, common, strict=True), (-1, 0)]:
        while open_ and open_[-1][0] > depth:
            above, before = open_.pop()
            current = meet(before, current, above)
        if depth:
            open_.append((depth, current))
        current = [place]
    return found


def find_runs(hashes: np.ndarray, firsts: np.ndarray, least: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """For each text its periodic stretches as (first word, length, smallest period), by start and period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in firsts[1:]]
    # At least half of a stretch of ``least`` words, or a whole period, stands again one period later.
    places = branching(hashes, firsts, (least + 1) // 2)
    if not len(places):
        return out
    # Only texts that hold such places are sorted.
    text = np.searchsorted(firsts, places, "right") - 1
    chosen = np.unique(text)
    lengths = np.diff(firsts)[chosen]
    heads = np.cumsum(lengths) - lengths
    moved = np.repeat(firsts[chosen] - heads, lengths) + np.arange(lengths.sum())
    shift = (firsts[chosen] - heads)[np.searchsorted(chosen, text)]
    order, common = sorted_suffixes(hashes[moved], np.repeat(heads + lengths, lengths), places - shift)
    whole = moved[order]
    left = {int(p): int(hashes[p - 1]) for p in whole}
    left |= {int(p): -1 for p in np.intersect1d(whole, firsts)}
    for (start, end), period in periodic_pairs(whole.tolist(), common.tolist(), left, least).items():
        of = int(np.searchsorted(firsts, start, "right")) - 1
        out[of].append((start - int(firsts[of]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, joined by single spaces, without those a run holds after its first period."""
    own = text.split()
    if runs:
        kept = np.ones(len(own), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        own = [own[i] for i in np.flatnonzero(kept)]
    return b" ".join(own)


def collapse_runs(docs: DataFrame, name: str = "doc_id", least: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs``: its ``name`` column, its periodic runs and ``collapsed``, its text with one period left of each.

    A run is a stretch of at least ``least`` words and two periods that no neighbouring word extends; start counts
    words from 0. Words are split at ASCII white space and keep their case. A null, empty or blank text has no runs and
    collapses to an empty text. Rows are read one by one, so repeated rows give repeated results, an empty table an empty one,
    and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                starts, ends, firsts = words.spans(texts)
                runs = find_runs(words.hashes(texts, starts, ends, fold=False), firsts, least)
                data, bounds = texts.data.tobytes(), texts.bounds.tolist()
                left = [collapse(data[a:b], r) for a, b, r in zip(bounds[:-1], bounds[1:], runs, strict=True)]
                own = batch.column(name).slice(texts.first, len(runs))
                found = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
                yield pa.RecordBatch.from_arrays([own, pa.array(found, pa.list_(RUN)), pa.array(left, pa.string())], [name, "runs", "collapsed"])

    kind = docs.schema[name].dataType.simpleString()
    return docs.select(name, "text").mapInArrow(scan, f"{name} {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one (ties: first start, then smallest period) and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shortness"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.concat_ws("", lines).alias("lines"), "collapsed", "runs")
    start, length, period = F.col("best.start"), -F.col("best.shortness"), F.col("best.period")
    return rows.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "runs",
    )
