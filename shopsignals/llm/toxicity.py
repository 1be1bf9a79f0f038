"""Score whole texts for toxicity by their highest-scoring passages.

Each word has a log-odds score learned from labelled documents. A word shares a
Dirichlet prior with the words that begin alike, so that an unseen inflection takes the
odds of its stem. Words without evidence cost a little, so a passage only
grows while insults stay near each other. One pass over a text finds all its maximal
passages. Log-odds scores make the best passage of a clean text of n words follow
an extreme-value law, in which about n exp(-S) passages reach S by chance; that
number turns the significant passages of a text into one score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm import words
from shopsignals.llm.tables import documents, keep

TRAINING_ROWS = 20_000
STEMS = (4, 6)
PRIOR = 2.0
MARGIN = 0.5
STEP_COST = 0.05
LEAST_COUNT = 3
REJECT_SCORE = 0.5


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def features(texts: words.Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """For every word, hashes of its first 4 bytes, of its first 6 and of the whole; and each text's first word."""
    starts, ends, firsts = words.spans(texts)
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    padded[: len(texts.data)] += np.where((texts.data >= 65) & (texts.data <= 90), 32, 0).astype(np.uint8)
    stems, stem = [], np.zeros(len(starts), np.uint64)
    for i in range(max(STEMS)):
        at = starts + i
        stem = (stem << np.uint64(8)) | np.where(at < ends, padded[at], 0).astype(np.uint64)
        if i + 1 in STEMS:
            stems.append(words.mix(stem + np.uint64(i)))
    return [*stems, words.hashes(texts, starts, ends)], firsts


def feature_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and how many other texts hold each feature: level, feature, toxic, clean."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("toxic").to_numpy()
            for texts in words.slices(batch.column("text")):
                levels, firsts = features(texts)
                toxic, n = label[texts.first : texts.first + len(firsts) - 1], len(firsts) - 1
                text = np.repeat(np.arange(n), np.diff(firsts))
                for level, own in enumerate(levels):
                    distinct, which = np.unique(own, return_inverse=True)
                    which, holder = np.divmod(np.unique(which * n + text), n)
                    bad = np.bincount(which, toxic[holder], len(distinct)).astype(np.int64)
                    both = np.bincount(which, minlength=len(distinct))
                    columns = [np.full(len(distinct), level, np.int32), distinct.view(np.int64), bad, both - bad]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["level", "feature", "toxic", "clean"])

    counts = labelled.mapInArrow(count, "level int, feature long, toxic long, clean long")
    return counts.groupBy("level", "feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per feature level, the sorted features that mark toxic texts, with the toxic and the (rescaled) other texts that hold them.

    A feature is kept if its split between the two is too uneven for chance, given how many features there are.

    Learns from at most ``rows`` labelled documents, chosen by a hash of their ids, none of them held out. A
    document with two labels counts as toxic if one says so.
    """
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = keep(feature_counts(texts))
    (bad, good), kinds = chosen.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first(), counts.count()
    found = counts.filter(F.col("toxic") >= LEAST_COUNT).toPandas()
    bad, good = max(bad or 0, 1), max(good or 0, 1)
    share = found.toxic / (found.toxic + found.clean)
    usual = bad / (bad + good)
    surprise = found.toxic * np.log(share / usual) + found.clean * np.log(np.maximum(1 - share, 1e-12) / (1 - usual))
    found = found[(share > usual) & (surprise > np.log(kinds))]
    model = []
    for level in range(len(STEMS) + 1):
        own = found[found.level == level]
        keys = own.feature.to_numpy().view(np.uint64)
        order = np.argsort(keys)
        model.append((keys[order], own.toxic.to_numpy(float)[order], own.clean.to_numpy(float)[order] * bad / good))
    return model


def look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def word_scores(levels: list[np.ndarray], model: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Log-odds of each word: every level's counts are added to a prior with the odds of the level before."""
    scores = np.full(len(levels[0]), -STEP_COST)
    hit = np.flatnonzero(np.logical_or.reduce([look_up(m[0], keys) >= 0 for keys, m in zip(levels, model, strict=True)]))
    share = np.full(len(hit), 0.5)
    for keys, (table, toxic, clean) in zip(levels, model, strict=True):
        at = look_up(table, keys[hit])
        bad, good = (np.where(at >= 0, np.append(x, 0)[at], 0) for x in (toxic, clean))
        share = (bad + PRIOR * share) / (bad + good + PRIOR)
    odds = np.log(share) - np.log1p(-share) - MARGIN
    scores[hit] = np.where(odds > 0, odds, -STEP_COST)
    return scores


def spare_repeats(scores: np.ndarray, keys: np.ndarray, firsts: np.ndarray) -> None:
    """Let a word count as evidence only where it first stands in a text: a line repeated many times proves no more than one."""
    hit = np.flatnonzero(scores > 0)
    text = np.searchsorted(firsts, hit, "right").astype(np.uint64)
    _, first = np.unique(words.mix(keys[hit] + text), return_index=True)
    scores[np.delete(hit, first)] = -STEP_COST


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages (first word, end, score) of one text, in linear time.

    Keeps a list of candidates with the running total before and after each; a new one
    joins back to the nearest earlier candidate that began lower, if the total has risen since its end.
    """
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, float(total[i] - scores[i]), float(total[i])
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= low:
                k -= 1
            elif found[k][3] >= high:
                break
            else:
                first, low = found[k][0], found[k][2]
                del found[k:]
                k = len(found) - 1
        found.append((first, end, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def text_score(scores: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's score and its significant passages: those that fewer than one clean text in two would hold by chance."""
    chance = np.log(2.0 * max(len(scores), 1))
    if not (scores > 0).any():
        return float(1 / (1 + np.exp(chance))), []
    every = passages(scores)
    strong = [p for p in every if p[2] > chance]
    evidence = sum(p[2] - chance for p in strong) if strong else max(p[2] for p in every) - chance
    return float(1 / (1 + np.exp(-min(evidence, 700.0)))), strong


def text_scores(texts: words.Texts, model: list[tuple[np.ndarray, ...]]) -> list[tuple[float, list[tuple[int, int, float]]]]:
    levels, firsts = features(texts)
    scores = word_scores(levels, model)
    spare_repeats(scores, levels[-1], firsts)
    return [text_score(scores[a:b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]


SCORED = "score double, passages array<struct<first:int,end:int,score:double>>"


def score(docs: DataFrame, model: list[tuple[np.ndarray, ...]], name: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its ``name`` column, a score from 0 to 1 and the toxic passages as word ranges.

    A null or empty text has no passages and scores near 1/3, below any threshold of 0.5. Rows are scored one
    by one, so repeated rows get equal scores; an empty table gives an empty result.
    """
    rows = docs.select(name, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                out = text_scores(texts, shared.value)
                own = batch.column(name).slice(texts.first, len(out))
                spans = [[dict(zip(("first", "end", "score"), p, strict=True)) for p in s] for _, s in out]
                yield pa.RecordBatch.from_arrays([own, pa.array([s for s, _ in out], pa.float64()), pa.array(spans, kind)], [name, "score", "passages"])

    return rows.mapInArrow(scan, f"{name} {rows.schema[name].dataType.simpleString()}, {SCORED}")


def reject_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score stays below ``REJECT_SCORE``; learns from ``labels``."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine = [s < REJECT_SCORE for texts in words.slices(batch.column("text")) for s, _ in text_scores(texts, shared.value)]
            yield batch.filter(pa.array(fine, pa.bool_()))

    return docs.mapInArrow(sift, docs.schema)


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted and its toxic passages."""
    docs = documents(spark, data_dir)
    scored = score(docs, learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"), "passages")
