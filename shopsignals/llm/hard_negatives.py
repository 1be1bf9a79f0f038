"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Each shard of vectors is an inverted multi-index. Vectors are cut into two halves, each half has
its own codebook, and a pair of codewords is a cell. No vector of a cell has an inner product with an anchor
above the sum of two half bounds: the anchor's half times the codeword, plus the lengths of
the half and of the cell's radius. A heap walks the cells by falling sum without listing all pairs. A wanted
score window is certified, and its search ends, once no later cell can reach what is already found in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.tables import keep
from shopsignals.llm.top_products import EXACT
from shopsignals.llm.vectors import best, matrix, pairs_of_blocks, usable

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Negatives score between these percentages of their positive.
CLOSE = (50, 95)
CODEWORDS = 8
ROUNDS = 5


class Half(NamedTuple):
    """One half of every vector: its codewords, which one each vector has, and how far its vectors lie from each."""

    words: np.ndarray
    code: np.ndarray
    radius: np.ndarray


def codebook(points: np.ndarray, size: int = CODEWORDS) -> Half:
    """Codewords by k-means, started from vectors that lie far apart."""
    chosen = [0]
    away = np.full(len(points), np.inf)
    while len(chosen) < min(size, len(points)):
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(away.argmax()))
    words = points[chosen]
    for _ in range(ROUNDS):
        code = ((words**2).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
        words = np.stack([points[code == c].mean(axis=0) if (code == c).any() else words[c] for c in range(len(words))])
    far = np.sqrt(((points - words[code]) ** 2).sum(axis=1))
    return Half(words, code, np.array([far[code == c].max(initial=0) for c in range(len(words))]))


class MultiIndex:
    """The cells of one shard."""

    def __init__(self, points: np.ndarray) -> None:
        self.middle = points.shape[1] // 2
        self.halves = [codebook(points[:, : self.middle]), codebook(points[:, self.middle :])]
        cell = self.halves[0].code * CODEWORDS + self.halves[1].code
        order = np.argsort(cell, kind="stable")
        cells, heads = np.unique(cell[order], return_index=True)
        self.rows = dict(zip(cells.tolist(), np.split(order, heads[1:]), strict=True))

    def bounds(self, asked: np.ndarray) -> list[np.ndarray]:
        """For each half, what every anchor can score at most with the vectors of each codeword."""
        out = []
        for half, own in zip(self.halves, (asked[:, : self.middle], asked[:, self.middle :]), strict=True):
            bound = own @ half.words.T + np.sqrt((own**2).sum(axis=1))[:, None] * half.radius
            # Half scores are whole numbers, so one more covers all rounding.
            out.append(bound + 1e-9 * np.abs(bound) + 1)
        return out

    def cells(self, one: np.ndarray, two: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """An anchor's cells with their rows, by falling sum of its two half bounds."""
        first, second = np.argsort(-one, kind="stable").tolist(), np.argsort(-two, kind="stable").tolist()
        one, two = one.tolist(), two.tolist()
        heap = [(-one[first[0]] - two[second[0]], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            rows = self.rows.get(first[i] * CODEWORDS + second[j])
            if rows is not None:
                yield -bound, rows
            # Each pair is reached once: along the second half, and down the first half from its start.
            if j + 1 < len(second):
                heappush(heap, (-one[first[i]] - two[second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-one[first[i + 1]] - two[second[0]], i + 1, 0))


def search(cells: Iterator[tuple[float, np.ndarray]], points: np.ndarray, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The allowed rows (and scores) that hold the k highest scores of every window; ties of the last are all kept."""
    rows, scores = [np.zeros(0, np.int64)], [np.zeros(0, points.dtype)]

    def kth(low: float, high: float) -> float:
        """The least score that still counts in a window."""
        own = np.concatenate(scores)
        own = own[(own >= low) & (own <= high)]
        return max(low, float(np.partition(own, -k)[-k])) if len(own) >= k else low

    waiting = windows
    for bound, members in cells:
        # Above a window's upper end no bound can certify it, so nothing is compared there.
        waiting = [w for w in waiting if bound >= w[1] or bound >= kth(*w)]
        if not waiting:
            break
        members = members[allowed[members]]
        rows.append(members)
        scores.append(points[members] @ query)
    found, reached = np.concatenate(rows), np.concatenate(scores)
    wanted = np.zeros(len(found), bool)
    for low, high in windows:
        wanted |= (reached >= kth(low, high)) & (reached <= high)
    return found[wanted], reached[wanted]


def window(positive: int) -> tuple[int, int]:
    """The scores a negative of this positive may have; empty (low above high) for a negative score."""
    return -(-CLOSE[0] * positive // 100), CLOSE[1] * positive // 100


def mine(vectors: DataFrame, anchors: DataFrame, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best negatives: anchor_id, positive_id, rank, negative_id and both scores.

    Both tables have vec_id, embedding and label; other columns are ignored. Components x count as floor(scale * x) and a score is the
    inner product with the anchor, so scores are exact whole numbers. Positives are the ``POSITIVES`` highest other rows of
    the anchor's label, negatives the ``NEGATIVES`` highest rows of other labels that score between ``CLOSE`` percent of the positive.
    Ties go to the smaller vec_id. Rows with a null label or vector, or with a null or non-finite component, take no part, and vectors
    of different length are never compared; rows that repeat a vec_id count once, with their smallest vector and label.
    An anchor without positives, or a positive without negatives, gives no row.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))

    def labelled(table: DataFrame) -> DataFrame:
        rows = table.filter(F.col("label").isNotNull())
        labels = rows.groupBy("vec_id").agg(F.min("label").alias("label"))
        return keep(usable(rows).withColumn("embedding", whole).join(labels, "vec_id"))

    def find(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """With ``positives`` (their scores) in the block the negatives of each anchor, else its positives."""
        points, asked = matrix(shard.embedding), matrix(block.embedding)
        ids, labels = shard.vec_id.to_numpy(), shard.label.to_numpy()
        index = MultiIndex(points)
        one, two = index.bounds(asked)
        kind = float if np.abs(points).max() * np.abs(asked).max() * max(points.shape[1], 1) < EXACT else np.int64
        points, asked = points.astype(kind), asked.astype(kind)
        out = []
        for i, (anchor, label) in enumerate(zip(block.vec_id, block.label, strict=True)):
            if "positives" in block:
                allowed, k = labels != label, NEGATIVES
                windows = [w for w in map(window, map(int, block.positives.iloc[i])) if w[0] <= w[1]]
            else:
                allowed, windows, k = (labels == label) & (ids != anchor), [(-np.inf, np.inf)], POSITIVES
            rows, scores = search(index.cells(one[i], two[i]), points, asked[i], allowed, windows, k)
            out.append(pd.DataFrame({"query_id": anchor, "vec_id": ids[rows], "score": scores.astype(np.int64)}))
        return pd.concat(out)

    vectors, anchors = labelled(vectors), labelled(anchors)
    size = vectors.count()
    positives = keep(best(pairs_of_blocks(vectors, anchors, find, "long", size), POSITIVES))
    scores = positives.groupBy(F.col("query_id").alias("vec_id")).agg(F.collect_set("score").alias("positives"))
    near = pairs_of_blocks(vectors, keep(anchors.join(scores, "vec_id")), find, "long", size)
    near = near.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    wanted = positives.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = (F.col("positive_score") * share for share in CLOSE)
    pairs = wanted.join(near, "anchor_id").filter((low <= 100 * F.col("negative_score")) & (100 * F.col("negative_score") <= high))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
