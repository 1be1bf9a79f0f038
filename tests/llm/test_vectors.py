"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from shopsignals.llm import neighbours, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(600, 16)))]
    rows += [(600, rows[0][1]), (601, rows[0][1]), (602, None), (603, []), (604, [0.0] * 16), (605, [float("nan")] * 16), (606, [None, *rows[1][1][1:]])]
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, score string")


def exact(vectors, every: int, k: int, value) -> dict[int, list]:
    rows = {r.vec_id: np.array(r.embedding) for r in vectors.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}
    out = {}
    for q in (i for i in rows if i % every == 0):
        scores = [(value(rows[q], v), i) for i, v in rows.items() if i != q]
        out[q] = sorted(((s, i) for s, i in scores if s is not None), key=lambda x: (-x[0], x[1]))[:k]
    return out


def test_top_products_are_exact(vectors):
    found = top_products.largest(vectors, vectors.filter("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect()
    wanted = exact(vectors, 100, 10, lambda a, b: int(np.floor(a * 1024) @ np.floor(b * 1024)))
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(q, i, s) for q in sorted(wanted) for s, i in wanted[q]]


def test_neighbours_reach_the_recall(vectors):
    def cosine(a, b):
        return round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12) if a.any() and b.any() else None

    found = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect()
    wanted = {(q, i) for q, own in exact(vectors, 50, 5, cosine).items() for _, i in own}
    assert len(wanted & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(wanted)
    assert {(r.query_id, r.vec_id) for r in found if r.query_id == 0 and r.rank <= 2} == {(0, 600), (0, 601)}


def test_neighbours_reach_the_recall_in_a_full_shard_of_close_vectors(spark):
    units = neighbours.unit(1 + 0.05 * np.random.default_rng(4).normal(size=(4096, 16)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.filter("vec_id % 100 = 0"), 5).collect()}
    scores = units[::100] @ units.T
    wanted = {(100 * q, int(i)) for q, own in enumerate(scores) for i in np.argsort(-own)[:6] if i != 100 * q}
    assert len(wanted & found) >= 0.9 * len(wanted)
