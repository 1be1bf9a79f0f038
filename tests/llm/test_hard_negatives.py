"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from shopsignals.llm import hard_negatives


def brute_negatives(rows, every: int) -> list[tuple]:
    whole = {i: (np.floor(np.array(v) * 256).astype(int), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all()}
    out = []
    for anchor in sorted(i for i in whole if i % every == 0):
        own, label = whole[anchor]
        scores = sorted((-int(own @ v), i, other) for i, (v, other) in whole.items() if i != anchor and len(v) == len(own))
        for minus, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scores if other != label and 50 * -minus <= 100 * -s <= 95 * -minus][:3]
            out += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 9))
    rows = [(i, (centres[rng.integers(12)] + spread * rng.normal(size=9)).tolist(), int(rng.integers(3))) for i in range(900)]
    rows += [(900 + i, rows[i][1], rows[i][2]) for i in range(40)]  # equal vectors tie
    rows += [(1000, None, 1), (1010, [], 1), (1020, [float("nan")] * 9, 1), (1030, [None, *rows[1][1][1:]], 1), (1040, rows[2][1], None)]
    rows += [(1050, [0.0] * 9, 1), (1060, [1.0], 1), (1061, [1.0], 1), (1062, [0.8], 2), (1070, [2.0, 1.0], 7)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, embedding array<double>, label int, score string, rank int")
    found = hard_negatives.mine(table.unionAll(table.limit(20)), table.filter("vec_id % 10 = 0")).collect()
    wanted = brute_negatives(rows, 10)
    assert len(wanted) > 500
    assert sorted(map(tuple, found)) == wanted
    assert hard_negatives.mine(table.limit(0), table.limit(0)).count() == 0


def test_search_stops_before_the_last_cell():
    rng = np.random.default_rng(2)
    points = np.floor(256 * (np.repeat(rng.normal(size=(8, 16)), 200, axis=0) + 0.05 * rng.normal(size=(1600, 16))))
    index = hard_negatives.MultiIndex(points)
    one, two = index.bounds(points[:1])
    seen = []

    def watched():
        for bound, rows in index.cells(one[0], two[0]):
            seen.append(len(rows))
            yield bound, rows

    rows, scores = hard_negatives.search(watched(), points, points[0], np.ones(1600, bool), [(-np.inf, np.inf)], 5)
    assert sum(seen) < 800
    assert sorted(scores)[-5:] == sorted(points @ points[0])[-5:]
    assert sum(len(r) for _, r in index.cells(one[0], two[0])) == 1600
