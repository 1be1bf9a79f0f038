"""Closed itemsets against a brute-force closure of all basket intersections."""

from __future__ import annotations

import random

import pytest

from shopsignals.operators.itemsets import closed_itemsets, least_count
from shopsignals.plans.relation_jobs import RelationRun, frequent_itemsets


def brute_closed(baskets: list[frozenset[str]], least: int) -> dict[tuple[str, ...], int]:
    """Closed sets are the intersections of baskets."""
    closed: set[frozenset[str]] = set()
    for basket in set(baskets):
        closed |= {basket} | {basket & c for c in closed}
    freq = {tuple(sorted(c)): sum(b >= c for b in baskets) for c in closed if c}
    return {c: n for c, n in freq.items() if n >= least}


def as_dict(found) -> dict[tuple[str, ...], int]:
    rows = found.collect()
    assert len({tuple(r["items"]) for r in rows}) == len(rows)
    return {tuple(r["items"]): r["freq"] for r in rows}


@pytest.mark.parametrize("shard_rows, common, support", [(20_000, False, 0.001), (3, False, 0.02), (1, True, 0.05)])
def test_closed_sets_match_brute_force(spark, shard_rows, common, support):
    rng = random.Random(shard_rows)
    wide = [f"s{i}" for i in range(45)]
    baskets = [rng.sample([f"s{i}" for i in range(9)], rng.randint(1, 7)) for _ in range(110)] + [rng.sample(wide, 40) for _ in range(4)]
    baskets = [b + ["all", b[0]] if common else b + [b[0], None] for b in baskets]
    table = spark.createDataFrame([(b,) for b in baskets], "skus array<string>")
    found = closed_itemsets(table, support, shard_rows)
    least = least_count(len(baskets), support)
    assert as_dict(found) == brute_closed([frozenset(b) - {None} for b in baskets], least)
    assert all(r.support == r.freq / len(baskets) for r in found.collect())


def test_worked_example(spark):
    table = spark.createDataFrame([(list("abc"),), (list("ab"),), (list("ac"),)], "skus array<string>")
    assert as_dict(closed_itemsets(table)) == {("a",): 3, ("a", "b"): 2, ("a", "c"): 2, ("a", "b", "c"): 1}
    assert closed_itemsets(table.limit(0)).count() == 0


def test_least_count_is_exact():
    assert [least_count(n, 0.001) for n in (0, 1, 999, 1000, 1001, 7000, 9000)] == [1, 1, 1, 1, 2, 7, 9]


def test_job_matches_brute_force(spark, mid_dir):
    baskets = [frozenset(r.skus) for r in RelationRun(spark, mid_dir).restricted.collect()]
    found = as_dict(frequent_itemsets(spark, mid_dir))
    assert found == brute_closed(baskets, least_count(len(baskets), 0.001)) and len(found) > 500
