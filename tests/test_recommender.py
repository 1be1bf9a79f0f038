"""Two-tower training, the model store, and serving from it."""

from __future__ import annotations

import numpy as np
import pytest

from shopsignals.operators import recommend as R


def test_top_k_is_exact_whatever_the_blocks(spark):
    rng = np.random.default_rng(4)
    users, items = (np.round(rng.normal(size=(n, 8)) / R.GRID) * R.GRID for n in (60, 150))
    bought = {(f"m{i}", f"p{j:03}") for i in range(60) for j in rng.integers(150, size=i)} | {("m1", "unknown")}
    frames = [spark.createDataFrame([(f"{p}", v.tolist()) for p, v in rows], f"{key} string, vector array<float>")
              for key, rows in (("ShopMemberId", [(f"m{i}", v) for i, v in enumerate(users)]), ("ProductId", [(f"p{i:03}", v) for i, v in enumerate(items)]))]
    seen = spark.createDataFrame(sorted(bought), "ShopMemberId string, ProductId string")
    wanted = []
    for i, scores in enumerate(users @ items.T):
        order = sorted((-s, f"p{j:03}") for j, s in enumerate(scores) if (f"m{i}", f"p{j:03}") not in bought)[:5]
        wanted += [(f"m{i}", rank, sku, -s) for rank, (s, sku) in enumerate(order, 1)]
    for blocks in ((1000, 1000, 0), (13, 7, 0), (13, 7, 40), (13, 7, 149), (13, 7)):
        assert sorted(map(tuple, R.recommend_top_k(*frames, seen, 5, *blocks).collect())) == sorted(wanted)


def test_members_meet_all_items_only_if_long_vectors_do_not_settle_it(spark, monkeypatch):
    rng = np.random.default_rng(5)
    lengths = np.where(np.arange(400) < 30, 50, 1)[:, None]
    users, items = (np.round(x / R.GRID) * R.GRID for x in (1 + rng.random((50, 8)), lengths * (1 + rng.random((400, 8)))))
    members = spark.createDataFrame([(f"m{i}", v.tolist()) for i, v in enumerate(users)], "ShopMemberId string, vector array<float>")
    products = spark.createDataFrame([(f"p{i:03}", v.tolist()) for i, v in enumerate(items)], "ProductId string, vector array<float>")
    # m3 bought nearly all products with long vectors.
    bought = spark.createDataFrame([("m3", f"p{i:03}") for i in range(27)], "ShopMemberId string, ProductId string")
    wanted = sorted(map(tuple, R.recommend_top_k(members, products, bought, 5, head_rows=0).collect()))
    met, in_blocks = [], R._top_k_in_blocks
    monkeypatch.setattr(R, "_top_k_in_blocks", lambda own, *rest: met.extend(r[0] for r in own.collect()) or in_blocks(own, *rest))
    assert sorted(map(tuple, R.recommend_top_k(members, products, bought, 5, head_rows=40).collect())) == wanted
    assert met == ["m3"] and len(wanted) == 250
