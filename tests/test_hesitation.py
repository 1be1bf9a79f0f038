"""Hesitation jobs against their reference SQL, plus worked boundary cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsignals.operators import hesitation as H
from shopsignals.operators.sessions import sessionize
from shopsignals.plans import hesitation_jobs as J
from shopsignals.plans import hesitation_sql as Q
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize(
    "job, sql, min_rows",
    [
        (J.member_sessions, Q.MEMBER_SESSIONS_SQL, 1000),
        (J.horizontal_hesitation, Q.HORIZONTAL_HESITATION_SQL, 1),
        (J.vertical_hesitation, Q.VERTICAL_HESITATION_SQL, 1),
        (J.cart_abandonment, Q.CART_ABANDONMENT_SQL, 1),
        (J.overall_average_stay, Q.OVERALL_AVERAGE_STAY_SQL, 1),
        (J.product_stay_baseline, Q.PRODUCT_STAY_BASELINE_SQL, 1),
        (J.category_map, Q.CATEGORY_MAP_SQL, 100),
        (J.hesitation_types, Q.HESITATION_TYPES_SQL, 100),
    ],
    ids=lambda x: getattr(x, "__name__", None) if callable(x) else None,
)
def test_job_matches_sql(spark, mid_dir, con, job, sql, min_rows):
    assert_same(job(spark, mid_dir), con, sql, min_rows=min_rows)


def _events(spark, rows):
    schema = (
        "hit_seq long, src_file string, ShopId string, ShopMemberId string, EventTime long, "
        "SalePageId string, ProductCategory string, UTMSource string, UTMMedium string"
    )
    return spark.createDataFrame(rows, schema)


def test_session_breaks_and_dwell(spark):
    base = 1704146400000  # 2024-01-01 22:00 UTC
    m = 60_000
    times = [base, base + 30 * m, base + 60 * m + 1, base + 70 * m, base + 95 * m, base + 120 * m]
    utm = [None, None, None, "ad", "ad", "ad"]
    rows = [(i, "f.csv", "s", "u", t, f"p{i}", "A", u, None) for i, (t, u) in enumerate(zip(times, utm))]
    out = sessionize(_events(spark, rows)).orderBy("hit_seq").collect()
    assert [r.session_id.rsplit("_s", 1)[1] for r in out] == ["1", "1", "2", "3", "3", "4"]
    assert [r.dwell for r in out] == [1800.0, None, None, 1500.0, None, None]
    assert [r.position for r in out] == [1, 2, 1, 1, 2, 1]


def _horizontal(spark, gaps_s, pages, cats):
    t0 = 1704067200000
    rows, t = [], t0
    for i, (p, c) in enumerate(zip(pages, cats)):
        rows.append((i, "f.csv", "s", "u", t, p, c, None, None))
        t += int(gaps_s * 1000)
    feats = H.horizontal_features(sessionize(_events(spark, rows)))
    return feats, H.detect_horizontal(feats)


def test_horizontal_worked_case(spark):
    feats, found = _horizontal(spark, 20, ["p3", "p1", "p2", "p4", "p5"], ["A", "A", "A", "A", "B"])
    f = feats.collect()[0]
    assert (f.unique_category_count, f.unique_salepage_count, f.top_category_unique_salepage_count) == (2, 5, 4)
    assert f.dominant_category_ratio == 0.8 and f.avg_page_stay_time == 20.0
    assert f.hesitation_salepage_ids == "p3|p1|p2|p4|p5" and f.hesitation_category_ids == "A|B"
    assert found.count() == 1


@pytest.mark.parametrize("gap, detected", [(15, 1), (45, 1), (46, 0)])
def test_horizontal_dwell_bounds(spark, gap, detected):
    _, found = _horizontal(spark, gap, ["p3", "p1", "p2", "p4", "p5"], ["A", "A", "A", "A", "B"])
    assert found.count() == detected


def test_horizontal_ratio_is_strict(spark):
    pages = [f"p{i}" for i in range(8)]
    _, found = _horizontal(spark, 20, pages, ["A"] * 6 + ["B", "C"])
    assert found.count() == 0


def test_vertical_worked_case(spark):
    rows = []
    seq = 0
    t0 = 1704067200000
    for s, (stay, views) in enumerate([(0, 1), (0, 3), (10, 3), (30, 2), (60, 2)]):
        for v in range(views):
            t = t0 + s * 86_400_000 + (stay * 1000 if v == views - 1 else 0)
            rows.append((seq, f"f{s}.csv", "s", "u", t, "p", "A", None, None))
            seq += 1
    feats = H.vertical_features(sessionize(_events(spark, rows)))
    base = H.product_stay_baseline(feats)
    b = base.collect()[0]
    assert b.avg_product_stay == 20.0 and b.sample_count == 5
    got = sorted((r.product_stay_time, r.repeated_view_count) for r in H.detect_vertical(feats, base).collect())
    assert got == [(10.0, 3), (60.0, 2)]
    assert H.detect_vertical(feats.where(F.col("src_file") != "f0.csv"), H.product_stay_baseline(
        feats.where(F.col("src_file") != "f0.csv"))).count() == 0


@pytest.mark.parametrize(
    "offset, page, abandoned",
    [(0, "p", 0), (86_400_000, "p", 0), (86_400_001, "p", 1), (-1, "p", 1), (0, "q", 1)],
)
def test_cart_window_edges(spark, offset, page, abandoned):
    t = 1704067200000
    ev = spark.createDataFrame(
        [("u", "p", t, 1, 0), ("u", page, t + offset, 0, 1)],
        "ShopMemberId string, SalePageId string, HitTime long, is_add int, is_purchase int",
    )
    assert H.detect_cart_abandonment(ev).count() == abandoned


def test_hesitation_types_priority(spark):
    horiz = spark.createDataFrame([("a", "s1", "3|1")], "ShopMemberId string, session_id string, hesitation_salepage_ids string")
    cart = spark.createDataFrame([("a", "9", 5), ("b", "12", 7)], "ShopMemberId string, SalePageId string, HitTime long")
    vert = spark.createDataFrame([("a", "s2", "4"), ("b", "s3", "7")], "ShopMemberId string, session_id string, SalePageId string")
    got = {r.ShopMemberId: (r.hesitation_type, r.pages) for r in H.classify_hesitation(horiz, cart, vert).collect()}
    assert got == {"a": (H.STYLE, ["3", "1"]), "b": (H.PRICE, ["12"])}


def test_run_counts_cover_every_stage(spark, small_dir):
    rows = {r.stage: (r.rows, r.value) for r in J.hesitation_run_counts(spark, small_dir).collect()}
    assert set(rows) == {
        "hits_read", "hits_usable", "sessions", "horizontal_features", "horizontal_detected",
        "vertical_features", "vertical_detected", "cart_adds", "cart_abandoned",
    }
    assert rows["sessions"][0] == rows["horizontal_features"][0]
    assert rows["sessions"][1] is not None
