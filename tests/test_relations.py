"""Relation mining against reference SQL, a brute-force itemset count and worked cases."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsignals.operators import baskets as B
from shopsignals.operators import relations as R
from shopsignals.plans import relation_jobs as J
from shopsignals.plans import relation_sql as Q
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize(
    "job, sql, min_rows",
    [
        (J.training_baskets, Q.TRAINING_BASKETS_SQL, 100),
        (J.top_product_baskets, Q.TOP_PRODUCT_BASKETS_SQL, 100),
        (J.pair_rules, Q.PAIR_RULES_SQL, 10),
        (J.sku_first_page, Q.SKU_FIRST_PAGE_SQL, 100),
        (J.sku_modal_price, Q.SKU_MODAL_PRICE_SQL, 100),
        (J.product_relations, Q.PRODUCT_RELATIONS_SQL, 1),
        (J.top_complements, Q.TOP_COMPLEMENTS_SQL, 1),
        (J.rule_coverage, Q.RULE_COVERAGE_SQL, 1),
        (J.relation_stage_counts, Q.RELATION_STAGE_COUNTS_SQL, 8),
        (J.page_directory, Q.PAGE_DIRECTORY_SQL, 100),
    ],
    ids=lambda x: getattr(x, "__name__", None) if callable(x) else None,
)
def test_job_matches_sql(spark, mid_dir, con, job, sql, min_rows):
    assert_same(job(spark, mid_dir), con, sql, min_rows=min_rows)


def test_pair_counts_match_brute_force(spark, mid_dir):
    sets = J.RelationRun(spark, mid_dir).restricted
    pairs = Counter(p for r in sets.collect() for p in itertools.combinations(sorted(set(r.skus)), 2))
    assert {(r.a, r.b): r.n_ab for r in B.pair_counts(sets).collect()} == pairs


def test_worked_rules(spark):
    rows = [("o1", ["A", "B"]), ("o2", ["A", "B"]), ("o3", ["A", "C"]), ("o4", ["C", "D"]), ("o5", ["D", "D"]), ("o6", ["E", "F"])]
    baskets = spark.createDataFrame(rows, "TradesGroupCode string, skus array<string>").where(
        F.col("TradesGroupCode") != "o6"
    )
    rules = {(r.antecedent, r.consequent): r for r in B.pair_rules(baskets).collect()}
    score = {k: round(v.confidence * math.log(v.lift), 6) for k, v in rules.items()}
    assert score[("B", "A")] == 0.510826
    assert score[("A", "B")] == 0.34055
    assert score[("C", "D")] == score[("D", "C")] == 0.111572
    assert ("A", "C") not in rules and ("C", "A") not in rules


def test_modal_price_prefers_smaller_on_tie(spark):
    lines = spark.createDataFrame(
        [(1, "s", 3.0), (2, "s", 3.0), (3, "s", 1.0), (4, "s", 1.0), (5, "t", None)],
        "export_seq long, sku string, UnitPrice double",
    )
    got = [(r.sku, r.price, r.lines) for r in B.sku_modal_price(lines).collect()]
    assert got == [("s", 1.0, 2)]


def test_training_cut_can_split_an_order(spark):
    import datetime as dt

    day = dt.datetime(2024, 1, 1)
    rows = [(i, "o1" if i < 3 else f"o{i}", f"s{i}", None, None, day + dt.timedelta(days=d)) for i, d in enumerate([0, 1, 2, 2, 2])]
    lines = spark.createDataFrame(
        rows, "export_seq long, TradesGroupCode string, sku string, SalePageId string, UnitPrice double, order_time timestamp_ntz"
    )
    flagged, n, m = B.training_lines(lines)
    assert (n, m) == (5, 4)
    assert sorted(r.export_seq for r in flagged.where("train").collect()) == [0, 1, 2, 3]


def test_filters(spark):
    rel = spark.createDataFrame(
        [
            ("a", "b", "p1", "p1", "t", "u", 1.0, 2.0),
            ("a", "c", "p1", None, "t", "u", 1.0, 2.0),
            ("a", "d", "p1", "p2", R.GIFT_PREFIX + "x", "u", 1.0, 2.0),
            ("a", "e", "p1", "p3", "t", "u", 1.0, 0.0),
            ("a", "f", "p1", "p4", None, None, None, 5.0),
        ],
        "target_product_id string, complementary_product_id string, target_salepage_id string, "
        "complementary_salepage_id string, target_title string, complementary_title string, target_price double, "
        "complementary_price double",
    )
    kept = R.drop_free_complements(R.drop_gift_rules(R.drop_same_page(rel)))
    assert sorted(r.complementary_product_id for r in kept.collect()) == ["c", "f"]
