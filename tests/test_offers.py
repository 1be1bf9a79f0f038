"""Offer catalogs against reference SQL, and the tier cascade's invariants."""

from __future__ import annotations

import pytest

from shopsignals.plans import offer_jobs as J
from shopsignals.plans import recsys_sql as RQ
from shopsignals.plans import relation_sql as Q
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize(
    "job, sql, min_rows",
    [
        (J.product_titles, Q.PRODUCT_TITLES_SQL, 100),
        (J.product_prices, Q.PRODUCT_PRICES_SQL, 100),
        (J.page_catalog, Q.PAGE_CATALOG_SQL, 100),
        (J.relation_catalog, Q.RELATION_CATALOG_SQL, 100),
        (J.global_fallback_offer, Q.GLOBAL_FALLBACK_OFFER_SQL, 1),
        (J.member_main_products, RQ.MEMBER_MAIN_PRODUCTS_SQL, 100),
    ],
    ids=lambda x: getattr(x, "__name__", None) if callable(x) else None,
)
def test_job_matches_sql(spark, mid_dir, con, job, sql, min_rows):
    assert_same(job(spark, mid_dir), con, sql, min_rows=min_rows)


def test_member_offers_one_tier_per_member(spark, mid_dir):
    offers = J.member_offers(spark, mid_dir)
    rows = offers.collect()
    assert len({r.ShopMemberId for r in rows}) == len(rows)
    tiers = {r.tier for r in rows}
    assert {"matched_bundles", "rule_complements", "personal_bundles", "global_fallback"} <= tiers
    for r in rows:
        assert r.used_fallback == (r.tier == "global_fallback")
        if r.hesitation_type is None:
            assert r.tier in ("personal_bundles", "global_fallback")
            assert r.found == (r.tier == "personal_bundles")
        else:
            assert r.tier != "personal_bundles" and r.found


def test_catalog_positions_follow_collation(spark, mid_dir):
    cat = J.recsys_product_catalog(spark, mid_dir).orderBy("position").collect()
    assert [r.position for r in cat] == list(range(1, len(cat) + 1))
    assert len({r.MainProduct for r in cat}) == len(cat) > 0
