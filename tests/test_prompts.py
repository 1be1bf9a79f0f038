"""Offers, cities, alerts and the prompts made from them, on small worked cases.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from shopsignals.operators import offers as O
from shopsignals.operators.hesitation import PRICE, SPEC, STYLE
from shopsignals.plans import context_jobs
from shopsignals.sources.members import member_city

PERSONAL = "ShopMemberId string, position int, ProductId string, title string, price double, best_complement string, best_complement_price double, catalog_score double"
TYPES = "ShopMemberId string, hesitation_type string, pages array<string>"
PAGES = "SalePageId string, title string, ProductId string, price double, best_complement string, best_complement_price double, best_score double"


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    own = [(m, i, p, f"T{p}", 1234.5 if p == "1" else None, "9", 80.0, 0.5) for m in ("sty", "pri", "non") for i, p in enumerate("312", 1)]
    return {
        "members": make([(m,) for m in ("sty", "pri", "non", "new")], "ShopMemberId string"),
        "types": make([("sty", STYLE, ["B"]), ("pri", PRICE, ["A", "X"]), ("spe", SPEC, ["B", "A", "C"]), ("odd", SPEC, ["X"])], TYPES),
        "personal": make(own, PERSONAL),
        "pages": make([("A", "TA", "1", None, "9", None, 2.0), ("B", "TB", "7", 5.0, "8", 6.0, 3.0), ("C", "TB", "6", 5.0, "8", 6.0, 1.0)], PAGES),
        "prices": make([("1", 10.0), ("9", 20.0), ("7", 99.0)], "ProductId string, price double"),
        "fallback": make([("B", "TB", "7", 5.0, "8", "T8", 6.0, 3.0)], "SalePageId string, title string, ProductId string, price double, best_complement string, best_complement_title string, best_complement_price double, best_score double"),
    }


def test_rule_offers_take_prices_from_the_rule_first(tables):
    rows = {(r.ShopMemberId, r.SalePageId): (r.position, r.price, r.best_complement_price) for r in O.rule_offers(tables["types"], tables["pages"], tables["prices"]).collect()}
    assert rows == {("sty", "B"): (1, 5.0, 6.0), ("pri", "A"): (1, 10.0, 20.0), ("spe", "B"): (1, 5.0, 6.0), ("spe", "A"): (2, 10.0, 20.0)}


def test_personal_and_matched_offers(spark, tables):
    bundles = spark.createDataFrame(
        [("a", "1", "9", 1, 1, 0.4), ("a", "1", "8", 1, 2, 0.4), ("a", "2", "9", 2, 1, 0.3), ("b", "1", "8", 1, 1, 0.9)],
        "ShopMemberId string, MainProduct string, BundleProduct string, rank int, complement_rank int, RecommendationScore double",
    ).selectExpr("*", "1.5D as Lift", "0.5D as Confidence")
    titles = spark.createDataFrame([("1", "T1")], "ProductId string, title string")
    catalog = O.recsys_product_catalog(bundles, titles)
    personal = O.personal_offers(O.member_main_products(bundles), catalog, tables["prices"], bundles)
    rows = {(r.ShopMemberId, r.position): (r.ProductId, r.title, r.price, r.relation_count, r.best_complement, r.best_complement_price, r.catalog_score, r.member_score) for r in personal.collect()}
    assert rows == {
        ("a", 1): ("1", "T1", 10.0, 3, "8", None, 0.9, 0.4), ("a", 2): ("2", "2", None, 1, "9", 20.0, 0.3, 0.3), ("b", 1): ("1", "T1", 10.0, 3, "8", None, 0.9, 0.9),
    }
    types = spark.createDataFrame([("a", SPEC, ["P"])], TYPES)
    on_page = spark.createDataFrame([("P", "2"), ("Q", "1")], "SalePageId string, ProductId string")
    assert [(r.ShopMemberId, r.position, r.ProductId) for r in O.matched_offers(personal, types, on_page).collect()] == [("a", 1, "2")]


def test_member_city_takes_the_last_change(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        (1, "s", " a　", "Old", day), (2, "s", "a", " New ", day + dt.timedelta(1)), (3, "s", "a", "", day + dt.timedelta(9)), (4, "s", "b", "X", None),
        (5, "s", "b", "Y", None), (6, "t", "b", "Z", day), (7, "t", "b", "z", day), (8, "s", None, "Q", day), (9, "s", "c", None, day),
    ]
    found = member_city(spark.createDataFrame(rows, "address_id long, ShopId string, ShopMemberId string, city string, updated_at timestamp"))
    assert {tuple(r) for r in found.collect()} == {("s", "a", "New"), ("s", "b", "Y"), ("t", "b", "z")}


def payload(spark, dataset: str, records: dict, number: int = 1):
    body = json.dumps({"records": records}, ensure_ascii=False)
    return spark.createDataFrame([(number, dataset, "City", dt.date(2024, 1, 10), body), (number + 1, dataset, "City", dt.date(2024, 1, 10), body[:-3])],
                                 "payload_id long, dataset_id string, city string, as_of date, body string")


def test_prompt_job_gives_every_member_an_offer(spark, small_dir):
    rows = context_jobs.offer_prompts(spark, small_dir).collect()
    assert len({(r.ShopMemberId, r.position) for r in rows}) == len(rows) > 100
    assert len({r.city for r in rows}) > 3 and any("Weather: " in r.prompt for r in rows)
