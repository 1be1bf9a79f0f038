"""CSV readers and writers on small files built here (all rows are made up for the test)."""

from __future__ import annotations

import os

import pytest

from shopsignals.plans.export_jobs import page_views
from shopsignals.sources.csv_io import (
    load_bundles,
    load_relations,
    read_csv_lenient,
    scan_event_files,
    union_event_history,
    write_csv,
)
from shopsignals.sources.tables import MissingColumnError

HEADER = "ShopId,ShopMemberId,EventTime,HitTime,Behavior,CategoryId,SalePageId,UTMSource,UTMMedium"


def _write(folder, name, text, newline="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))


def test_hit_files_with_bom_crlf_quotes_and_reordered_headers(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up hits: a BOM and CRLF file, a file with reordered columns, and a header-only file.
    _write(folder, "session_20240101_00.csv", "﻿" + HEADER + "\n s1 ,m1,1704067200000,1704067200100,ViewProduct,C1,123.0,ad,\n"
           's1,"m,2",1704067200000.0,,add,C1,0012,,\n', newline="\r\n")
    _write(folder, "session_20240101_01.csv", "Behavior,ShopId,ShopMemberId,EventTime,HitTime,CategoryId,SalePageId,UTMSource,UTMMedium\n"
           "Purchase,s1,m1,1704067300000,1704067300000,C1,9,,\nshort,s1\n")
    _write(folder, "session_20240102_00.csv", HEADER + "\n")
    df = scan_event_files(spark, f"file://{folder}")
    rows = sorted(((r.src_file, r.ShopMemberId, r.EventTime, r.Behavior, r.SalePageId) for r in df.collect()), key=repr)
    assert ("session_20240101_00.csv", "m,2", 1704067200000, "add", "0012") in rows
    assert ("session_20240101_01.csv", "m1", 1704067300000, "Purchase", "9") in rows
    assert any(r[3] == "short" and r[1] is None and r[2] is None for r in rows)  # the short row is padded with nulls
    assert len(rows) == 4


def test_csv_hits_are_numbered_and_keep_quoted_line_breaks(spark, tmp_path):
    # Made-up hits, two of them equal in all columns.
    row = 's1,m1,1704067200000,1704067200100,ViewProduct,C1,1,"two\nlines",x\n'
    _write(str(tmp_path), "b.csv", HEADER + "\n" + row * 2)
    _write(str(tmp_path), "a.csv", HEADER + "\n" + row + row.replace("m1", "m2"))
    rows = scan_event_files(spark, f"file://{tmp_path}").orderBy("hit_seq").collect()
    assert [(r.src_file, r.ShopMemberId) for r in rows] == [("a.csv", "m1"), ("a.csv", "m2"), ("b.csv", "m1"), ("b.csv", "m1")]
    assert len({r.hit_seq for r in rows}) == 4 and {r.UTMSource for r in rows} == {"two\nlines"}


def test_files_with_and_without_numbers_mix(spark, tmp_path):
    # Made-up hits; only one file brings its own numbers.
    row = "s1,m1,1704067200000,1704067200100,ViewProduct,C1,1,,\n"
    _write(str(tmp_path), "a.csv", "hit_seq," + HEADER + "\n7," + row + "8," + row)
    _write(str(tmp_path), "b.csv", HEADER + "\n" + row * 3)
    numbers = [r.hit_seq for r in scan_event_files(spark, f"file://{tmp_path}").orderBy("hit_seq").collect()]
    assert numbers[:2] == [7, 8] and numbers[2] > 2**36 and len(set(numbers)) == 5


def test_page_views_from_exports(spark, tmp_path):
    # Made-up exports: two column orders, a quoted title, and a page nobody opened.
    os.mkdir(tmp_path / "hits")
    view = "s1, {},1704067200000,1704067200100, ViewProduct,C1,{},,\n"
    _write(str(tmp_path / "hits"), "a.csv", HEADER + "\n" + view.format("m1", "1.0") * 2 + view.format("", "1") + view.format("m1", "9").replace("s1", "s2"))
    _write(str(tmp_path / "hits"), "b.csv", ",".join(reversed(HEADER.split(","))) + "\n,,1,C1,viewproduct,1704067200000,1704067200000,m2,s1\n,,1,C1,add,1,1,m3,s1\n")
    _write(str(tmp_path), "pages.csv", 'SalePageId,ShopId,SalePageTitle,SaleProductDescShortContent,updated_at\n1,s1,"A ""b"",\nc",,2024-01-01 00:00:00.000001\n1,s1,old,x,2024-01-01 00:00:00\n2,s1,Two,y,2024-01-01 00:00:00\n')
    for shop, wanted in (("s1", [("1", 'A "b",\nc', None, 4, 2), ("2", "Two", "y", 0, 0)]), ("none", [])):
        rows = page_views(spark, f"file://{tmp_path}/hits", f"file://{tmp_path}/pages.csv", shop, f"file://{tmp_path}/report")
        assert sorted(map(tuple, rows.collect())) == wanted
        files = [f for f in os.listdir(tmp_path / "report") if f.endswith(".csv")]
        text = open(tmp_path / "report" / files[0], encoding="utf-8").read()
        assert len(files) == 1 and text.startswith("SalePageId,title,description,views,members\n") and text.count("SalePageId") == 1


def test_missing_required_column_and_no_files(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "a.csv", "ShopId,EventTime\ns,1\n")
    with pytest.raises(MissingColumnError):
        scan_event_files(spark, f"file://{folder}")
    with pytest.raises(FileNotFoundError):
        scan_event_files(spark, f"file://{folder}", pattern="none_*.csv")


def test_lenient_read_and_round_trip(spark, tmp_path):
    src = os.path.join(str(tmp_path), "m.csv")
    _write(os.path.dirname(src), "m.csv", "ShopMemberId,Gender,Extra\n  007 ,F,x\nm2,,y\n")
    got = [tuple(r) for r in read_csv_lenient(spark, f"file://{src}", ["ShopMemberId", "Gender", "Missing"]).collect()]
    assert got == [("007", "F"), ("m2", None)]
    out = os.path.join(str(tmp_path), "out")
    df = spark.createDataFrame([("a", 1.5)], "k string, v double")
    write_csv(df, f"file://{out}")
    write_csv(df, f"file://{out}", mode="append")
    back = spark.read.option("header", True).csv(f"file://{out}")
    assert back.count() == 2 and back.columns == ["k", "v"]


def test_relation_and_bundle_aliases(spark):
    rel = spark.createDataFrame([("A", "B", None, 0.5), (None, "C", "t", 0.2)], "MainProduct string, RelatedProduct string, MainTitle string, Confidence double")
    r = load_relations(rel).collect()
    assert len(r) == 1 and r[0].target_title == "A" and r[0].score == 0.0 and r[0].confidence == 0.5
    with pytest.raises(MissingColumnError):
        load_relations(spark.createDataFrame([("a",)], "x string"))
    b = load_bundles(spark.createDataFrame([("m", " A ", "B"), ("m", "A", None)], "shop_member_id string, main_product string, bundle_product string")).collect()
    assert [(x.MainProduct, x.BundleProduct, x.RecommendationScore, x.Lift) for x in b] == [("A", "B", 0.0, None)]


def test_union_event_history_cuts_each_table(spark):
    from pyspark.sql import functions as F

    a = spark.createDataFrame([(1, 10), (2, 30)], "hit_seq long, EventTime long")
    b = spark.createDataFrame([(3, 5), (4, 50)], "hit_seq long, HitTime long")
    got = sorted(r.hit_seq for r in union_event_history([a, b], F.lit(20)).collect())
    assert got == [1, 3]
