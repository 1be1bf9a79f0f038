"""Ingest jobs against reference SQL, plus loader edge cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsignals.functions.text import WS_CHARS, clean_id, clean_page_id, trim_ws
from shopsignals.sources import MissingColumnError, read_table
from shopsignals.sources.hits import DAY_SHARES, write_clean_hits
from shopsignals.sources.members import MemberTable, clean_members
from shopsignals.sources.tables import conform
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


def test_missing_required_column_fails(spark, tmp_path):
    path = str(tmp_path / "hits")
    spark.createDataFrame([(1, "s")], "hit_seq long, ShopId string").write.parquet(
        os.path.join(path, "behavior_hits.parquet")
    )
    with pytest.raises(MissingColumnError):
        read_table(spark, path, "behavior_hits")


def test_id_cleanup(spark):
    df = spark.createDataFrame([(" 12.0 ",), ("　7　",), ("",), (None,), ("A0012",)], "v string")
    got = [(r.a, r.b) for r in df.select(clean_page_id("v").alias("a"), clean_id("v").alias("b")).collect()]
    assert got == [("12", "12.0"), ("7", "7"), (None, None), (None, None), ("A0012", "A0012")]


def test_member_merge_is_idempotent_and_order_free(spark):
    rows = [
        ("m1", "s", "F", "金卡", "1", "2024-01-01 00:00:00"),
        ("m2", "s", None, None, "True", None),
    ]
    schema = "ShopMemberId string, ShopId string, Gender string, MemberCardLevel string, IsAppInstalled string, LastAppOpenDateTime string"
    b1 = spark.createDataFrame(rows, schema)
    b2 = spark.createDataFrame([("m1", "s", "M", "銀卡", "0", None)], schema)
    folder = tempfile.mkdtemp(prefix="members-")
    table = MemberTable(spark, folder)
    table.merge(b1, 1)
    table.merge(b2, 2)
    first = sorted(tuple(r) for r in table.read().drop("batch_id").collect())
    table.merge(b1, 1)
    again = sorted(tuple(r) for r in table.read().drop("batch_id").collect())
    assert first == again
    got = {r.ShopMemberId: (r.Gender, r.IsAppInstalled) for r in table.read().collect()}
    assert got == {"m1": ("M", 0.0), "m2": ("UNK", 0.0)}
    assert clean_members(b1).count() == 2


def test_wall_time_parsing(spark):
    from shopsignals.functions.time import parse_wall_time

    df = spark.createDataFrame(
        [("2024-01-02 03:04:05",), ("2024-01-02 03:04:05.123",), ("0000-00-00 00:00:00",), ("junk",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(parse_wall_time("t")).collect()]
    assert got[:2] == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 123000)]
    assert got[2:] == [None, None, None]


def test_clean_hits_of_a_day_are_written_in_few_files(spark, tmp_path):
    day = 86_400_000
    rows = [(i, "s", "m", 19_000 * day + i % 2 * day, None, "view", f"src{i % 3}") for i in range(400)]
    raw = conform(spark.createDataFrame(rows + rows[:50], "hit_seq long, ShopId string, ShopMemberId string, EventTime long, HitTime long, Behavior string, src_file string"), "behavior_hits")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clean, rejected = write_clean_hits(raw, root=str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.hit_seq for r in clean.collect()) == list(range(400))
    assert [r.reason for r in rejected.collect()] == ["repeated"] * 50
    days = list(tmp_path.glob("clean_hits/version-*/event_date=*"))
    assert len(days) == 2 and all(len(list(d.glob("*.parquet"))) <= DAY_SHARES for d in days)


def test_trimming_strips_every_white_space_and_nothing_else(spark):
    edges = ["", "a", "a b", "\x7f", "\x1f", "é", "品", *WS_CHARS]
    rows = spark.createDataFrame([(f"{a}id{b}",) for a in edges for b in edges] + [(e,) for e in edges], "v string")
    for r in rows.select("v", trim_ws("v").alias("trimmed")).collect():
        assert r.trimmed == r.v.strip(WS_CHARS)
