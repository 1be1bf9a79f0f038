"""Sessions cut in time buckets equal those cut from a member's whole history."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopsignals.operators.sessions import sessionize

DAY = 86_400_000


def made_up_hits(n: int) -> list[tuple]:
    """Hits of one very busy member and a few others, with gaps around the idle limit; made up for the test."""
    rng = random.Random(3)
    rows, time = [], DAY - 5_000_000
    for i in range(n):
        time += rng.choice([0, 1, 40_000, 1_799_999, 1_800_000, 1_800_001, 9_000_000]) if i % 3 == 0 else rng.randint(0, 30_000)
        rows.append((i, "f", "shop", "busy" if i % 10 else f"m{i % 7}", time, f"p{i % 5}", rng.choice([None, "", "", "x"]) if i % 40 == 0 else None, None, "c"))
    rng.shuffle(rows)
    return rows + rows[:50]


def whole_history(rows: list[tuple]) -> dict[int, tuple]:
    out, groups = {}, {}
    for row in sorted(set(rows), key=lambda r: (r[4], r[0])):
        groups.setdefault(row[3], []).append(row)
    for member, own in groups.items():
        session, position = 0, 0
        for i, row in enumerate(own):
            before = own[i - 1] if i else None
            new = before is None or row[4] - before[4] > 1_800_000 or row[4] // DAY != before[4] // DAY or (row[6] or "") != (before[6] or "")
            session, position = (session + 1, 1) if new else (session, position + 1)
            if i and not new:
                out[before[0]] = (*out[before[0]][:2], row[4] - before[4])
            out[row[0]] = (f"f::shop::{member}_s{session}", position, None)
    return out


def test_buckets_do_not_change_sessions(spark):
    rows = made_up_hits(4000)
    schema = "hit_seq long, src_file string, ShopId string, ShopMemberId string, EventTime long, SalePageId string, UTMSource string, UTMMedium string, ProductCategory string"
    hits = spark.createDataFrame(rows, schema)
    wanted = whole_history(rows)
    for minutes in (1, 60, 100_000):
        found = sessionize(hits, bucket_minutes=minutes).collect()
        assert {r.hit_seq: (r.session_id, r.position, r.dwell_ms) for r in found} == wanted and len(found) == len(wanted)


def test_no_task_holds_a_busy_member(spark):
    hits = spark.range(50_000).select(
        F.col("id").alias("hit_seq"), F.lit("f").alias("src_file"), F.lit("s").alias("ShopId"), F.lit("busy").alias("ShopMemberId"),
        (F.col("id") * 20_000).alias("EventTime"), F.lit("p").alias("SalePageId"), F.lit("").alias("UTMSource"), F.lit("").alias("UTMMedium"),
        F.lit("c").alias("ProductCategory"),
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    held = sessionize(hits).groupBy(F.spark_partition_id()).count().collect()
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(r["count"] for r in held) == 50_000 and max(r["count"] for r in held) < 15_000


def test_numbers_go_on_from_earlier_sessions(spark):
    names = ["hit_seq", "src_file", "ShopId", "ShopMemberId", "EventTime", "SalePageId", "UTMSource", "UTMMedium", "ProductCategory"]
    rows = [(i, "f", "s", member, i * DAY, "p", "", "", "c") for i, member in enumerate(["a", "b", "a", "new"])]
    earlier = spark.createDataFrame([("f", "s", "a", 7), ("f", "s", "b", 1), ("other", "s", "new", 5)], "src_file string, ShopId string, ShopMemberId string, sessions long")
    found = sessionize(spark.createDataFrame(rows, names), earlier=earlier).orderBy("hit_seq").collect()
    assert [r.session_id for r in found] == ["f::s::a_s8", "f::s::b_s2", "f::s::a_s9", "f::s::new_s1"]
