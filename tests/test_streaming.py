"""Streams stop and go on from their checkpoints, and end with what the batch jobs find.

All hits are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopsignals.operators.hesitation import cart_events, detect_cart_abandonment
from shopsignals.operators.sessions import mapped_hits, sessionize
from shopsignals.sources.tables import SCHEMAS
from shopsignals.streaming.cart import start_cart_abandonment
from shopsignals.streaming.hesitation import SESSION, start_hesitation
from shopsignals.streaming.tables import closing_hits, read_batches

DAY = 86_400_000


@pytest.fixture(scope="module")
def hits(spark):
    """Twelve days of hits of six members, some of which took place up to two days before they arrived."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        arrival = 100 * DAY + i * 12 * DAY // 900
        late = rng.randint(0, 2 * DAY) if i % 15 == 0 else 0
        rows.append((i, "s", f"m{rng.randint(1, 6)}", f"f{i // 450}", arrival - late, arrival, rng.choice(["add", "Add ", "purchase", "view"]), f"p{rng.randint(1, 4)}"))
        rows += [(900 + 10 * i + j, "s", "m1", "f0", arrival + 20_000 * j, arrival + 20_000 * j, "view", "p1") for j in range(3) if i % 30 == 0]
    names = ["hit_seq", "ShopId", "ShopMemberId", "src_file", "EventTime", "HitTime", "Behavior", "SalePageId"]
    table = spark.createDataFrame([*rows, *rows[:40]], names)
    return table.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["behavior_hits"]])


def replay(spark, hits, folder, start) -> int:
    """Run a query over the first half of the hits, then a new one over the rest and the end; the number of micro-batches."""
    source, batches = f"{folder}/source", 0
    for low, high in ((0, 106), (106, 1000)):
        for day in range(low, high, 2)[:4]:
            part = hits.where((F.col("HitTime") >= day * DAY) & (F.col("HitTime") < (day + 2 if day else 106) * DAY))
            part.coalesce(1).write.mode("append").parquet(source)
        if high == 1000:
            closing_hits(hits, "s").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["behavior_hits"]).option("maxFilesPerTrigger", 2).parquet(source)
        query = start(stream, f"{folder}/checkpoint")
        query.awaitTermination()
        batches += len(query.recentProgress)
    return batches


def test_cart_stream_equals_batch(spark, hits, tmp_path):
    target = f"{tmp_path}/abandoned"
    assert replay(spark, hits, tmp_path, lambda s, c: start_cart_abandonment(s, "s", target, c)) > 2
    found = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert found == sorted(map(tuple, detect_cart_abandonment(cart_events(hits, "s")).collect())) and len(found) > 20


def test_streamed_sessions_equal_batch(spark, hits, tmp_path):
    mapping = spark.createDataFrame([("p1", "a"), ("p2", "a"), ("p3", "b")], "SalePageId string, ProductCategory string")
    replay(spark, hits, tmp_path, lambda s, c: start_hesitation(s, mapping, "s", f"{tmp_path}/out", c))
    columns = [field.split()[0] for field in SESSION.split(", ")]
    found = read_batches(spark, f"{tmp_path}/out/sessions", SESSION).select(*columns).collect()
    wanted = sessionize(mapped_hits(hits, mapping, "s")).select(*columns).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(map(tuple, wanted), key=key) and len(found) > 500
