"""Physical-plan properties that keep the jobs cheap at scale, and partition-independent results."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignals.operators import hesitation as H
from shopsignals.plans.hesitation_jobs import HesitationRun
from shopsignals.sources.storage import RunTables
from shopsignals.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_cut_uses_one_exchange_and_pushes_the_shop_filter(spark, small_dir):
    from shopsignals.operators.sessions import mapped_hits, sessionize

    run = HesitationRun(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cut = sessionize(mapped_hits(run.raw_hits, run.category_map, run.shop))
        plan = _plan(cut)
        feats = _plan(H.horizontal_features(cut))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    hits_side = plan.split("BroadcastExchange")[0]
    assert hits_side.count("Exchange hashpartitioning") == 1
    assert "StringContains(ShopId," in plan and "CategoryId" not in plan.split("ReadSchema")[1].split("\n")[0]
    # Hits are only ever dealt by member and time bucket; a busy member's sessions spread over tasks, so the
    # per-session aggregates shuffle, but rows that were aggregated before.
    lines = feats.split("\n")
    dealt = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(src_file" in line and "_bucket" not in line]
    assert dealt and all(any("partial_" in below or "functions=[min_by" in below for below in lines[i + 1 : i + 4]) for i in dealt)


def test_scan_reads_only_needed_columns(spark, small_dir):
    raw = read_table(spark, small_dir, "behavior_hits")
    plan = _plan(raw.where(F.col("EventTime") > 0).select("hit_seq"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "Behavior" not in read_schema and "PushedFilters" in plan


def _scans(spark, small_dir, monkeypatch, output) -> list[str]:
    """All table scans that one output of a run plans, with those of the tables it writes on the way."""
    plans, keep = [], RunTables.keep
    monkeypatch.setattr(RunTables, "keep", lambda self, name, df: (plans.append(_plan(df)), keep(self, name, df))[1])
    plans.append(_plan(output(HesitationRun(spark, small_dir))))
    return [line for plan in plans for line in plan.split("\n") if "FileScan parquet [" in line]


def test_cutting_sessions_cleans_the_hits_once(spark, small_dir, monkeypatch):
    scans = _scans(spark, small_dir, monkeypatch, lambda run: run.sessions)
    assert sum("StringContains(ShopId," in s and "UTMSource#" in s for s in scans) == 1


def test_vertical_features_are_computed_once(spark, small_dir, monkeypatch):
    scans = _scans(spark, small_dir, monkeypatch, lambda run: run.vertical)
    assert sum("session_id#" in s and "EventTime#" in s for s in scans) == 1


def test_stage_counts_compute_horizontal_features_once(spark, small_dir, monkeypatch):
    scans = _scans(spark, small_dir, monkeypatch, lambda run: run.stage_counts())
    assert sum("session_id#" in s and "dwell_ms#" in s for s in scans) == 1


def _brute_force(rows, window):
    adds = {(m, p, t) for m, p, t, a, _ in rows if a}
    buys = [(m, p, t) for m, p, t, _, b in rows if b]
    return {
        (m, p, t) for (m, p, t) in adds
        if not any(bm == m and bp == p and t <= bt <= t + window for bm, bp, bt in buys)
    }


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["p1", "p2"]), st.integers(0, 50), st.booleans(), st.booleans()),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 5),
)
def test_as_of_window_equals_anti_join(spark, rows, parts):
    window = 10
    data = [(m, p, t, int(a), int(b)) for m, p, t, a, b in rows]
    ev = spark.createDataFrame(data, "ShopMemberId string, SalePageId string, HitTime long, is_add int, is_purchase int")
    ev = ev.groupBy("ShopMemberId", "SalePageId", "HitTime").agg(F.max("is_add").alias("is_add"), F.max("is_purchase").alias("is_purchase"))
    got = {tuple(r) for r in H.detect_cart_abandonment(ev.repartition(parts), window).collect()}
    assert got == _brute_force(data, window)


def test_sessions_do_not_depend_on_input_partitioning(spark, small_dir):
    from shopsignals.operators.sessions import mapped_hits, sessionize

    run = HesitationRun(spark, small_dir)
    mapped = mapped_hits(run.raw_hits, run.category_map, run.shop)
    a = {tuple(r) for r in sessionize(mapped).select("hit_seq", "session_id", "position", "dwell").collect()}
    shuffled = mapped.repartition(random.Random(7).randint(2, 9))
    b = {tuple(r) for r in sessionize(shuffled).select("hit_seq", "session_id", "position", "dwell").collect()}
    assert a == b and a
