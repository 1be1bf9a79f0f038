"""Payload flattening, nearness, holidays, replies and exploration statistics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shopsignals.plans import context_jobs as CJ
from shopsignals.plans import context_sql as CQ
from shopsignals.plans import profile_jobs as PJ
from shopsignals.plans import profile_sql as PQ
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize(
    "job, sql, min_rows",
    [
        (CJ.weather_now, CQ.WEATHER_NOW_SQL, 1),
        (CJ.generated_copy, CQ.GENERATED_COPY_SQL, 100),
        (CJ.upcoming_holidays, CQ.UPCOMING_HOLIDAYS_SQL, 10),
        (CJ.earthquake_reports, CQ.EARTHQUAKE_REPORTS_SQL, 1),
        (PJ.purchase_summary, PQ.PURCHASE_SUMMARY_SQL, 2),
        (PJ.daily_order_trend, PQ.DAILY_ORDER_TREND_SQL, 100),
        (PJ.lines_per_buyer_histogram, PQ.LINES_PER_BUYER_HISTOGRAM_SQL, 70),
        (PJ.sku_long_tail, PQ.SKU_LONG_TAIL_SQL, 1),
    ],
    ids=lambda x: getattr(x, "__name__", None) if callable(x) else None,
)
def test_job_matches_sql(spark, mid_dir, con, job, sql, min_rows):
    assert_same(job(spark, mid_dir), con, sql, min_rows=min_rows)


def test_generated_copy_statuses(spark, mid_dir):
    got = {r.status for r in CJ.generated_copy(spark, mid_dir).collect()}
    assert {"ok", "empty"} <= got


def _alert(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id long, position int, dataset_id string, title string, start_time timestamp, end_time timestamp"
    ).withColumns({"severity": F.lit(""), "headline": F.lit(""), "description": F.lit(""), "areas": F.lit("")})


def test_approx_daily_active_members_within_tolerance(spark, mid_dir, con):
    got = {(r.ShopId, r.day): (r.members, r.hits) for r in PJ.approx_daily_active_members(spark, mid_dir).collect()}
    from shopsignals.plans.hesitation_sql import nid

    exact = con.execute(
        f"SELECT {nid('ShopId')} s, CAST(epoch_ms(EventTime) AS DATE) d, count(DISTINCT {nid('ShopMemberId')}), count(*) "
        f"FROM behavior_hits WHERE {nid('ShopId')} IS NOT NULL AND {nid('ShopMemberId')} IS NOT NULL AND EventTime IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(got)
    for s, d, m, h in exact:
        gm, gh = got[(s, d)]
        assert gh == h and abs(gm - m) <= max(1, 0.05 * m)
