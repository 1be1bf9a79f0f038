"""The send list on worked cases; members, replies and texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from shopsignals.operators import campaigns
from shopsignals.plans.campaign_jobs import campaign_send_list


def reply(text: str) -> str:
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


def test_send_list_cases(spark):
    types = spark.createDataFrame([(m, "style") for m in ("a", "A", "off", "unknown", "silent")], "ShopMemberId string, hesitation_type string")
    members = spark.createDataFrame([("a", 1.0), ("A", 1.0), ("off", 0.0), ("silent", 1.0), ("calm", 1.0)], "ShopMemberId string, IsEnablePushNotification double")
    day = lambda n: dt.datetime(2024, 1, n)
    responses = spark.createDataFrame(
        [
            (1, "a", day(1), reply("old")),
            (2, " a　", day(2), reply("newest usable")),
            (3, "a", day(2), reply("same time, larger id")),
            (4, "a", day(3), reply(" ")),
            (5, "a", day(4), "{broken"),
            (6, "A", None, reply("without a time")),
            (7, "off", day(1), reply("x")),
            (8, "unknown", day(1), reply("x")),
            (9, "calm", day(1), reply("x")),
            (10, None, day(1), reply("x")),
        ],
        "response_id long, ShopMemberId string, created_at timestamp_ntz, body string",
    )
    rows = campaigns.candidates(types, members, responses)
    sent = {tuple(r)[:4] for r in rows.collect() if r.reason is None}
    assert sent == {("a", "style", 3, "same time, larger id"), ("A", "style", 6, "without a time")}
    assert {tuple(r) for r in campaigns.left_out(rows).collect()} == {("push messages off", 1), ("no member row", 1), ("no usable text", 1)}


def test_send_list_job(spark, small_dir):
    sent = campaign_send_list(spark, small_dir)
    assert sent.columns == campaigns.SEND_COLUMNS
    assert sent.count() == sent.select("ShopMemberId").distinct().count()
    assert sent.where("text is null or text = ''").count() == 0
