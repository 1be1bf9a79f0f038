"""Whom to message now: hesitating members who allow push messages and have a usable generated text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.text import clean_id
from shopsignals.operators.context import generated_copy

SEND_COLUMNS = ["ShopMemberId", "hesitation_type", "response_id", "text"]


def newest_copy(responses: DataFrame) -> DataFrame:
    """Each member's newest usable reply (ties to the larger ``response_id``); empty and invalid ones hide nothing."""
    usable = generated_copy(responses, "created_at").where(F.col("status") == "ok").withColumn("ShopMemberId", clean_id("ShopMemberId"))
    return usable.dropna(subset=["ShopMemberId"]).groupBy("ShopMemberId").agg(
        F.max(F.struct("created_at", "response_id", "text")).alias("reply")
    ).select("ShopMemberId", "reply.response_id", "reply.text")


def candidates(types: DataFrame, members: DataFrame, responses: DataFrame) -> DataFrame:
    """Every hesitating member with the text to send and, if left out, the ``reason``.

    ``types`` has one row per member, ``members`` the cleaned rows of the same shop. A member without a
    member row has not allowed messages.
    """
    allowed = members.select("ShopMemberId", (F.col("IsEnablePushNotification") == 1).alias("push"))
    joined = types.select("ShopMemberId", "hesitation_type").join(allowed, "ShopMemberId", "left").join(newest_copy(responses), "ShopMemberId", "left")
    reason = F.when(F.col("push").isNull(), "no member row").when(~F.col("push"), "push messages off").when(F.col("text").isNull(), "no usable text")
    return joined.select(*SEND_COLUMNS, reason.alias("reason"))


def left_out(rows: DataFrame) -> DataFrame:
    """Hesitating members that get no message, counted by reason."""
    return rows.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("members"))
