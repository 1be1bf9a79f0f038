"""Context and prompt jobs: flattened payloads, nearness joins, daily context,
context lines, offer prompts and generated copy."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators import context as C
from shopsignals.operators import prompts as P
from shopsignals.plans.offer_jobs import OfferRun
from shopsignals.sources import members, read_table


class ContextRun:
    """All context tables of one set of landed payloads and a holiday calendar."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.payloads = read_table(spark, data_dir, "context_payloads")
        self.calendar = read_table(spark, data_dir, "holiday_calendar")

    @cached_property
    def dates(self) -> DataFrame:
        return C.context_dates(self.payloads)

    @cached_property
    def weather(self) -> DataFrame:
        return C.weather_now(self.payloads)

    @cached_property
    def quakes(self) -> DataFrame:
        return C.earthquake_reports(self.payloads)

    @cached_property
    def climate(self) -> DataFrame:
        return C.climate_alerts(self.payloads)

    @cached_property
    def typhoons(self) -> DataFrame:
        return C.typhoon_alerts(self.payloads)

    @cached_property
    def climate_near(self) -> DataFrame:
        return C.climate_alerts_near(self.dates, self.climate)

    @cached_property
    def typhoon_near(self) -> DataFrame:
        return C.typhoon_alert_near(self.dates, self.typhoons)

    @cached_property
    def holidays(self) -> DataFrame:
        return C.upcoming_holidays(self.dates, self.calendar)

    @cached_property
    def disasters(self) -> DataFrame:
        return C.disaster_summary(self.dates, self.quakes, self.climate_near, self.typhoon_near)

    @cached_property
    def context(self) -> DataFrame:
        return C.daily_context(self.dates, self.weather, self.disasters, self.holidays)

    @cached_property
    def lines(self) -> DataFrame:
        return C.context_lines(C.default_requests(self.context), self.context)


def weather_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current weather text per weather payload."""
    return ContextRun(spark, data_dir).weather


def earthquake_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first listed earthquake report per payload."""
    return ContextRun(spark, data_dir).quakes


def climate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rain, cold or heat alert entry."""
    return ContextRun(spark, data_dir).climate


def typhoon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typhoon alert entries and cyclone tracks as intervals."""
    return ContextRun(spark, data_dir).typhoons


def climate_alerts_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, date and climate dataset: the alert nearest the date within five days."""
    return ContextRun(spark, data_dir).climate_near.select("city", "as_of", "dataset_id", "payload_id", "position", "title")


def typhoon_alert_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and date: the typhoon alert or track nearest the date within seven days."""
    return ContextRun(spark, data_dir).typhoon_near.select("city", "as_of", "payload_id", "kind", "position", "name")


def upcoming_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public holidays in the next 30 days per city and date, with a summary line."""
    return ContextRun(spark, data_dir).holidays


def disaster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earthquake text and the first three alerts per city and date, or an all-clear line."""
    return ContextRun(spark, data_dir).disasters


def daily_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """One context row per city and date, the input of prompt building."""
    return ContextRun(spark, data_dir).context


def context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt lines per city and date from an ordered request of context keys."""
    return ContextRun(spark, data_dir).lines


def member_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city of each shop member with a usable address."""
    return members.member_city(read_table(spark, data_dir, "member_addresses"))


def prompts_for(offers: OfferRun, context: ContextRun) -> DataFrame:
    """One text-model prompt per member offer, with what goes on in the member's own city."""
    chosen = P.prompt_offers(offers.recsys_run.user_features, offers.types, offers.pages, offers.personal, offers.by_rule, offers.fallback)
    cities = member_city(offers.spark, context.data_dir).where(F.col("ShopId") == F.lit(offers.shop))
    around = P.city_context(context.dates, context.weather, context.climate_near, context.holidays)
    return P.build_prompts(chosen, offers.relations, offers.titles, cities, around)


def offer_prompts(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """One text-model prompt per member offer of a shop."""
    return prompts_for(OfferRun(spark, data_dir, shop), ContextRun(spark, data_dir))


def generated_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated marketing text per stored model reply, flagged 'ok', 'empty' or 'invalid'."""
    return C.generated_copy(read_table(spark, data_dir, "model_responses"))


def invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads skipped per dataset because their body is not valid JSON."""
    return C.invalid_payload_counts(read_table(spark, data_dir, "context_payloads"))
