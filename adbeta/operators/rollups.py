"""Roll-ups of the stored hourly facts: lifetime, daily, recent rows and
line-item totals.

Each roll-up is one partial + final aggregation, so a creative holding a
large share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.functions.columns import hour_start, int_hour

KEY = ["campaign_id", "line_item_id", "creative_id"]
ROLLUP_COLUMNS = ["strategy", "n_prints", "n_clicks", "n_conversions", "hours"]


def _hour_span(settings: Settings) -> F.Column:
    """Whole hours from a group's earliest to its latest hour, both included."""
    start = hour_start("ds", "hour", settings.offset_seconds)
    return F.floor(
        (F.unix_micros(F.max(start)) - F.unix_micros(F.min(start))) / F.lit(3_600_000_000)
    ).cast("bigint") + F.lit(1)


def _rollup(facts: DataFrame, keys: list[str], settings: Settings) -> DataFrame:
    return (
        facts.where(F.col("creative_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.max("strategy").alias("strategy"),
            F.sum("n_prints").alias("n_prints"),
            F.sum("n_clicks").alias("n_clicks"),
            F.coalesce(F.sum("n_conversions"), F.lit(0).cast("bigint")).alias("n_conversions"),
            _hour_span(settings).alias("hours"),
        )
        .select(*keys, *ROLLUP_COLUMNS)
    )


def creative_lifetime(facts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Lifetime totals per (site, key) with the span of hours they cover."""
    return _rollup(facts, ["site", *KEY], settings)


def click_lifetime(facts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Lifetime totals per (site, key) of click-only facts."""
    return (
        facts.where(F.col("creative_id").isNotNull())
        .groupBy("site", *KEY)
        .agg(F.sum("n_prints").alias("n_prints"), F.sum("n_clicks").alias("n_clicks"), _hour_span(settings).alias("hours"))
    )


def creative_daily(facts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Daily totals per (ds, site, key) with the span of hours of the day."""
    return _rollup(facts, ["ds", "site", *KEY], settings)


def recent_facts(facts: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Fact rows with ``ds >= as_of - days`` plus the hour as an integer."""
    since = as_of - dt.timedelta(days=days)
    return facts.where(F.col("ds") >= F.lit(since)).withColumn("int_hour", int_hour("hour"))


def eligible_creatives(lifetime: DataFrame, minimum_prints: int) -> DataFrame:
    """Creatives with at least ``minimum_prints`` lifetime prints."""
    return lifetime.where(F.col("n_prints") >= F.lit(minimum_prints))


def line_item_totals(eligible: DataFrame) -> DataFrame:
    """Per line item: eligible creative count, summed counts, longest span, strategy."""
    return eligible.groupBy("site", "campaign_id", "line_item_id").agg(
        F.count(F.lit(1)).alias("n_creatives"),
        F.sum("n_prints").alias("n_prints"),
        F.sum("n_clicks").alias("n_clicks"),
        F.sum("n_conversions").alias("n_conversions"),
        F.max("hours").alias("hours"),
        F.max("strategy").alias("strategy"),
    )
