"""Accounts for every row of the event log: used by the hourly facts, or why not.

Clicks are judged without pairing them with prints. Since a click may precede
its print by any time, the latest print that accepts its user decides whether
one lies within the click window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.config import CLICK_EVENT, CONVERSION_PATH, DSP_SOURCE, PRINT_EVENT, Settings
from adbeta.functions.columns import bot_agent, within_click_window
from adbeta.operators import events as ev

KEY = ["campaign_id", "line_item_id", "creative_id"]
GROUP = ["ds", "site", "event", "outcome"]


def _other_source() -> F.Column:
    return ~F.coalesce(F.col("content_source") == DSP_SOURCE, F.lit(False))


def _count(rows: DataFrame, outcome: F.Column) -> DataFrame:
    return rows.withColumn("outcome", outcome).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rows"))


def print_outcomes(events: DataFrame, settings: Settings) -> DataFrame:
    parsed = ev.parse_events(events.where(F.col("event") == PRINT_EVENT))
    return _count(
        parsed,
        F.when(_other_source(), "other_source")
        .when(~F.coalesce(F.col("valid") == "true", F.lit(False)), "not_valid")
        .when(bot_agent("user_agent", settings.bot_tokens), "bot")
        .otherwise("counted"),
    )


def click_outcomes(events: DataFrame, prints: DataFrame, settings: Settings) -> DataFrame:
    parsed = ev.parse_events(events.where(F.col("event") == CLICK_EVENT)).withColumn(
        "dropped",
        F.when(_other_source(), "other_source")
        .when(~F.col("site").isin(list(settings.sites)), "unknown_site")
        .when(bot_agent("user_agent", settings.bot_tokens), "bot"),
    )
    # Equal clicks share an outcome. Those without a print id meet no print and stay out of the joins.
    clicks = parsed.groupBy("ds", "site", "event", "dropped", "print_id", "user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    sought = F.col("dropped").isNull() & F.col("print_id").isNotNull()
    alone = clicks.where(~sought).select("ds", "site", "event", F.coalesce("dropped", F.lit("no_print")).alias("outcome"), "n")

    known = prints.where(F.col("print_id").isNotNull())
    by_user = known.groupBy("print_id", "site", "user_id").agg(F.max("ts").alias("user_ts"), F.lit(True).alias("accepts"))
    by_id = known.groupBy("print_id", "site").agg(F.max("ts").alias("any_ts"), F.lit(True).alias("printed"))
    met = clicks.where(sought).join(by_id, ["print_id", "site"], "left").join(by_user, ["print_id", "site", "user_id"], "left")
    latest = F.when(F.col("user_id").isNull(), F.col("any_ts")).otherwise(F.col("user_ts"))
    outcome = (
        F.when(F.col("printed").isNull(), "no_print")
        .when(F.col("user_id").isNotNull() & F.col("accepts").isNull(), "other_user")
        .when(within_click_window(latest, F.col("ts"), settings.click_window), "counted")
        .otherwise("outside_window")
    )
    judged = met.select("ds", "site", "event", outcome.alias("outcome"), "n")
    return alone.unionByName(judged).groupBy(*GROUP).agg(F.sum("n").alias("n_rows"))


def order_outcomes(events: DataFrame, prints: DataFrame, settings: Settings) -> DataFrame:
    hour_key = ["ds", "hour", "site", *KEY]
    hours = ev.with_local_hour(prints, settings).select(*hour_key).distinct().withColumn("printed", F.lit(True))
    orders = ev.conversion_events(events, settings, also=("event",))
    counted = orders.groupBy(*hour_key, "event").agg(F.count(F.lit(1)).alias("n")).join(hours, hour_key, "left")
    whole = F.lit(True)
    for part in ["hour", *KEY]:
        whole = whole & F.col(part).isNotNull()
    outcome = F.when(~whole, "no_key").when(F.col("printed"), "counted").otherwise("no_print")
    return counted.withColumn("outcome", outcome).groupBy(*GROUP).agg(F.sum("n").alias("n_rows"))


def log_accounting(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``n_rows`` of each (ds, site, event, outcome); they add up to the rows of the log."""
    prints = ev.valid_prints(events, settings)
    others = events.where(~F.col("event").isin(PRINT_EVENT, CLICK_EVENT))
    is_order = F.coalesce(F.col("path") == CONVERSION_PATH, F.lit(False))
    return (
        print_outcomes(events, settings)
        .unionByName(click_outcomes(events, prints, settings))
        .unionByName(order_outcomes(others.where(is_order), prints, settings))
        .unionByName(_count(others.where(~is_order), F.lit("unused")))
        .groupBy(*GROUP)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
