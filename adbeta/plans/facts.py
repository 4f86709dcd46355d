"""Reports over the raw log: cleaning, attribution and the hourly fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.config import Settings, as_date
from adbeta.operators import attribution as at
from adbeta.operators import events as ev
from adbeta.plans import defaults as d
from adbeta.sources.tables import Tables, scan_events as scan


def site_frame(spark: SparkSession, sites) -> DataFrame:
    """The site dimension: one row per configured site."""
    return spark.createDataFrame([(s,) for s in sites], "site string")


def scan_events(
    spark: SparkSession,
    data_dir: str,
    sites=d.SCAN_SITES,
    start: dt.date = d.SCAN_START,
    end: dt.date = d.SCAN_END,
) -> DataFrame:
    """Log rows of chosen sites in a half-open partition-date range."""
    return scan(Tables(spark, data_dir).ad_events, sites, start, end)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row parsed into typed fields."""
    return ev.parse_events(Tables(spark, data_dir).ad_events)


def drop_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without crawler traffic."""
    return ev.drop_bots(Tables(spark, data_dir).ad_events)


def valid_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid human DSP impressions."""
    return ev.valid_prints(Tables(spark, data_dir).ad_events)


def valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human DSP clicks on the known sites."""
    return ev.valid_clicks(Tables(spark, data_dir).ad_events)


def conversion_events(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Order conversions with the first attributed creative and local hour."""
    return ev.conversion_events(Tables(spark, data_dir).ad_events, settings)


def campaign_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded strategy per programmatic campaign."""
    return ev.campaign_strategy(Tables(spark, data_dir).campaigns)


def local_hour(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Each valid print with its reporting hour; ds stays as logged."""
    prints = ev.valid_prints(Tables(spark, data_dir).ad_events, settings)
    return ev.with_local_hour(prints, settings).select("id", "ds", "site", "ts", "hour")


def recent_print_count(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Gate: valid prints per site logged in the last ``lookback_days`` days."""
    as_of = settings.require_as_of()
    since = as_of - dt.timedelta(days=settings.lookback_days)
    events = scan(Tables(spark, data_dir).ad_events, settings.sites, since)
    return print_gate(spark, events, settings)


def print_gate(spark: SparkSession, recent_events: DataFrame, settings: Settings) -> DataFrame:
    """Counts valid prints per configured site; zero when a site has none."""
    counts = ev.valid_prints(recent_events, settings).groupBy("site").agg(F.count(F.lit(1)).alias("prints"))
    return (
        site_frame(recent_events.sparkSession, settings.sites)
        .join(counts, "site", "left")
        .select(
            "site",
            F.coalesce("prints", F.lit(0).cast("bigint")).alias("prints"),
            (F.coalesce("prints", F.lit(0)) > 0).alias("has_traffic"),
        )
    )


def _prints_clicks(spark: SparkSession, data_dir: str, settings: Settings, start=None):
    events = scan(Tables(spark, data_dir).ad_events, None, start)
    return ev.valid_prints(events, settings), ev.valid_clicks(events, settings), events


def attribute_clicks(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Every valid print with each click credited to it (target 1), else target 0."""
    prints, clicks, _ = _prints_clicks(spark, data_dir, settings)
    return at.attribute_clicks(prints, clicks, settings)


def dedupe_prints(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Attributed prints collapsed so many clicks and identical copies count once."""
    prints, clicks, _ = _prints_clicks(spark, data_dir, settings)
    return at.dedupe_prints(at.flag_clicked_prints(prints, clicks, settings))


def hourly_prints_clicks(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Prints and clicked prints per local hour, site and creative."""
    prints, clicks, _ = _prints_clicks(spark, data_dir, settings)
    return at.click_hourly_facts(prints, clicks, settings)


def click_hourly_performance(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """The older click-only hourly fact over the whole log."""
    return hourly_prints_clicks(spark, data_dir, settings)


def hourly_conversions(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Distinct orders per conversion hour, site and creative."""
    return at.hourly_conversions(ev.conversion_events(Tables(spark, data_dir).ad_events, settings))


def attach_conversions(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Hourly prints and clicks with the hour's distinct orders."""
    prints, clicks, events = _prints_clicks(spark, data_dir, settings)
    hourly = at.click_hourly_facts(prints, clicks, settings)
    return at.attach_conversions(hourly, at.hourly_conversions(ev.conversion_events(events, settings)))


def attach_strategy(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Hourly counts labelled with the campaign strategy."""
    return hourly_performance(spark, data_dir, settings)


def hourly_performance(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, start: dt.date | None = None
) -> DataFrame:
    """The whole hourly creative fact from the raw log and campaigns."""
    tables = Tables(spark, data_dir)
    events = scan(tables.ad_events, None, start)
    return at.hourly_performance(
        ev.valid_prints(events, settings),
        ev.valid_clicks(events, settings),
        ev.conversion_events(events, settings),
        ev.campaign_strategy(tables.campaigns),
        settings,
    )


def daily_counts_unattributed(
    spark: SparkSession,
    data_dir: str,
    site: str = d.AUDIT_SITE,
    start: dt.date = d.AUDIT_START,
    end: dt.date = d.AUDIT_END,
    truncate_creative: bool = False,
    settings: Settings = d.SETTINGS,
) -> DataFrame:
    """Daily prints and raw human DSP clicks per creative, without attribution."""
    events = scan(Tables(spark, data_dir).ad_events, [site], as_date(start), as_date(end))
    prints = ev.valid_prints(events, settings)
    clicks = ev.dsp_clicks_with_key(events, settings)
    return at.daily_counts_unattributed(prints, clicks, truncate_creative)
