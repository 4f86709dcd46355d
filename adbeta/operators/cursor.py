"""The ingest cursor: which local hours of each site are already loaded.

Entries are 'YYYY-MM-DDTHH' texts; for well-formed entries text order is
time order. Per-site results are aggregates (one row per site) joined back,
never windows over a whole site.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.functions.columns import ds_hour_start, ds_hour_text, instant, well_formed_ds_hour


def latest_entries(marks: DataFrame) -> DataFrame:
    """Greatest well-formed ds_hour per site."""
    return marks.where(well_formed_ds_hour("ds_hour")).groupBy("site").agg(F.max("ds_hour").alias("ds_hour"))


def resolve_cursor(marks: DataFrame, sites: DataFrame, settings: Settings) -> DataFrame:
    """Per site of ``sites``: latest loaded hour, else hour 00 of ``as_of - lookback_days``."""
    as_of = settings.require_as_of()
    fallback = f"{(as_of - dt.timedelta(days=settings.lookback_days)).isoformat()}T00"
    latest = latest_entries(marks)
    return sites.join(latest, "site", "left").select(
        "site",
        F.coalesce(F.col("ds_hour"), F.lit(fallback)).alias("ds_hour"),
        F.col("ds_hour").isNull().alias("from_fallback"),
        ds_hour_start(F.coalesce(F.col("ds_hour"), F.lit(fallback)), settings.offset_seconds).alias("start_ts"),
    )


def events_after_cursor(events: DataFrame, cursor: DataFrame, earliest_ds: dt.date | None = None) -> DataFrame:
    """Log rows of the cursor's sites with ds on or after the cursor's date and
    an instant strictly later than the cursor hour's start.

    ``earliest_ds`` (the smallest cursor date) is applied as a literal bound so
    the scan prunes older partitions; the cursor itself has one row per site
    and is broadcast.
    """
    out = events if earliest_ds is None else events.where(F.col("ds") >= F.lit(earliest_ds))
    c = F.broadcast(
        cursor.select(
            F.col("site").alias("_site"),
            F.to_date(F.substring("ds_hour", 1, 10)).alias("_cursor_ds"),
            F.col("start_ts").alias("_start_ts"),
        )
    )
    joined = out.join(c, out["site"] == c["_site"], "inner")
    return joined.where(
        (F.col("ds") >= F.col("_cursor_ds")) & (instant("server_timestamp") > F.col("_start_ts"))
    ).select(*events.columns)


def fact_hours(facts: DataFrame) -> DataFrame:
    """Distinct (site, ds_hour) of fact rows; null hours give none."""
    return (
        facts.where(F.col("hour").isNotNull())
        .select("site", ds_hour_text("ds", "hour").alias("ds_hour"))
        .distinct()
    )


def new_cursor_entries(facts: DataFrame, cursor: DataFrame) -> DataFrame:
    """Fact hours newer than each site's cursor entry."""
    hours = fact_hours(facts)
    c = cursor.select("site", F.col("ds_hour").alias("_cursor"))
    return hours.join(c, "site", "inner").where(F.col("ds_hour") > F.col("_cursor")).select("site", "ds_hour")


def advance_cursor(marks: DataFrame, facts: DataFrame, cursor: DataFrame) -> DataFrame:
    """The cursor table after appending every fact hour newer than the cursor."""
    return marks.select("site", "ds_hour").unionByName(new_cursor_entries(facts, cursor))


def newest_hours(facts: DataFrame) -> DataFrame:
    """Each site's newest fact hour, by ds || 'T' || hour text."""
    return (
        facts.where(F.col("hour").isNotNull())
        .groupBy("site")
        .agg(F.max(ds_hour_text("ds", "hour")).alias("_newest"))
    )


def trim_open_hour(facts: DataFrame) -> DataFrame:
    """Fact rows without each site's newest (possibly still open) hour.

    The newest hours are one row per site; the anti join against them is
    broadcast when small, as Catalyst decides at run time.
    """
    newest = newest_hours(facts)
    text = ds_hour_text(F.col("ds"), F.col("hour"))
    keyed = facts.withColumn("_ds_hour", text)
    return keyed.join(
        newest, (keyed["site"] == newest["site"]) & (keyed["_ds_hour"] == newest["_newest"]), "left_anti"
    ).drop("_ds_hour")


def rebuild_cursor(facts: DataFrame) -> DataFrame:
    """One entry per site: its latest stored fact hour."""
    return newest_hours(facts).select("site", F.col("_newest").alias("ds_hour"))


def dedupe_cursor(marks: DataFrame) -> DataFrame:
    """Distinct cursor entries, nulls equal to nulls."""
    return marks.select("site", "ds_hour").distinct()


def rewind_cursor(marks: DataFrame) -> DataFrame:
    """The cursor without each site's latest well-formed entry (all its copies)."""
    latest = latest_entries(marks)
    return marks.join(
        latest, (marks["site"] == latest["site"]) & (marks["ds_hour"] == latest["ds_hour"]), "left_anti"
    )


def cursor_format_check(marks: DataFrame) -> DataFrame:
    """Per site: entries, null entries, malformed entries and overall success."""
    bad = F.col("ds_hour").isNotNull() & ~well_formed_ds_hour("ds_hour")
    return (
        marks.groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("element_count"),
            F.count_if(F.col("ds_hour").isNull()).alias("missing_count"),
            F.count_if(bad).alias("unexpected_count"),
        )
        .withColumn("success", F.col("unexpected_count") == 0)
    )


def delete_rows(facts: DataFrame, site: str, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows left after deleting one site's rows with ds in [start, end]."""
    doomed = (F.col("site") == F.lit(site)) & F.col("ds").between(F.lit(start), F.lit(end))
    return facts.where(~F.coalesce(doomed, F.lit(False)))


def execution_marker(sites: DataFrame, as_of: dt.date, offset: str = "-0400") -> DataFrame:
    """One marker per site: the last instant of the day before ``as_of``, as
    local text with its offset, recorded after a daily run."""
    day = as_of - dt.timedelta(days=1)
    return sites.select(
        "site",
        F.lit(day).alias("ds"),
        F.lit(f"{day.isoformat()}T23:59:59.999{offset}").alias("last_timestamp_execution"),
    )
