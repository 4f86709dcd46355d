"""Monitoring reports over the stored facts: lift, series and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adbeta.operators import monitoring as mo
from adbeta.operators.cursor import trim_open_hour
from adbeta.plans import defaults as d
from adbeta.plans.workspace import cut_lineage, run_folder
from adbeta.sources.sinks import write_table
from adbeta.sources.tables import Tables


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).creative_hours


def creative_days(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """Daily creative counts in a date range, with a print floor."""
    return mo.creative_days(_facts(spark, data_dir), start, end, min_prints)


def line_item_daily_ctr(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """Line-item days with several creatives: set, mean and pooled CTR."""
    return mo.line_item_daily_ctr(creative_days(spark, data_dir, start, end, min_prints))


def creative_set_lift(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """Lift per line item and creative set."""
    return mo.creative_set_lift(line_item_daily_ctr(spark, data_dir, start, end, min_prints))


def lift_summary(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """Overall additional clicks and relative lift."""
    return mo.lift_summary(creative_set_lift(spark, data_dir, start, end, min_prints))


def rank_by_lift(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """Creative-set lift rows in rank order of relative increment."""
    return mo.rank_by_lift(cut_lineage(creative_set_lift(spark, data_dir, start, end, min_prints)))


def lift_monitor_report(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """The monitoring report: returns the ranked lift rows and writes them and the summary to a new folder."""
    folder = run_folder(spark, "lift_monitor_report")
    return write_lift_report(*lift_report(spark, data_dir, start, end, min_prints), folder)


def write_lift_report(ranked: DataFrame, summary: DataFrame, folder: str) -> DataFrame:
    """Writes the tables ``lift`` and ``summary`` under ``folder`` and returns the ranked rows."""
    write_table(ranked, f"{folder}/lift", "overwrite")
    write_table(summary, f"{folder}/summary", "overwrite")
    return ranked


def lift_report(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS):
    """(ranked lift rows, one-row summary of total and relative additional clicks)."""
    # Ranks join on the lift itself, so it is worked out once and stored.
    lift = cut_lineage(creative_set_lift(spark, data_dir, start, end, min_prints))
    return mo.rank_by_lift(lift), mo.lift_summary(lift)


def creative_ctr_series(
    spark, data_dir, campaign_id=d.SERIES_CAMPAIGN, line_item_id=d.SERIES_LINE_ITEM, start: dt.date = d.SERIES_START
) -> DataFrame:
    """Daily CTR per creative of one line item."""
    return mo.creative_ctr_series(_facts(spark, data_dir), campaign_id, line_item_id, start)


def creative_totals(spark, data_dir, campaign_id=d.SERIES_CAMPAIGN, line_item_id=d.SERIES_LINE_ITEM, start=d.SERIES_START) -> DataFrame:
    """Per-creative and grand totals of one line item's series."""
    return mo.creative_totals(creative_ctr_series(spark, data_dir, campaign_id, line_item_id, start))


def print_share(spark, data_dir, campaign_id=d.SERIES_CAMPAIGN, line_item_id=d.SERIES_LINE_ITEM, start=d.SERIES_START) -> DataFrame:
    """Daily print share per creative of one line item."""
    return mo.print_share(creative_ctr_series(spark, data_dir, campaign_id, line_item_id, start))


def cumulative_ctr(spark, data_dir, campaign_id=d.SERIES_CAMPAIGN, line_item_id=d.SERIES_LINE_ITEM, start=d.SERIES_START) -> DataFrame:
    """Running CTR per creative of one line item."""
    return mo.cumulative_ctr(creative_ctr_series(spark, data_dir, campaign_id, line_item_id, start))


def coverage(spark, data_dir, start=d.COVERAGE_START) -> DataFrame:
    """Campaigns, line items and prints covered from a date on."""
    return mo.coverage(_facts(spark, data_dir), start)


def multi_creative_coverage(spark, data_dir, start=d.COVERAGE_START, end=d.COVERAGE_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """Coverage of line-item days that served several creatives."""
    return mo.multi_creative_coverage(line_item_daily_ctr(spark, data_dir, start, end, min_prints))


def pivot_by_creative(
    spark, data_dir, value: str = "n_prints", campaign_id=d.SERIES_CAMPAIGN, line_item_id=d.SERIES_LINE_ITEM, start=d.SERIES_START
) -> DataFrame:
    """Day x creative matrix of one line item's daily prints (or ``value``)."""
    return mo.pivot_by_creative(creative_ctr_series(spark, data_dir, campaign_id, line_item_id, start), value)


def lift_summary_by_site(spark, data_dir, start=d.LIFT_START, end=d.LIFT_END, min_prints=d.LIFT_MIN_PRINTS) -> DataFrame:
    """Additional clicks and relative lift per site."""
    return mo.lift_summary_by_site(creative_set_lift(spark, data_dir, start, end, min_prints))


def fact_drift(spark, data_dir, start: dt.date = d.BACKFILL_START) -> DataFrame:
    """Stored hourly facts against facts recomputed from the log, per hour key, without each site's open hour."""
    from adbeta.plans.facts import hourly_performance

    stored = _facts(spark, data_dir).where(mo.F.col("ds") >= mo.F.lit(start))
    return mo.fact_drift(trim_open_hour(cut_lineage(hourly_performance(spark, data_dir, start=start))), trim_open_hour(stored))
