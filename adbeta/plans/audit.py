"""Reconciliation of the pipeline's counts with the stored audit counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.config import CLICK_EVENT, PRINT_EVENT, Settings
from adbeta.operators import accounting
from adbeta.operators import audit as au
from adbeta.operators import events as ev
from adbeta.plans import defaults as d
from adbeta.sources.tables import Tables, scan_events


def recompute_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    site: str = d.AUDIT_SITE,
    start: dt.date = d.AUDIT_START,
    end: dt.date = d.AUDIT_END,
    settings: Settings = d.SETTINGS,
) -> DataFrame:
    """Audit recount of prints and clicks by day, UTC hour, source and creative."""
    events = ev.drop_bots(scan_events(Tables(spark, data_dir).ad_events, [site], start, end), settings)
    prints = ev.parse_events(events.where(F.col("event") == PRINT_EVENT))
    clicks = ev.parse_events(events.where(F.col("event") == CLICK_EVENT))
    return au.recompute_hourly_counts(prints, clicks, settings)


def reconcile_counts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Recount matched with the stored audit counts, one-sided rows labelled."""
    return au.reconcile_counts(recompute_hourly_counts(spark, data_dir, **params), Tables(spark, data_dir).audit_counts)


def complete_rows(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Reconciled rows with no null column."""
    return au.complete_rows(reconcile_counts(spark, data_dir, **params))


def compare_ctr(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per creative totals and CTR of both counting jobs."""
    return au.compare_ctr(complete_rows(spark, data_dir, **params))


def audit_reconciliation(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The reconciliation report: recount, match, keep complete rows, compare CTR."""
    return compare_ctr(spark, data_dir, **params)


def log_accounting(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Every log row by outcome: counted in the hourly facts, or what kept it out."""
    return accounting.log_accounting(Tables(spark, data_dir).ad_events, settings)
