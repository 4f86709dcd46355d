"""The pipeline's jobs: fact backfill, incremental load and daily estimation.

Each job writes the tables it maintains and returns the table as written.
Jobs are idempotent: a re-run replaces what the previous run wrote.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.functions.columns import ds_hour_text
from adbeta.operators import attribution as at
from adbeta.operators import cursor as cu
from adbeta.operators import documents as doc
from adbeta.operators import estimation as est
from adbeta.operators import events as ev
from adbeta.operators import rollups as ru
from adbeta.plans import defaults as d
from adbeta.plans.cursor import read_cursor, seed_cursor_table
from adbeta.plans.facts import print_gate, site_frame
from adbeta.plans.quality import (
    INPUT_PROCESS,
    OUTPUT_PROCESS,
    append_to_log,
    fact_report,
    posterior_report,
)
from adbeta.operators.quality import validation_log_rows
from adbeta.plans.workspace import cut_lineage, read_if_present, run_folder, stage
from adbeta.sources.schemas import CLICK_HOURLY_FACTS, CURSOR, HOURLY_FACTS
from adbeta.sources.sinks import create_fact_table, overwrite_partitions, read_fact_table, write_documents, write_table
from adbeta.sources.tables import Tables, scan_events


def build_facts(
    events: DataFrame,
    campaigns: DataFrame | None,
    settings: Settings,
    click_log: DataFrame | None = None,
    click_days: int | None = None,
) -> DataFrame:
    """Hourly facts from log rows; click-only when ``campaigns`` is None.

    Clicks are read from ``click_log`` where it is given (it may reach further
    back than ``events``) and credited for at most ``click_days`` log dates.
    """
    prints = ev.valid_prints(events, settings)
    clicks = ev.valid_clicks(events if click_log is None else click_log, settings)
    if campaigns is None:
        return at.click_hourly_facts(prints, clicks, settings, click_days)
    orders, strategies = ev.conversion_events(events, settings), ev.campaign_strategy(campaigns)
    return at.hourly_performance(prints, clicks, orders, strategies, settings, click_days)


def backfill(
    spark: SparkSession,
    events: DataFrame,
    campaigns: DataFrame | None,
    facts_dest: str,
    cursor_dest: str,
    start: dt.date,
    settings: Settings,
) -> DataFrame:
    """Builds the fact table from ``start``, withholds each site's open hour and seeds the cursor.

    The table is written partitioned by (ds, site) and replaced on a re-run;
    the cursor (per site, the greatest kept hour) is written after it.
    """
    schema = HOURLY_FACTS if campaigns is not None else CLICK_HOURLY_FACTS
    # The newest-hour lookup and the rows both read the facts; staging them
    # once keeps the log from being attributed twice.
    facts = cut_lineage(build_facts(scan_events(events, None, start), campaigns, settings))
    create_fact_table(cu.trim_open_hour(facts), facts_dest, schema)
    written = read_fact_table(spark, facts_dest, schema)
    write_table(cut_lineage(cu.rebuild_cursor(written)), cursor_dest, "overwrite")
    return written


def _backfill_query(spark: SparkSession, data_dir: str, job: str, with_conversions: bool, start, settings) -> DataFrame:
    tables = Tables(spark, data_dir)
    folder = run_folder(spark, job)
    return backfill(
        spark,
        tables.ad_events,
        tables.campaigns if with_conversions else None,
        os.path.join(folder, "facts"),
        os.path.join(folder, "cursor"),
        start,
        settings,
    )


def hourly_fact_backfill(spark: SparkSession, data_dir: str, start: dt.date = d.BACKFILL_START, settings: Settings = d.SETTINGS) -> DataFrame:
    """Hourly creative facts of all sites from ``start``, open hours withheld."""
    return _backfill_query(spark, data_dir, "hourly_fact_backfill", True, start, settings)


def click_fact_backfill(spark: SparkSession, data_dir: str, start: dt.date = d.BACKFILL_START, settings: Settings = d.SETTINGS) -> DataFrame:
    """The older click-only fact table from ``start``, open hours withheld."""
    return _backfill_query(spark, data_dir, "click_fact_backfill", False, start, settings)


def incremental_load(
    spark: SparkSession,
    events: DataFrame,
    campaigns: DataFrame | None,
    facts_path: str,
    cursor_path: str,
    settings: Settings,
    rewind_hours: int = 0,
) -> DataFrame:
    """Brings the fact table up to date from the cursor.

    Per site, the facts of all hours from the start hour on are recomputed and
    replace the stored ones; each site's newest recomputed hour is withheld.
    The start hour is the cursor hour, or ``rewind_hours`` before it, so that
    clicks that arrived late still reach their print's hour. Clicks are read
    from ``lookback_days`` log dates before the start on. Only (ds, site)
    partitions on or after a start date are rewritten. The cursor gains the
    kept recomputed hours it lacks and is written last, so a stopped run
    restarts from the old cursor. Without ``campaigns`` the table is the
    click-only one.
    """
    schema = HOURLY_FACTS if campaigns is not None else CLICK_HOURLY_FACTS
    cursor = cu.resolve_cursor(read_cursor(spark, cursor_path), site_frame(spark, settings.sites), settings)
    # One row per configured site reaches the driver.
    starts = {
        r["site"]: dt.datetime.strptime(r["ds_hour"], "%Y-%m-%dT%H") - dt.timedelta(hours=rewind_hours)
        for r in cursor.select("site", "ds_hour").collect()
    }
    if not starts:
        return read_fact_table(spark, facts_path, schema)
    bounds = F.broadcast(
        spark.createDataFrame(
            [(site, f"{start:%Y-%m-%dT%H}", start.date()) for site, start in starts.items()],
            "site string, start_hour string, start_ds date",
        )
    )
    reach = dt.timedelta(days=settings.lookback_days)
    recent = scan_events(events, None, min(starts.values()).date() - reach).join(bounds, "site")
    click_log = recent.where(F.col("ds") >= F.date_sub("start_ds", settings.lookback_days)).select(*events.columns)
    log = recent.where(F.col("ds") >= F.col("start_ds")).select(*events.columns)
    from_start = ds_hour_text("ds", "hour") >= F.col("start_hour")
    computed = build_facts(log, campaigns, settings, click_log, settings.lookback_days).join(bounds, "site")
    kept_new = cu.trim_open_hour(cut_lineage(computed.where(from_start).select(*schema.fieldNames())))

    in_touched = read_fact_table(spark, facts_path, schema).join(bounds, "site").where(F.col("ds") >= F.col("start_ds"))
    stored_kept = in_touched.where(~from_start).select(*schema.fieldNames())
    content = cut_lineage(stored_kept.unionByName(kept_new))
    touched = {(r["ds"], r["site"]) for r in in_touched.select("ds", "site").distinct().collect()}
    overwrite_partitions(content, facts_path, sorted(touched), schema)

    hours = cu.fact_hours(content.join(bounds, "site").where(from_start))
    known = read_cursor(spark, cursor_path)
    write_table(cut_lineage(hours.join(known, ["site", "ds_hour"], "left_anti")), cursor_path, "append")
    return read_fact_table(spark, facts_path, schema)


def _maintained_tables(spark: SparkSession, data_dir: str, folder: str, schema) -> tuple[str, str]:
    """Paths of the tables ``facts`` and ``cursor`` of ``folder``, begun from the stored ones when it has none."""
    facts_path, cursor_path = os.path.join(folder, "facts"), os.path.join(folder, "cursor")
    if read_if_present(spark, cursor_path, CURSOR) is None:
        create_fact_table(Tables(spark, data_dir).creative_hours, facts_path, schema)
        seed_cursor_table(spark, data_dir, cursor_path)
    return facts_path, cursor_path


def _incremental_query(spark: SparkSession, data_dir: str, folder: str, with_conversions: bool, settings: Settings, rewind_hours: int = 0) -> DataFrame:
    """Loads into the maintained tables of ``folder``."""
    tables = Tables(spark, data_dir)
    schema = HOURLY_FACTS if with_conversions else CLICK_HOURLY_FACTS
    facts_path, cursor_path = _maintained_tables(spark, data_dir, folder, schema)
    campaigns = tables.campaigns if with_conversions else None
    return incremental_load(spark, tables.ad_events, campaigns, facts_path, cursor_path, settings, rewind_hours)


def hourly_fact_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None
) -> DataFrame:
    """The stored fact table after one incremental load from the stored cursor.

    ``folder`` holds the maintained tables ``facts`` and ``cursor`` from one
    run to the next; a new one starts from the tables of ``data_dir``.
    """
    return _incremental_query(spark, data_dir, folder or run_folder(spark, "hourly_fact_incremental"), True, settings)


def click_fact_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None
) -> DataFrame:
    """The click-only fact table after one load that also recomputes the day before the cursor, for late clicks."""
    folder = folder or run_folder(spark, "click_fact_incremental")
    return _incremental_query(spark, data_dir, folder, False, settings, rewind_hours=d.LATE_CLICK_HOURS)


def credit_late_clicks(
    spark: SparkSession,
    events: DataFrame,
    campaigns: DataFrame,
    facts_path: str,
    cursor_path: str,
    since: dt.date,
    settings: Settings,
) -> DataFrame:
    """Recomputes the loaded facts of prints whose click was logged on a later day, however late.

    The log from ``since`` on is parsed once; its prints and clicks tell which
    fact keys are stale. Only these keys are recomputed, and only the (ds, site)
    partitions that hold them are rewritten. Hours from the cursor on are left
    to the next load, and so is the cursor.
    """
    log = stage(ev.typed_log(scan_events(events, None, since), settings), "typed_log", "kind")
    prints, clicks, orders = (ev.of_kind(log, kind, settings) for kind in ev.KINDS)
    cursor = cu.resolve_cursor(read_cursor(spark, cursor_path), site_frame(spark, settings.sites), settings)
    loaded = at.late_click_keys(prints, clicks, settings).join(cursor.select("site", "ds_hour"), "site")
    stale = cut_lineage(loaded.where(ds_hour_text("ds", "hour") < F.col("ds_hour")).drop("ds_hour"))

    def matching(rows: DataFrame, how: str) -> DataFrame:
        keys = stale.select(*[F.col(k).alias(f"_{k}") for k in at.HOUR_KEY])
        return rows.join(keys, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in at.HOUR_KEY], how)

    affected = matching(ev.with_local_hour(prints, settings), "left_semi").drop("hour")
    fresh = at.hourly_performance(affected, clicks, orders, ev.campaign_strategy(campaigns), settings)
    touched = [tuple(r) for r in stale.select("ds", "site").distinct().collect()]  # one row for each partition
    if touched:
        held = read_fact_table(spark, facts_path)
        in_touched = held.join(F.broadcast(spark.createDataFrame(touched, "ds date, site string")), ["ds", "site"], "left_semi")
        content = matching(in_touched.select(*held.columns), "left_anti").unionByName(fresh)
        overwrite_partitions(cut_lineage(content), facts_path, touched)
    return read_fact_table(spark, facts_path)


def late_click_credit(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = d.BACKFILL_START,
    settings: Settings = d.SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """The stored fact table after crediting clicks that were logged days after their print."""
    tables, folder = Tables(spark, data_dir), folder or run_folder(spark, "late_click_credit")
    facts_path, cursor_path = _maintained_tables(spark, data_dir, folder, HOURLY_FACTS)
    return credit_late_clicks(spark, tables.ad_events, tables.campaigns, facts_path, cursor_path, since, settings)


def click_creative_lifetime(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Lifetime prints, clicks and hour span per creative of the click-only facts."""
    return ru.click_lifetime(click_fact_backfill(spark, data_dir, settings=settings), settings)


def estimate_sites(
    spark: SparkSession,
    events: DataFrame,
    facts: DataFrame,
    out_folder: str,
    settings: Settings,
    version: int = 1,
) -> DataFrame:
    """The daily estimation job for every configured site at once.

    Gate on recent valid prints, check the input facts, estimate posteriors
    and priors, check the posteriors, and publish one document per site
    ('[{}]' for a site without traffic). Failed checks are logged and never
    stop the job. Returns the bidder document rows of sites with traffic.
    """
    since = settings.require_as_of() - dt.timedelta(days=settings.lookback_days)
    log = os.path.join(out_folder, "validation_log")
    eligible = ru.eligible_creatives(ru.creative_lifetime(facts, settings), settings.minimum_prints)

    def input_check() -> None:
        report = fact_report(spark, facts, settings)
        append_to_log(spark, validation_log_rows(report, INPUT_PROCESS, settings.as_of), log)

    # The gate, the input check and the estimation do not depend on each
    # other; submitting them together lets the scheduler overlap their stages.
    with ThreadPoolExecutor(max_workers=3) as pool:
        gate_job = pool.submit(lambda: cut_lineage(print_gate(spark, scan_events(events, settings.sites, since), settings)))
        check_job = pool.submit(input_check)
        post_job = pool.submit(
            lambda: cut_lineage(est.creative_posteriors(eligible, ru.creative_daily(facts, settings), settings))
        )
        gate, posteriors = gate_job.result(), post_job.result()
        check_job.result()

    served = gate.where("has_traffic").select("site")
    with ThreadPoolExecutor(max_workers=2) as pool:
        output_check = pool.submit(
            lambda: append_to_log(
                spark,
                validation_log_rows(posterior_report(spark, posteriors, settings), OUTPUT_PROCESS, settings.as_of),
                log,
            )
        )
        bidder_job = pool.submit(
            lambda: cut_lineage(
                est.bidder_document(est.line_item_defaults(posteriors, settings)).join(served, "site", "left_semi")
            )
        )
        bidder = bidder_job.result()
        output_check.result()
    bodies = doc.document_bodies(bidder, gate, settings.published_name)
    write_documents(bodies, os.path.join(out_folder, "documents"), settings.env, version)
    return bidder


def site_beta_estimation(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None
) -> DataFrame:
    """Bidder documents of every site with traffic, after the full daily job.

    ``folder`` gets the published documents and the validation log.
    """
    tables = Tables(spark, data_dir)
    return estimate_sites(
        spark, tables.ad_events, tables.creative_hours, folder or run_folder(spark, "site_beta_estimation"), settings
    )


def daily_load_and_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None
) -> DataFrame:
    """Bidder documents after the whole daily run: load the facts of sites with traffic, then estimate from them.

    ``folder`` holds the maintained tables and gets the documents and the
    validation log. Sites without recent prints keep their facts and cursor.
    """
    tables = Tables(spark, data_dir)
    folder = folder or run_folder(spark, "daily_load_and_estimate")
    since = settings.require_as_of() - dt.timedelta(days=settings.lookback_days)
    gate = print_gate(spark, scan_events(tables.ad_events, settings.sites, since), settings)
    served = tuple(r["site"] for r in gate.where("has_traffic").collect())
    facts = _incremental_query(spark, data_dir, folder, True, settings.with_(sites=served))
    return estimate_sites(spark, tables.ad_events, facts, folder, settings)
