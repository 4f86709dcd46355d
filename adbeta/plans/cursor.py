"""Maintenance of the ingest cursor and of stored fact rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.operators import cursor as cu
from adbeta.plans import defaults as d
from adbeta.plans.facts import site_frame
from adbeta.plans.workspace import cut_lineage, run_folder
from adbeta.sources.schemas import CURSOR
from adbeta.sources.sinks import create_fact_table, overwrite_partitions, read_fact_table, write_table
from adbeta.sources.tables import Tables


def read_cursor(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURSOR).parquet(path)


def resolve_cursor(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Each configured site's cursor hour, with the fallback start."""
    return cu.resolve_cursor(Tables(spark, data_dir).load_marks, site_frame(spark, settings.sites), settings)


def earliest_cursor_date(cursor: DataFrame) -> dt.date | None:
    """Smallest cursor date: one row per site reaches the driver."""
    row = cursor.agg(F.min(F.to_date(F.substring("ds_hour", 1, 10))).alias("d")).first()
    return row["d"] if row else None


def events_after_cursor(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Log rows newer than each site's cursor, with a literal ds bound for pruning."""
    cursor = resolve_cursor(spark, data_dir, settings)
    return cu.events_after_cursor(Tables(spark, data_dir).ad_events, cursor, earliest_cursor_date(cursor))


def trim_open_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts without each site's newest hour."""
    return cu.trim_open_hour(Tables(spark, data_dir).creative_hours)


def seed_cursor_table(spark: SparkSession, data_dir: str, dest: str) -> str:
    """Copies the stored cursor into a table this run maintains."""
    write_table(Tables(spark, data_dir).load_marks.select("site", "ds_hour"), dest, "overwrite")
    return dest


def append_cursor_entries(spark: SparkSession, facts: DataFrame, cursor_path: str, settings: Settings) -> None:
    """Appends every fact hour newer than each site's cursor; earlier entries stay as written."""
    marks = read_cursor(spark, cursor_path)
    cursor = cu.resolve_cursor(marks, site_frame(spark, settings.sites), settings)
    new = cut_lineage(cu.new_cursor_entries(facts, cursor))
    write_table(new, cursor_path, "append")


def advance_cursor(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """The cursor table after appending the stored fact hours newer than it."""
    path = seed_cursor_table(spark, data_dir, os.path.join(run_folder(spark, "advance_cursor"), "cursor"))
    append_cursor_entries(spark, Tables(spark, data_dir).creative_hours, path, settings)
    return read_cursor(spark, path)


def replace_cursor(spark: SparkSession, entries: DataFrame, cursor_path: str) -> DataFrame:
    """Replaces the cursor table with ``entries`` (staged first) and returns it."""
    write_table(cut_lineage(entries.select("site", "ds_hour")), cursor_path, "overwrite")
    return read_cursor(spark, cursor_path)


def cursor_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the cursor with one entry per site: its latest stored fact hour."""
    path = os.path.join(run_folder(spark, "cursor_rebuild"), "cursor")
    return replace_cursor(spark, cu.rebuild_cursor(Tables(spark, data_dir).creative_hours), path)


def cursor_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the cursor with its distinct entries."""
    path = seed_cursor_table(spark, data_dir, os.path.join(run_folder(spark, "cursor_dedupe"), "cursor"))
    return replace_cursor(spark, cu.dedupe_cursor(read_cursor(spark, path)), path)


def cursor_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the cursor with itself minus each site's latest well-formed entry."""
    path = seed_cursor_table(spark, data_dir, os.path.join(run_folder(spark, "cursor_rewind"), "cursor"))
    return replace_cursor(spark, cu.rewind_cursor(read_cursor(spark, path)), path)


def cursor_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: how many cursor entries are missing or malformed."""
    return cu.cursor_format_check(Tables(spark, data_dir).load_marks)


def seed_fact_table(spark: SparkSession, data_dir: str, dest: str) -> str:
    """Copies the stored hourly facts into a (ds, site)-partitioned table this run maintains."""
    create_fact_table(Tables(spark, data_dir).creative_hours, dest)
    return dest


def delete_fact_rows_in_place(spark: SparkSession, table: str, site: str, start: dt.date, end: dt.date) -> None:
    """Deletes one site's rows with ds in [start, end] by rewriting only the touched partitions."""
    facts = read_fact_table(spark, table)
    in_range = (F.col("site") == F.lit(site)) & F.col("ds").between(F.lit(start), F.lit(end))
    touched = [(r["ds"], r["site"]) for r in facts.where(in_range).select("ds", "site").distinct().collect()]
    if not touched:
        return
    keep_in_touched = cut_lineage(
        facts.where((F.col("site") == F.lit(site)) & F.col("ds").isin([t[0] for t in touched]))
        .transform(lambda df: cu.delete_rows(df, site, start, end))
    )
    overwrite_partitions(keep_in_touched, table, touched)


def delete_fact_rows(
    spark: SparkSession,
    data_dir: str,
    site: str = d.DELETE_SITE,
    start: dt.date = d.DELETE_START,
    end: dt.date = d.DELETE_END,
) -> DataFrame:
    """The fact table after deleting one site's rows in a date range."""
    table = seed_fact_table(spark, data_dir, os.path.join(run_folder(spark, "delete_fact_rows"), "facts"))
    delete_fact_rows_in_place(spark, table, site, start, end)
    return read_fact_table(spark, table)


def execution_marker(spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS) -> DataFrame:
    """Marks each site that had valid prints in the lookback window as run up to the end of yesterday.

    The marker table is replaced with these rows.
    """
    from adbeta.plans.facts import recent_print_count

    served = recent_print_count(spark, data_dir, settings).where("has_traffic").select("site")
    secs = settings.offset_seconds
    offset = f"{'-' if secs < 0 else '+'}{abs(secs) // 3600:02d}{abs(secs) % 3600 // 60:02d}"
    marks = cu.execution_marker(served, settings.require_as_of(), offset)
    path = os.path.join(run_folder(spark, "execution_marker"), "markers")
    write_table(cut_lineage(marks), path, "overwrite")
    return spark.read.parquet(path)
