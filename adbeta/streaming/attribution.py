"""Click attribution as a stream: prints and clicks meet in joins whose state expires by event time.

The log is one stream. Its prints are passed on at once, and two stream-stream
joins add a row for every click credited to a print: one by print id, site and
user, one for clicks of unknown users by print id and site. Each join keeps the
rows of either side only as long as a row may still arrive that matches them:
the click band plus ``retention`` behind the newest instant read. Older rows
leave the state store by themselves, and rows that arrive later are ignored.

Prints and matches land in one table by Spark's file sink, whose log makes every
batch count once, also after a restart. :func:`attributed_rows` reads it: a print
stands with target 0 until its first match has landed, whatever the order or the
split into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adbeta.config import Settings
from adbeta.functions.columns import local_hour
from adbeta.operators import attribution as at
from adbeta.operators import events as ev
from adbeta.operators.cursor import trim_open_hour
from adbeta.plans import defaults as d
from adbeta.plans.workspace import cut_lineage, read_if_present, run_folder
from adbeta.sources.tables import table_path
from adbeta.streaming.source import stream_source


def prints_and_matches(log: DataFrame, settings: Settings, retention: str) -> DataFrame:
    """Each valid print of a streamed log, and once more with ``click`` for each click credited to it."""
    timed = lambda rows: rows.where(F.col("ts").isNotNull()).withWatermark("ts", retention)
    prints = timed(ev.valid_prints(log, settings))
    clicks = timed(ev.valid_clicks(log, settings)).where(F.col("print_id").isNotNull())
    clicks = clicks.select(*[F.col(c).alias(f"click_{c}") for c in ("print_id", "site", "user_id", "ts")], "click_id")
    in_band = (F.col("click_ts") < F.col("ts") + F.make_dt_interval(secs=F.lit(settings.click_window + 1))) & (
        F.col("click_ts") >= F.col("ts") - F.make_dt_interval(secs=F.lit(settings.click_lower_bound))
    )
    same_id = (F.col("print_id") == F.col("click_print_id")) & (F.col("site") == F.col("click_site"))
    named = prints.join(clicks.where(F.col("click_user_id").isNotNull()), same_id & (F.col("user_id") == F.col("click_user_id")) & in_band)
    unknown = prints.join(clicks.where(F.col("click_user_id").isNull()), same_id & in_band)
    found = [rows.select(*ev.PRINT_COLUMNS, F.struct("click_id").alias("click")) for rows in (named, unknown)]
    alone = prints.select(*ev.PRINT_COLUMNS, F.lit(None).cast("struct<click_id: string>").alias("click"))
    return alone.unionByName(found[0]).unionByName(found[1])


def run_attribution(
    spark: SparkSession,
    events_path: str,
    folder: str,
    settings: Settings,
    retention: str = d.STREAM_RETENTION,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Reads everything new at ``events_path`` into the table ``matches`` of ``folder``; returns the ended query."""
    rows = prints_and_matches(stream_source(spark, events_path, max_files_per_trigger), settings, retention)
    query = (
        rows.writeStream.format("parquet")
        .option("path", os.path.join(folder, "matches"))
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def attributed_rows(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """What has been read so far, as :func:`adbeta.operators.attribution.attribute_clicks` defines it."""
    schema = "id string, ds date, site string, print_id string, user_id string, ts timestamp, campaign_id long, line_item_id long, creative_id long, click struct<click_id: string>"
    landed = read_if_present(spark, os.path.join(folder, "matches"), schema)
    landed = spark.createDataFrame([], schema) if landed is None else landed
    matches = landed.where(F.col("click").isNotNull())
    met = matches.select(*[F.col(c).alias(f"_{c}") for c in ev.PRINT_COLUMNS]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ev.PRINT_COLUMNS]
    unmatched = landed.where(F.col("click").isNull()).join(met, same, "left_anti")
    return matches.unionByName(unmatched).select(
        "id",
        "ds",
        local_hour(F.col("ts"), settings.offset_seconds).alias("hour"),
        "site",
        "print_id",
        *at.KEY,
        F.col("click.click_id").alias("click_id"),
        F.col("click").isNotNull().cast("int").alias("target"),
    )


def stream_attribute_clicks(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None
) -> DataFrame:
    """Click attribution inside the click band, both sides read as one stream.

    ``folder`` keeps the landed rows and the progress: the next run with it
    reads only new files of the log.
    """
    banded, folder = settings.with_(click_lower_bound=d.STREAM_LOWER_BOUND), folder or run_folder(spark, "stream_attribute_clicks")
    run_attribution(spark, table_path(data_dir, "ad_events"), folder, banded)
    return attributed_rows(spark, folder, banded)


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None
) -> DataFrame:
    """Hourly prints and attributed clicks of the streamed log, each site's newest hour withheld.

    Counts come from the landed rows after each run, so a late print or click
    replaces its hour's counts.
    """
    attributed = stream_attribute_clicks(spark, data_dir, settings, folder or run_folder(spark, "stream_hourly_counts"))
    return trim_open_hour(cut_lineage(at.hourly_prints_clicks(at.dedupe_prints(attributed))))
