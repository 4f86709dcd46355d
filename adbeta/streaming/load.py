"""Streaming loads of the event log with Structured Streaming.

The log is read with ``readStream`` under its declared schema and processed
with ``foreachBatch``. Each micro-batch

1. parses its rows once and lands the typed prints, clicks and conversions
   in landing tables partitioned by (ds, site, batch); a replayed batch
   overwrites its own partitions, so replays never double;
2. finds the (ds, site) partitions whose result can change: those holding
   the batch's prints or conversions, those holding earlier prints that the
   batch's clicks refer to, and those holding each site's withheld open hour;
3. recomputes only those partitions from the landing table with the batch
   operators and rewrites them in place (dynamic partition overwrite).

Because a click may be credited to any earlier print with the same print id
(and, without a lower bound, to any later one), step 2 looks prints up by
print id rather than by a time range, so the result after any split into
batches, and after any restart from the checkpoint, equals the batch job
over all rows read so far. Progress (source offsets and committed batches)
lives in the stream's folder: a load started again with the same ``folder``
reads only new files. Without one it begins in a new folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adbeta.config import Settings
from adbeta.operators import attribution as at
from adbeta.operators import cursor as cu
from adbeta.operators import events as ev
from adbeta.plans import defaults as d
from adbeta.plans.workspace import read_if_present, run_folder
from adbeta.sources.schemas import CURSOR, HOURLY_FACTS
from adbeta.sources.sinks import overwrite_partitions, write_table
from adbeta.sources.tables import Tables, table_path
from adbeta.streaming.source import stream_source

BATCH = "_batch"
PARTS = ["ds", "site"]

# Typed rows landed by the streaming loads.
PRINTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("site", T.StringType()),
        T.StructField("print_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("line_item_id", T.LongType()),
        T.StructField("creative_id", T.LongType()),
    ]
)
CLICKS = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("site", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("print_id", T.StringType()),
        T.StructField("click_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
CONVERSIONS = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("hour", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("line_item_id", T.LongType()),
        T.StructField("creative_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
    ]
)


class PartitionRefresher:
    """The foreachBatch handler: land the batch, then recompute touched partitions.

    ``compute(prints, clicks, conversions)`` builds the output rows of a set
    of partitions; ``withhold_open_hour`` keeps each site's newest hour out
    of the output until a later hour arrives.
    """

    def __init__(
        self,
        folder: str,
        schema: T.StructType,
        compute: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
        settings: Settings,
        withhold_open_hour: bool,
        drop_untimed: bool,
    ):
        self.landing = os.path.join(folder, "landing")
        self.output = os.path.join(folder, "output")
        self.open_hours = os.path.join(folder, "open_hours")
        self.cursor = os.path.join(folder, "cursor")
        self.schema = schema
        self.compute = compute
        self.settings = settings
        self.withhold = withhold_open_hour
        self.drop_untimed = drop_untimed

    def _land(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        """Appends typed rows of one kind; a replayed batch overwrites its own partitions."""
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .hint("rebalance", *PARTS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTS, BATCH)
            .parquet(os.path.join(self.landing, kind))
        )

    def _landed(self, spark: SparkSession, kind: str, schema: T.StructType) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
        table = read_if_present(spark, os.path.join(self.landing, kind), full)
        return (table if table is not None else spark.createDataFrame([], full)).select(*schema.fieldNames())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        # Rows are parsed once, when they arrive, and landed typed; later
        # batches look them up by partition or print id without re-parsing.
        prints_now = ev.valid_prints(batch, self.settings)
        clicks_now = ev.valid_clicks(batch, self.settings)
        if self.drop_untimed:
            prints_now = prints_now.where(F.col("ts").isNotNull())
            clicks_now = clicks_now.where(F.col("ts").isNotNull())
        conversions_now = ev.conversion_events(batch, self.settings)
        self._land(prints_now, "prints", batch_id)
        self._land(clicks_now, "clicks", batch_id)
        self._land(conversions_now, "conversions", batch_id)
        prints_all = self._landed(spark, "prints", PRINTS)
        clicks_all = self._landed(spark, "clicks", CLICKS)
        conversions_all = self._landed(spark, "conversions", CONVERSIONS)

        clicked_ids = clicks_now.select("print_id").distinct()
        band = self._band(clicks_now)
        earlier_prints = prints_all if band is None else prints_all.where(self._prints_near(band))
        earlier = earlier_prints.join(clicked_ids, "print_id", "left_semi").select(*PARTS)
        touched_rows = prints_now.select(*PARTS).unionByName(conversions_now.select(*PARTS)).unionByName(earlier)
        touched = {(r["ds"], r["site"]) for r in touched_rows.distinct().collect()}
        previous_open = self._read_open_hours(spark)
        touched |= {(dt.date.fromisoformat(h[:10]), s) for s, h in previous_open.items()}
        if not touched:
            return

        # One row per touched (ds, site) partition; also drives partition pruning.
        parts = F.broadcast(spark.createDataFrame(sorted(touched), "ds date, site string"))
        prints = prints_all.join(parts, PARTS, "left_semi")
        span = self._band(prints)
        near = clicks_all if span is None else clicks_all.where(self._clicks_near(span))
        clicks = near.join(prints.select("print_id").distinct(), "print_id", "left_semi")
        conversions = conversions_all.join(parts, PARTS, "left_semi")
        rows = self.compute(prints, clicks, conversions).select(*self.schema.fieldNames())
        rows = rows.checkpoint(eager=True)

        if not self.withhold:
            overwrite_partitions(rows, self.output, sorted(touched), self.schema)
            return
        kept, open_now = self._withhold(spark, rows)
        overwrite_partitions(kept, self.output, sorted(touched), self.schema)
        # State goes last: a batch that stops before this point is replayed
        # against the previous open hours, so no closed hour is skipped.
        previous = read_if_present(spark, self.cursor, CURSOR)
        cursor = cu.rebuild_cursor(kept)
        if previous is not None:
            cursor = cursor.unionByName(previous).groupBy("site").agg(F.max("ds_hour").alias("ds_hour"))
        write_table(cursor.checkpoint(eager=True), self.cursor, "overwrite")
        write_table(open_now, self.open_hours, "overwrite")

    # Time bounds of the lookups. A click can be credited to a print at most
    # ``click_window`` seconds earlier, and, with a lower bound, at most that
    # many seconds later; rows without an instant never match. The bounds are
    # plain comparisons on the landed instant (in microseconds, which no time
    # zone of the driver can shift), so Parquet statistics skip the
    # row groups of older batches.

    @staticmethod
    def _band(rows: DataFrame):
        row = rows.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
        return None if row is None or row["lo"] is None else (row["lo"], row["hi"])

    def _prints_near(self, click_band) -> F.Column:
        lo, hi = click_band
        cond = F.col("ts") >= F.timestamp_micros(F.lit(lo - 1_000_000 * (self.settings.click_window + 1)))
        if self.settings.click_lower_bound is not None:
            cond = cond & (F.col("ts") <= F.timestamp_micros(F.lit(hi + 1_000_000 * (self.settings.click_lower_bound))))
        return cond

    def _clicks_near(self, print_band) -> F.Column:
        lo, hi = print_band
        cond = F.col("ts") <= F.timestamp_micros(F.lit(hi + 1_000_000 * (self.settings.click_window + 1)))
        if self.settings.click_lower_bound is not None:
            cond = cond & (F.col("ts") >= F.timestamp_micros(F.lit(lo - 1_000_000 * (self.settings.click_lower_bound))))
        return cond

    def _read_open_hours(self, spark: SparkSession) -> dict[str, str]:
        table = read_if_present(spark, self.open_hours, CURSOR)
        return {} if table is None else {r["site"]: r["ds_hour"] for r in table.collect()}

    def _withhold(self, spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(rows without each site's newest hour read so far, those open hours).

        Hours never leave the output, so the newest hour outside the recomputed
        partitions is at most the cursor's; the output itself is not read.
        """
        newest = cu.newest_hours(rows)
        cursor = read_if_present(spark, self.cursor, CURSOR)
        if cursor is not None:
            newest = newest.unionByName(cursor.select("site", F.col("ds_hour").alias("_newest")))
        # One row per site.
        open_now = {
            r["site"]: r["_newest"]
            for r in newest.groupBy("site").agg(F.max("_newest").alias("_newest")).collect()
            if r["_newest"] is not None
        }
        open_df = spark.createDataFrame(sorted(open_now.items()), "site string, ds_hour string")
        kept = rows.withColumn("_h", cu.ds_hour_text(F.col("ds"), F.col("hour"))).join(
            F.broadcast(open_df.select("site", F.col("ds_hour").alias("_h"))), ["site", "_h"], "left_anti"
        ).drop("_h")
        return kept.checkpoint(eager=True), open_df


def run_stream(
    spark: SparkSession,
    events_path: str,
    folder: str,
    handler: PartitionRefresher,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Processes everything available at ``events_path`` and returns the output table."""
    query = (
        stream_source(spark, events_path, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = read_if_present(spark, handler.output, handler.schema)
    if out is None:
        return spark.createDataFrame([], handler.schema)
    return out.select(*handler.schema.fieldNames())


def stream_incremental_load(
    spark: SparkSession, data_dir: str, settings: Settings = d.SETTINGS, folder: str | None = None
) -> DataFrame:
    """Hourly creative facts kept current per closed hour from the log read as a stream."""
    strategies = ev.campaign_strategy(Tables(spark, data_dir).campaigns)

    def compute(prints, clicks, conversions):
        return at.hourly_performance(prints, clicks, conversions, strategies, settings)

    folder = folder or run_folder(spark, "stream_incremental_load")
    handler = PartitionRefresher(folder, HOURLY_FACTS, compute, settings, withhold_open_hour=True, drop_untimed=False)
    return run_stream(spark, table_path(data_dir, "ad_events"), folder, handler)
