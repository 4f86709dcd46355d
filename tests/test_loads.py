"""Incremental loads, backfills, cursor upkeep and the streaming load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.operators import cursor as cu
from adbeta.plans import jobs
from adbeta.plans.cursor import delete_fact_rows_in_place
from adbeta.sources.schemas import CURSOR
from adbeta.sources.sinks import create_fact_table, read_fact_table
from adbeta.streaming import load as streaming
from builders import campaigns, events, fact, facts, print_row

TZ = dt.timezone(dt.timedelta(hours=-4))
DAY = dt.date(2024, 3, 10)
S = Settings(as_of=dt.date(2024, 3, 11), sites=("MLA",))


def at_minute_30(hour):
    return dt.datetime(2024, 3, 10, hour, 30, tzinfo=TZ)


def scratch():
    return tempfile.mkdtemp(prefix="adbeta-test-", dir="/tmp")


def hours_of(df):
    return sorted((r["hour"], r["n_prints"]) for r in df.collect())


def test_split_runs_equal_one_backfill_and_never_repeat_an_hour(spark):
    run1 = [print_row(f"p{h}", f"x{h}", t=at_minute_30(h)) for h in (10, 11, 12)]
    run2 = run1 + [print_row("p13", "x13", t=at_minute_30(13))]
    camp = campaigns(spark, [(1, "PROGRAMMATIC", '"{\\"strategy\\":\\"awareness\\"}"')])
    folder = scratch()
    facts_path, cursor_path = os.path.join(folder, "facts"), os.path.join(folder, "cursor")
    first = jobs.backfill(spark, events(spark, run1), camp, facts_path, cursor_path, DAY, S)
    assert hours_of(first) == [("10", 1), ("11", 1)]
    second = hours_of(jobs.incremental_load(spark, events(spark, run2), camp, facts_path, cursor_path, S))
    assert second == [("10", 1), ("11", 1), ("12", 1)]
    marks = sorted(r["ds_hour"] for r in spark.read.schema(CURSOR).parquet(cursor_path).collect())
    assert marks == ["2024-03-10T11", "2024-03-10T12"]
    again = jobs.incremental_load(spark, events(spark, run2), camp, facts_path, cursor_path, S)
    assert hours_of(again) == second
    rerun = jobs.backfill(spark, events(spark, run2), camp, facts_path, cursor_path, DAY, S)
    assert hours_of(rerun) == [("10", 1), ("11", 1), ("12", 1)]


def test_delete_rewrites_only_touched_partitions(spark):
    folder = scratch()
    table = os.path.join(folder, "facts")
    rows = [fact(DAY, "01", 5, 1, site="MLB"), fact(DAY, "02", 5, 1, site="MLA"),
            fact(DAY + dt.timedelta(days=3), "02", 7, 1, site="MLB")]
    create_fact_table(facts(spark, rows), table)
    untouched = sorted(os.listdir(os.path.join(table, f"ds={DAY.isoformat()}", "site=MLA")))
    delete_fact_rows_in_place(spark, table, "MLB", DAY, DAY + dt.timedelta(days=2))
    left = sorted((r["site"], r["n_prints"]) for r in read_fact_table(spark, table).collect())
    assert left == [("MLA", 5), ("MLB", 7)]
    assert sorted(os.listdir(os.path.join(table, f"ds={DAY.isoformat()}", "site=MLA"))) == untouched


def test_cursor_helpers(spark):
    marks = spark.createDataFrame(
        [("MLA", "2024-03-10T05"), ("MLA", "2024-03-10T05"), ("MLA", "2024-03-10T7"), ("MLA", None),
         ("MLA", "2024-02-30T01"), ("MLB", "bad")], CURSOR)
    rewound = sorted((r["site"], r["ds_hour"] or "") for r in cu.rewind_cursor(marks).collect())
    assert ("MLA", "2024-03-10T05") not in rewound and len(rewound) == 4
    check = {r["site"]: (r["element_count"], r["missing_count"], r["unexpected_count"]) for r in cu.cursor_format_check(marks).collect()}
    assert check == {"MLA": (5, 1, 2), "MLB": (1, 0, 1)}
    sites = spark.createDataFrame([("MLA",), ("MLB",)], "site string")
    res = {r["site"]: (r["ds_hour"], r["from_fallback"]) for r in cu.resolve_cursor(marks, sites, S).collect()}
    assert res == {"MLA": ("2024-03-10T05", False), "MLB": ("2024-03-04T00", True)}


def test_stream_in_many_batches_equals_the_batch_job(spark, tiny_dir):
    """Split the log into several files, stream them one per batch, compare with the backfill."""
    folder = scratch()
    src = os.path.join(folder, "log")
    log = spark.read.parquet(os.path.join(tiny_dir, "ad_events.parquet"))
    log.repartition(4, F.rand(7)).write.parquet(src)
    strategies = spark.read.parquet(os.path.join(tiny_dir, "campaigns.parquet"))
    settings = Settings(as_of=dt.date(2024, 3, 28))
    from adbeta.operators import events as ev
    from adbeta.operators import attribution as at

    strat = ev.campaign_strategy(strategies)
    handler = streaming.PartitionRefresher(
        os.path.join(folder, "stream"),
        streaming.HOURLY_FACTS,
        lambda p, c, v: at.hourly_performance(p, c, v, strat, settings),
        settings,
        withhold_open_hour=True,
        drop_untimed=False,
    )
    streamed = streaming.run_stream(spark, src, os.path.join(folder, "stream"), handler, max_files_per_trigger=1)
    batch = cu.trim_open_hour(jobs.build_facts(log, strategies, settings))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_execution_marker_text(spark):
    sites = spark.createDataFrame([("MLA",)], "site string")
    row = cu.execution_marker(sites, dt.date(2024, 3, 28)).collect()[0]
    assert (row["ds"], row["last_timestamp_execution"]) == (dt.date(2024, 3, 27), "2024-03-27T23:59:59.999-0400")


def test_stream_restart_resumes_without_loss_or_repeats(spark, tiny_dir):
    """Stream half of the log, stop, add the other half, restart on the same checkpoint."""
    folder = scratch()
    src = os.path.join(folder, "log")
    log = spark.read.parquet(os.path.join(tiny_dir, "ad_events.parquet")).withColumn("_half", F.rand(11) < 0.5)
    log.where("_half").drop("_half").repartition(2).write.parquet(src)
    strategies = spark.read.parquet(os.path.join(tiny_dir, "campaigns.parquet"))
    settings = Settings(as_of=dt.date(2024, 3, 28))
    from adbeta.operators import attribution as at
    from adbeta.operators import events as ev

    strat = ev.campaign_strategy(strategies)

    def handler():
        return streaming.PartitionRefresher(
            os.path.join(folder, "stream"), streaming.HOURLY_FACTS,
            lambda p, c, v: at.hourly_performance(p, c, v, strat, settings), settings,
            withhold_open_hour=True, drop_untimed=False,
        )

    streaming.run_stream(spark, src, os.path.join(folder, "stream"), handler()).collect()
    log.where("not _half").drop("_half").repartition(2).write.mode("append").parquet(src)
    streamed = streaming.run_stream(spark, src, os.path.join(folder, "stream"), handler())
    everything = spark.read.parquet(src)
    batch = cu.trim_open_hour(jobs.build_facts(everything, strategies, settings))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
