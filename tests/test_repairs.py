"""Publishing again, text after JSON, shared print ids, drift of nothing, and tables kept between runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adbeta.config import Settings
from adbeta.operators import attribution as at
from adbeta.operators import documents as doc
from adbeta.operators import events as ev
from adbeta.operators import monitoring as mo
from adbeta.plans import monitoring
from adbeta.sources.sinks import write_documents
from adbeta.streaming import load


def scratch() -> str:
    return tempfile.mkdtemp(prefix="adbeta-test-", dir="/tmp")


def test_publishing_a_version_again_replaces_its_document(spark):
    folder = scratch()
    for version, body in ((1, "[1]"), (2, "[2]"), (1, "[3]")):
        write_documents(spark.createDataFrame([("MLA", body)], "site string, body string"), folder, "test", version)
    found = spark.read.text(folder).collect()
    assert {(r["version"], r["value"]) for r in found} == {(1, "[3]"), (2, "[2]")} and len(found) == 2


def test_text_after_the_json_is_not_a_document(spark):
    bodies = ["[]", " [{}] ", '[{"campaign_id": 1}]', "[{}] junk", "[],[]", "{}", "[", "", None, "[1", "[] ]"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in rows.select(doc.is_json_array(F.col("body"))).collect()] == [True] * 3 + [False] * 8


def test_promotion_takes_the_highest_version_that_parses(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [
        (9, "test", "MLA", 1, day + dt.timedelta(5), "[{}]"),
        (5, "test", "MLA", 2, day, "[]"),
        (4, "test", "MLA", 2, day + dt.timedelta(1), '[{"campaign_id": 7}]'),
        (8, "test", "MLA", 3, day, "[{}] junk"),
    ]
    published = spark.createDataFrame(rows, "artifact_id long, env string, site string, version long, published_at timestamp, body string")
    assert [r["source_artifact_id"] for r in doc.promote(published).collect()] == [4]


def test_payloads_with_text_after_them_give_nulls(spark, tiny_dir):
    events = spark.read.parquet(os.path.join(tiny_dir, "ad_events.parquet")).where("event = 'display_prints'").limit(5)
    spoiled = events.withColumn("event_data", F.lit('{"print_id": "p1", "campaign_id": 3} trailing'))
    assert {r["campaign_id"] for r in ev.parse_events(spoiled).collect()} == {None}


def test_many_users_on_one_print_id_make_no_pairs(spark):
    start = dt.datetime(2024, 3, 1, 12)
    prints = [(f"e{i}", start.date(), "MLA", None if i % 7 == 0 else "shared", f"u{i}", start, 1, 2, 3) for i in range(400)]
    clicks = [(start.date(), "MLA", f"u{i}", "shared", f"c{i}", start + dt.timedelta(seconds=i * 400)) for i in range(0, 400, 2)]
    p, c = spark.createDataFrame(prints, load.PRINTS), spark.createDataFrame(clicks, load.CLICKS)
    flagged = at.flag_clicked_prints(p, c, Settings())
    expected = {f"e{i}" for i in range(0, 400, 2) if i % 7 and i * 400 <= 86_400}
    rows = flagged.collect()
    assert len(rows) == 400 and {r["id"] for r in rows if r["target"]} == expected
    by_pairs = at.attribute_clicks(p, c, Settings())
    assert {r["id"] for r in by_pairs.where("target = 1").collect()} == expected


def test_drift_of_a_table_from_itself_is_nothing(spark):
    schema = "ds date, hour string, site string, campaign_id long, line_item_id long, creative_id long, n_prints long, n_clicks long, n_conversions long"
    rows = [(dt.date(2024, 3, 1), "05", "MLA", 1, 2, key, 10, 1, 0) for key in (3, None)]
    table = spark.createDataFrame(rows, schema)
    same = mo.fact_drift(table, table).collect()
    assert {(r["side"], r["delta_n_prints"], r["delta_n_clicks"]) for r in same} == {("both", 0, 0)} and len(same) == 2
    more = table.withColumn("n_prints", F.when(F.col("creative_id").isNull(), 14).otherwise(F.col("n_prints")))
    assert sorted(r["delta_n_prints"] for r in mo.fact_drift(more, table).collect()) == [0, 4]


def test_lift_report_delivers_its_summary(spark, tiny_dir):
    folder = scratch()
    ranked = monitoring.write_lift_report(*monitoring.lift_report(spark, tiny_dir), folder)
    assert ranked.where("rank is null").count() == 0
    assert spark.read.parquet(f"{folder}/lift").count() == ranked.count()
    total = spark.read.parquet(f"{folder}/summary").first()
    assert total == monitoring.lift_summary(spark, tiny_dir).first()


def test_a_stream_started_again_reads_only_new_files(spark, tiny_dir):
    folder = scratch()
    first = load.stream_incremental_load(spark, tiny_dir, folder=folder).count()
    commits = os.path.join(folder, "checkpoint", "commits")
    done = sorted(os.listdir(commits))
    assert load.stream_incremental_load(spark, tiny_dir, folder=folder).count() == first > 0
    assert sorted(os.listdir(commits)) == done
