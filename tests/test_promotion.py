"""What a promotion would change, and the daily run from load to documents. Documents are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from adbeta.operators import documents as doc
from adbeta.plans import jobs
from adbeta.sources.schemas import PUBLISHED_PARAMS


def body(*creatives, default=(1.0, 9.0)):
    items = [{"creative_id": c, "alpha": a, "beta": b} for c, a, b in creatives]
    prior = {"alpha": default[0], "beta": default[1]} if default else None
    return json.dumps([{"campaign_id": 1, "line_items": [{"line_item": 10, "creatives": items, "default": prior, "epsilon": 0.2}]}])


def row(artifact, env, site, version, text, day=1):
    return (artifact, "x", env, site, version, dt.datetime(2024, 3, day), text)


def test_preview_shows_each_change_once(spark):
    rows = [
        row(1, "test", "MLA", 2, body((100, 2.0, 5.0), (100, 3.0, 1.0), (101, 1.0, 1.0), (102, 4.0, 4.0))),
        row(2, "test", "MLA", 1, body((999, 1.0, 1.0)), day=9),
        row(3, "test", "MLA", 3, body((998, 1.0, 1.0)) + " junk"),
        row(4, "prod", "MLA", 1, body((101, 1.0, 1.0), (102, 4.0, 5.0), (103, 7.0, 7.0), default=None)),
        row(5, "prod", "MLB", 1, body((100, 1.0, 1.0))),
        row(6, "test", "MLC", 1, body((None, 1.0, 1.0), default=(None, 2.0))),
    ]
    found = doc.promotion_preview(spark.createDataFrame(rows, PUBLISHED_PARAMS)).collect()
    assert {(r["site"], r["creative_id"]): tuple(r)[4:] for r in found} == {
        ("MLA", 100): ("added", 3.0, 1.0, None, None),
        ("MLA", 101): ("same", 1.0, 1.0, 1.0, 1.0),
        ("MLA", 102): ("changed", 4.0, 4.0, 4.0, 5.0),
        ("MLA", 103): ("removed", None, None, 7.0, 7.0),
        ("MLA", None): ("added", 1.0, 9.0, None, None),
        ("MLC", None): ("added", None, 2.0, None, None),
    }
    assert len(found) == 6


def test_daily_run_again_gives_the_same_documents(spark, tiny_dir, tmp_path):
    rows = [sorted(map(str, jobs.daily_load_and_estimate(spark, tiny_dir, folder=str(tmp_path)).collect())) for _ in range(2)]
    assert rows[0] == rows[1] != []
    written = spark.read.text(f"{tmp_path}/documents").select("env", "site", "version").collect()
    assert len(written) == len(set(written)) == 8
