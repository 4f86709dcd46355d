"""Payloads and parameter documents of odd shapes. All are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adbeta.operators import documents as doc
from adbeta.operators import events as ev
from adbeta.sources.schemas import PUBLISHED_PARAMS
from builders import events, print_row

PAYLOADS = [
    ('{"print_id":"a"}', "a"),
    ('{"print_id":"b"}\n', "b"),
    ('{"print_id":"c"}\t ', "c"),
    ('{"print_id":"d}"}', "d}"),
    ('{"print_id":"e","more":{"x":1}}', "e"),
    ('{"print_id":"f"} junk}', None),
    ('{"print_id":"g"} {"print_id":"h"}', None),
    ('{"print_id":"i"}]', None),
    ('{"print_id":"j"', None),
    ("", None),
    (None, None),
]


def test_only_whole_payloads_are_read(spark):
    rows = [(*print_row(f"p{i:02d}", "x")[:-1], payload) for i, (payload, _) in enumerate(PAYLOADS)]
    parsed = ev.parse_events(events(spark, rows).coalesce(1)).orderBy("id").collect()
    assert [r["print_id"] for r in parsed] == [expected for _, expected in PAYLOADS]


def test_one_pass_finds_the_rows_of_each_kind(spark, tiny_dir):
    log = spark.read.parquet(f"{tiny_dir}/ad_events.parquet")
    typed = ev.typed_log(log).cache()
    for kind, rows in zip(ev.KINDS, (ev.valid_prints(log), ev.valid_clicks(log), ev.conversion_events(log)), strict=True):
        found = ev.of_kind(typed, kind)
        assert found.columns == rows.columns
        assert found.exceptAll(rows).count() == rows.exceptAll(found).count() == 0


@pytest.fixture(scope="module")
def published(spark):
    campaign = '{"campaign_id":"7","line_items":[{"line_item":1,"creatives":[{"creative_id":"5","alpha":"-1","beta":2},3],"default":{"alpha":1,"beta":1}}]}'
    bodies = ["[1]", f"[{campaign},1]", "[{}]", '{"a":1}', "[]x"]
    rows = [(i, "test_x", "test", "MLA", 1, dt.datetime(2024, 3, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, PUBLISHED_PARAMS)


def test_an_element_that_is_no_object_costs_only_itself(published):
    rows = doc.read_parameters(published).collect()
    assert [(r["artifact_id"], r["campaign_id"], r["creative_id"], r["alpha"]) for r in rows] == [(1, 7, 5, -1.0)]


def test_values_written_as_text_are_judged_like_numbers(published):
    checks = {r["artifact_id"]: r for r in doc.document_checks(published).orderBy(F.col("artifact_id")).collect()}
    assert [checks[i]["parses"] for i in range(5)] == [True, True, True, False, False]
    assert (checks[1]["n_campaigns"], checks[1]["bad_param"], checks[1]["ok"]) == (1, True, False)
