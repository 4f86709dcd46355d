"""The worked estimation example, laws of the posteriors, and the bidder document."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from adbeta.config import Settings
from adbeta.operators import documents as doc
from adbeta.operators import estimation as est
from adbeta.operators import rollups as ru
from adbeta.plans.estimation import posteriors_from_facts, priors_from_facts
from builders import fact, facts

def JAN(day: int) -> dt.date:
    return dt.date(2024, 1, day)


S = Settings(as_of=JAN(10))


@pytest.fixture(scope="module")
def example(spark):
    aw, cv = (1, 10), (2, 20)
    rows = [
        fact(JAN(6), "10", 400, 40, key=(*aw, 100)),
        fact(JAN(7), "10", 100, 5, key=(*aw, 100)),
        fact(JAN(8), "10", 100, 10, key=(*aw, 100)),
        fact(JAN(9), "10", 100, 15, key=(*aw, 100)),
        fact(JAN(10), "10", 50, 5, key=(*aw, 100)),
        fact(JAN(5), "10", 300, 3, key=(*aw, 101)),
        fact(JAN(9), "10", 200, 7, key=(*aw, 101)),
        fact(JAN(9), "10", 499, 9, key=(*aw, 102)),
        fact(JAN(10), "10", 600, 6, key=(*aw, 103)),
        fact(JAN(9), "23", 600, 30, 4, "conversion", key=(*cv, 200)),
        fact(JAN(10), "00", 400, 20, 2, "conversion", key=(*cv, 200)),
    ]
    return facts(spark, rows)


def test_creative_posteriors(example):
    got = {r["creative_id"]: (r["alpha"], r["beta"]) for r in posteriors_from_facts(example, S).collect()}
    assert got == {100: (31.0, 271.0), 101: (11.0, 491.0), 103: (1.0, 1.0), 200: (7.0, 995.0)}


def test_line_item_priors(example):
    got = {r["line_item_id"]: (round(r["alpha"], 6), round(r["beta"], 6), r["epsilon"])
           for r in priors_from_facts(example, S).collect()}
    assert got == {10: (1.312715, 7.044674, 0.2), 20: (4.0, 498.0, 0.2)}


def test_recency_window_fallback_and_rows(example):
    eligible = ru.eligible_creatives(ru.creative_lifetime(example, S), 500)
    w = {r["creative_id"]: (r["full_window"], r["rows_used"]) for r in
         est.recency_window(eligible, ru.creative_daily(example, S), S).collect()}
    assert w == {100: (True, 3), 101: (False, 2), 103: (False, 0), 200: (False, 1)}


def test_click_law_alpha_plus_beta(example):
    eligible = ru.eligible_creatives(ru.creative_lifetime(example, S), 500)
    window = est.recency_window(eligible, ru.creative_daily(example, S), S)
    post = est.click_posterior(eligible, window).join(window, ["site", "campaign_id", "line_item_id", "creative_id"])
    for r in post.collect():
        assert r["alpha"] + r["beta"] - 2 == r["window_prints"]


def test_hours_is_a_span(example):
    life = {r["creative_id"]: r["hours"] for r in ru.creative_lifetime(example, S).collect()}
    assert life[100] == 97 and life[200] == 2 and life[103] == 1


def test_document_shape_and_round_trip(spark, example):
    with_defaults = est.attach_defaults(posteriors_from_facts(example, S), priors_from_facts(example, S))
    bidder = est.bidder_document(with_defaults)
    gate = spark.createDataFrame([("MLA", 5, True), ("MLB", 0, False), ("MLC", 3, True)],
                                 "site string, prints bigint, has_traffic boolean")
    bodies = {r["site"]: r["body"] for r in doc.document_bodies(bidder, gate, "test_ctr_beta_parameters").collect()}
    assert bodies["MLB"] == "[{}]" and bodies["MLC"] == "[]"
    parsed = json.loads(bodies["MLA"])
    assert [c["campaign_id"] for c in parsed] == [1, 2]
    li = parsed[0]["line_items"][0]
    assert list(li) == ["line_item", "creatives", "default", "epsilon"]
    assert [c["creative_id"] for c in li["creatives"]] == [100, 101, 103]
    published = spark.createDataFrame(
        [(1, "test_ctr_beta_parameters", "test", "MLA", 1, dt.datetime(2024, 1, 10), bodies["MLA"])],
        "artifact_id bigint, artifact_name string, env string, site string, version bigint, published_at timestamp, body string",
    )
    flat = sorted((r["line_item"], r["creative_id"], r["alpha"], r["beta"]) for r in doc.read_parameters(published).collect())
    assert flat == [(10, 100, 31.0, 271.0), (10, 101, 11.0, 491.0), (10, 103, 1.0, 1.0), (20, 200, 7.0, 995.0)]
    checks = doc.document_checks(published).collect()[0]
    assert checks["ok"] and checks["n_campaigns"] == 2


def test_malformed_documents_are_flagged(spark):
    good_li = {"line_item": 1, "creatives": [{"creative_id": 1, "alpha": 2.0, "beta": 3.0}],
               "default": {"alpha": 1.0, "beta": 1.0}, "epsilon": 0.2}
    bodies = {
        1: "[{}]",
        2: json.dumps([{"campaign_id": 1, "line_items": [dict(good_li, creatives=[{"creative_id": 1, "alpha": 0.0, "beta": 3.0}])]}]),
        3: json.dumps([{"campaign_id": 1, "line_items": [good_li]}, {"campaign_id": 1, "line_items": [good_li]}]),
        4: json.dumps([{"campaign_id": 1, "line_items": [{k: v for k, v in good_li.items() if k != "default"}]}]),
        5: json.dumps([{"campaign_id": 1, "line_items": [dict(good_li, creatives=[])]}]),
        6: '[{"campaign_id": 1, "line_items": [',
        7: json.dumps({"campaign_id": 1, "line_items": [good_li]}),
        8: json.dumps([{"campaign_id": 1, "line_items": [good_li]}]),
    }
    published = spark.createDataFrame(
        [(k, "test_ctr_beta_parameters", "test", "MLA", k, dt.datetime(2024, 1, k), v) for k, v in bodies.items()],
        "artifact_id bigint, artifact_name string, env string, site string, version bigint, published_at timestamp, body string",
    )
    flags = {r["artifact_id"]: r for r in doc.document_checks(published).collect()}
    assert flags[1]["empty"] and not flags[1]["ok"]
    assert flags[2]["bad_param"]
    assert flags[3]["duplicate_campaign"]
    assert flags[4]["missing_default"]
    assert flags[5]["no_creatives"]
    assert not flags[6]["parses"] and not flags[6]["empty"] and flags[6]["n_campaigns"] == 0
    assert not flags[7]["parses"]
    assert flags[8]["ok"]
    promoted = doc.promote(published).collect()
    assert [(r["site"], r["source_artifact_id"], r["env"]) for r in promoted] == [("MLA", 8, "prod")]


def test_one_pass_defaults_equal_the_joined_priors(spark, sf_dir):
    from adbeta.plans import estimation as pe
    from compare import rows_of

    facts_table = pe.Tables(spark, sf_dir).creative_hours
    settings = pe.d.SETTINGS
    joined = est.attach_defaults(posteriors_from_facts(facts_table, settings), priors_from_facts(facts_table, settings))
    assert rows_of(est.line_item_defaults(posteriors_from_facts(facts_table, settings), settings)) == rows_of(joined)
