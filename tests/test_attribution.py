"""Click attribution cases: one valid print by user u1, a one-day window."""

from __future__ import annotations

import datetime as dt

import pytest

from adbeta.config import Settings
from adbeta.operators import attribution as at
from adbeta.operators import events as ev
from builders import T0, UA, click_row, events, order_row, print_row

S = Settings()
DAY = dt.timedelta(seconds=86_400)


def counts(spark, rows, settings=S):
    log = events(spark, rows)
    hourly = at.click_hourly_facts(ev.valid_prints(log, settings), ev.valid_clicks(log, settings), settings)
    return [(r["n_prints"], r["n_clicks"]) for r in hourly.collect()]


CASES = {
    "no click": ([print_row("p1", "x")], [(1, 0)]),
    "two clicks by the user inside the window": (
        [print_row("p1", "x"), click_row("c1", "x", t=T0 + dt.timedelta(minutes=5)),
         click_row("c2", "x", t=T0 + dt.timedelta(hours=2))], [(1, 1)]),
    "click exactly one window later": ([print_row("p1", "x"), click_row("c1", "x", t=T0 + DAY)], [(1, 1)]),
    "click one second after the window": (
        [print_row("p1", "x"), click_row("c1", "x", t=T0 + DAY + dt.timedelta(seconds=1))], [(1, 0)]),
    "fraction below the next whole second still counts": (
        [print_row("p1", "x"), click_row("c1", "x", t=T0 + DAY + dt.timedelta(milliseconds=999))], [(1, 1)]),
    "click before its print": ([print_row("p1", "x"), click_row("c1", "x", t=T0 - dt.timedelta(seconds=10))], [(1, 1)]),
    "click by an unknown user": ([print_row("p1", "x"), click_row("c1", "x", user=None)], [(1, 1)]),
    "print by an unknown user, click by u1": ([print_row("p1", "x", user=None), click_row("c1", "x")], [(1, 0)]),
    "both users unknown": ([print_row("p1", "x", user=None), click_row("c1", "x", user=None)], [(1, 1)]),
    "click by another user": ([print_row("p1", "x"), click_row("c1", "x", user="u2")], [(1, 0)]),
    "click on another site": ([print_row("p1", "x"), click_row("c1", "x", site="MLB")], [(1, 0)]),
    "print logged twice identically": ([print_row("p1", "x"), print_row("p1", "x")], [(1, 0)]),
    "print copy under a later ds counts again": (
        [print_row("p1", "x"), print_row("p1", "x", ds=T0.date() + dt.timedelta(days=1))], [(1, 0), (1, 0)]),
    "bot agent": ([print_row("p1", "x", ua="Mozilla/5.0 (compatible; DamnBot/1.0)")], []),
    "missing agent": ([print_row("p1", "x", ua=None)], []),
    "JavaScriptCore agent": ([print_row("p1", "x", ua=UA + " JavaScriptCore")], []),
    "valid in upper case": ([print_row("p1", "x", valid="TRUE")], []),
    "not from the DSP source": ([print_row("p1", "x", source="PADS")], []),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(spark, case):
    rows, expected = CASES[case]
    assert sorted(counts(spark, rows)) == sorted(expected)


def test_pairs_and_flags_agree(spark):
    rows = [
        print_row("p1", "x"), print_row("p2", "y", user=None), print_row("p3", "z"),
        click_row("c1", "x"), click_row("c2", "x", user=None), click_row("c3", "y", user=None),
        click_row("c4", "z", t=T0 + DAY * 2), click_row("c5", "x", t=T0 + dt.timedelta(seconds=1)),
    ]
    log = events(spark, rows)
    prints, clicks = ev.valid_prints(log), ev.valid_clicks(log)
    pairs = at.attribute_clicks(prints, clicks, S)
    assert pairs.count() == 3 + 1 + 1
    collapsed = sorted(tuple(r) for r in at.dedupe_prints(pairs).collect())
    flagged = sorted(tuple(r) for r in at.dedupe_prints(at.flag_clicked_prints(prints, clicks, S)).collect())
    assert collapsed == flagged


def test_lower_bound_excludes_early_clicks(spark):
    rows = [print_row("p1", "x"), click_row("c1", "x", t=T0 - dt.timedelta(seconds=301))]
    assert counts(spark, rows, S.with_(click_lower_bound=300)) == [(1, 0)]
    rows = [print_row("p1", "x"), click_row("c1", "x", t=T0 - dt.timedelta(seconds=300))]
    assert counts(spark, rows, S.with_(click_lower_bound=300)) == [(1, 1)]


def test_local_hour_keeps_logged_date(spark):
    late = print_row("p1", "x", t=T0.replace(hour=23), ds=T0.date() + dt.timedelta(days=1))
    out = ev.with_local_hour(ev.valid_prints(events(spark, [late]))).collect()[0]
    assert (out["ds"], out["hour"]) == (T0.date() + dt.timedelta(days=1), "23")


def test_other_offsets_and_zulu_parse_to_the_same_instant(spark):
    base = print_row("p1", "x")
    zulu = base[:5] + ("2024-03-10T18:30:00.000Z",) + base[6:]
    minus3 = base[:5] + ("2024-03-10T15:30:00.000-0300",) + base[6:]
    broken = base[:5] + ("2024-03-10 18:30:00",) + base[6:]
    out = ev.parse_events(events(spark, [base, zulu, minus3, broken])).select("ts").collect()
    stamps = [r["ts"] for r in out]
    assert stamps[0] == stamps[1] == stamps[2] and stamps[3] is None


def test_payload_ids_as_numbers_text_and_junk(spark):
    import json

    def with_ids(c, li, cr):
        return ("e", T0.date(), "MLA", "display_prints", "/display/prints", "2024-03-10T14:30:00.000-0400",
                ("u",), (UA,), json.dumps({"print_id": 7, "campaign_id": c, "line_item_id": li, "creative_id": cr}))

    rows = [with_ids(12, " 34", "56"), with_ids("12x", "", None), with_ids("undefined", " 1 ", 2)]
    rows.append(rows[0][:8] + ('{"print_id": "trunc", "campaign_id": "1"',))
    out = [tuple(r) for r in ev.parse_events(events(spark, rows)).select(
        "print_id", "campaign_id", "line_item_id", "creative_id").collect()]
    assert out == [("7", 12, 34, 56), ("7", None, None, None), ("7", None, 1, 2), (None, None, None, None)]


def test_conversions_count_distinct_orders_and_need_prints(spark):
    rows = [print_row("p1", "x"), order_row("o1", "A"), order_row("o2", "A"), order_row("o3", "B"),
            order_row("o4", "C", key=(9, 9, 9))]
    log = events(spark, rows)
    conv = at.hourly_conversions(ev.conversion_events(log))
    assert sorted((r["creative_id"], r["n_conversions"]) for r in conv.collect()) == [(9, 1), (100, 2)]
    hourly = at.click_hourly_facts(ev.valid_prints(log), ev.valid_clicks(log), S)
    joined = at.attach_conversions(hourly, conv).collect()
    assert [(r["creative_id"], r["n_conversions"]) for r in joined] == [(100, 2)]
