"""Small hand-built inputs for the tests.

All rows are made up for the tests: ids, users, agents and payloads are
invented and stand for no real traffic.
"""

from __future__ import annotations

import datetime as dt
import json

from adbeta.sources.schemas import AD_EVENTS, CAMPAIGNS, HOURLY_FACTS

UA = "Mozilla/5.0 (X11; Linux x86_64) Firefox/123.0"
T0 = dt.datetime(2024, 3, 10, 14, 30, 0, tzinfo=dt.timezone(dt.timedelta(hours=-4)))


def stamp(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}" + t.strftime("%z")


def print_row(eid, print_id, user="u1", t=T0, site="MLA", ds=None, valid="true", source="DSP", ua=UA, key=(1, 10, 100)):
    payload = {"print_id": print_id, "content_source": source, "valid": valid,
               "campaign_id": str(key[0]), "line_item_id": str(key[1]), "creative_id": str(key[2])}
    return (eid, ds or t.date(), site, "display_prints", "/display/prints", stamp(t),
            None if user is None else (user,), None if ua is None else (ua,), json.dumps(payload))


def click_row(eid, print_id, user="u1", t=T0, site="MLA", click_id=None, ua=UA, source="DSP", key=(1, 10, 100)):
    payload = {"print_id": print_id, "click_id": click_id or f"c-{eid}", "content_source": source,
               "campaign_id": key[0], "line_item_id": key[1], "creative_id": key[2]}
    return (eid, t.date(), site, "display_clicks", "/display/clicks", stamp(t),
            None if user is None else (user,), (ua,), json.dumps(payload))


def order_row(eid, order_id, t=T0, site="MLA", key=(1, 10, 100)):
    payload = {"events": [{"event_data": {"campaign_id": str(key[0]), "line_item_id": str(key[1]),
                                          "creative_id": str(key[2]), "position": 1}}],
               "conversion": {"order_id": order_id, "amount": 10.0, "currency": "ARS"}}
    return (eid, t.date(), site, "display_attribution", "/display/attribution/orders", stamp(t),
            ("u1",), (UA,), json.dumps(payload))


def events(spark, rows):
    return spark.createDataFrame(rows, AD_EVENTS)


def campaigns(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGNS)


def fact(ds, hour, n_prints, n_clicks, n_conv=0, strategy="awareness", site="MLA", key=(1, 10, 100)):
    return (ds, hour, site, key[0], key[1], key[2], None, n_prints, n_clicks, n_conv, strategy)


def facts(spark, rows):
    return spark.createDataFrame(rows, HOURLY_FACTS)
