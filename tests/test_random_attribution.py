"""Random prints and clicks: the hourly counts equal a brute-force count in Python.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from adbeta.config import Settings
from adbeta.operators import attribution as at
from adbeta.operators import events as ev
from builders import click_row, events, print_row

BASE = dt.datetime(2024, 3, 10, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=-4)))


def brute_force(prints, clicks, window, lower):
    """Distinct (id, ds, hour, site, key, target), then counts per hour group."""
    rows = set()
    for p in prints:
        pid, print_id, user, t, site = p
        hit = any(
            c_print == print_id and c_site == site and (c_user is None or c_user == user)
            and int((ct - t).total_seconds()) <= window
            and (lower is None or (ct - t).total_seconds() >= -lower)
            for c_print, c_user, ct, c_site in clicks
        )
        hour = f"{t.astimezone(BASE.tzinfo).hour:02d}"
        rows.add((pid, t.date(), hour, site, int(hit)))
    counts = Counter()
    for pid, ds, hour, site, target in rows:
        n, k = counts.get((ds, hour, site), (0, 0))
        counts[(ds, hour, site)] = (n + 1, k + target)
    return dict(counts)


@pytest.mark.parametrize("seed,lower", [(1, None), (2, None), (3, 300)])
def test_hourly_counts_match_brute_force(spark, seed, lower):
    rng = random.Random(seed)
    ids = [f"x{i}" for i in range(25)]
    users = ["u1", "u2", None]
    sites = ["MLA", "MLB"]
    prints, clicks, rows = [], [], []
    for i in range(120):
        p = (f"p{rng.randrange(90)}", rng.choice(ids), rng.choice(users), BASE + dt.timedelta(seconds=rng.randrange(3 * 86_400)), rng.choice(sites))
        prints.append(p)
        rows.append(print_row(p[0], p[1], user=p[2], t=p[3], site=p[4], ds=p[3].date()))
    for i in range(150):
        c = (rng.choice(ids), rng.choice(users), BASE + dt.timedelta(seconds=rng.randrange(4 * 86_400) - 86_400), rng.choice(sites))
        clicks.append(c)
        rows.append(click_row(f"c{i}", c[0], user=c[1], t=c[2], site=c[3]))
    settings = Settings(click_lower_bound=lower)
    log = events(spark, rows)
    hourly = at.click_hourly_facts(ev.valid_prints(log), ev.valid_clicks(log), settings)
    got = {(r["ds"], r["hour"], r["site"]): (r["n_prints"], r["n_clicks"]) for r in hourly.collect()}
    # Rows sharing an event id collapse exactly when id, day, hour, site and target agree.
    assert got == brute_force(prints, clicks, 86_400, lower)


def test_audit_recount_matches_brute_force(spark):
    from adbeta.operators import audit as au

    rng = random.Random(9)
    ids = [f"x{i}" for i in range(15)]
    users = ["u1", "u2", None]
    prints, clicks, rows = [], [], []
    for i in range(80):
        p = (rng.choice(ids), rng.choice(users), BASE + dt.timedelta(seconds=rng.randrange(2 * 86_400)))
        prints.append(p)
        rows.append(print_row(f"p{i}", p[0], user=p[1], t=p[2], source=rng.choice(["DSP", "PADS"])))
    for i in range(120):
        c = (rng.choice(ids), rng.choice(users), BASE + dt.timedelta(seconds=rng.randrange(3 * 86_400) - 86_400))
        for _ in range(rng.choice([1, 1, 2])):
            clicks.append(c)
            rows.append(click_row(f"c{i}", c[0], user=c[1], t=c[2]))
    log = events(spark, rows)
    parsed = ev.parse_events(log)
    out = au.recompute_hourly_counts(
        parsed.where("event = 'display_prints'"), parsed.where("event = 'display_clicks'"), Settings()
    )
    got = sum(r["n_prints"] for r in out.collect()), sum(r["n_clicks"] for r in out.collect())
    n_prints = n_clicks = 0
    for print_id, user, t in prints:
        m = sum(
            1 for c_id, c_user, ct in clicks
            if c_id == print_id and (c_user is None or c_user == user) and int((ct - t).total_seconds()) <= 86_400
        )
        n_clicks += m
        n_prints += max(m, 1)
    assert got == (n_prints, n_clicks)


def test_users_of_one_print_id_never_meet(spark):
    """Thousands of users share a print id: the rows stay as many as prints and matches."""
    n = 3000
    rows = [print_row(f"p{i}", "same", user=f"u{i}", t=BASE) for i in range(n)]
    rows += [click_row(f"c{i}", "same", user=f"u{i}", t=BASE + dt.timedelta(seconds=i)) for i in range(0, n, 3)]
    log = events(spark, rows)
    out = at.attribute_clicks(ev.valid_prints(log), ev.valid_clicks(log))
    found = {r["id"]: r["click_id"] for r in out.collect()}
    assert found == {f"p{i}": (f"c-c{i}" if i % 3 == 0 else None) for i in range(n)}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "user_id" in plan and "Join LeftOuter, (((print_id" in plan


@pytest.mark.parametrize("seed", [3, 4])
def test_matches_equal_trying_all_pairs(spark, seed):
    rng = random.Random(seed)
    prints, clicks, rows = [], [], []
    for i in range(150):
        p = (f"p{i}", rng.choice(["x", "y", None]), rng.choice(["u1", "u2", None]), BASE + dt.timedelta(seconds=rng.randrange(2 * 86_400)))
        prints.append(p)
        rows.append(print_row(p[0], p[1], user=p[2], t=p[3]))
        c = (f"c{i}", rng.choice(["x", "y", None]), rng.choice(["u1", "u2", None]), BASE + dt.timedelta(seconds=rng.randrange(3 * 86_400)))
        clicks.append(c)
        rows.append(click_row(c[0], c[1], user=c[2], t=c[3], click_id=c[0]))
    expected = []
    for pid, key, user, t in prints:
        hits = [c for c, k, u, ct in clicks if k == key and k is not None and (u is None or u == user) and int((ct - t).total_seconds()) <= 86_400]
        expected += [(pid, c) for c in hits] or [(pid, None)]
    log = events(spark, rows)
    got = at.attribute_clicks(ev.valid_prints(log), ev.valid_clicks(log)).select("id", "click_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
