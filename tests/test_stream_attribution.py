"""The attribution stream: same rows in any split, bounded state, late rows, restarts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from adbeta.config import Settings
from adbeta.operators import attribution as at
from adbeta.operators import events as ev
from adbeta.streaming import attribution as stream
from builders import T0, click_row, events, print_row

BANDED = Settings(click_lower_bound=300)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_any_split_and_a_restart_give_the_batch_result(spark, tmp_path):
    pick = random.Random(2)
    rows = []
    for i in range(300):
        at_time = lambda: T0 + dt.timedelta(seconds=pick.randrange(3 * 86_400))
        ids, users = ["a", "b", "c", None], ["u1", "u2", None]
        rows.append(print_row(f"p{pick.randrange(250)}", pick.choice(ids), user=pick.choice(users), t=at_time()))
        rows.append(click_row(f"c{i}", pick.choice(ids), user=pick.choice(users), t=at_time()))
    pick.shuffle(rows)
    log, folder = str(tmp_path / "log"), str(tmp_path / "stream")
    for part in range(3):
        events(spark, rows[part * 100 : part * 100 + 100]).coalesce(1).write.mode("append").parquet(log)
    stream.run_attribution(spark, log, folder, BANDED, max_files_per_trigger=1)
    events(spark, rows[300:]).coalesce(1).write.mode("append").parquet(log)
    stream.run_attribution(spark, log, folder, BANDED)
    whole = events(spark, rows)
    expected = at.attribute_clicks(ev.valid_prints(whole), ev.valid_clicks(whole), BANDED)
    assert rows_of(stream.attributed_rows(spark, folder, BANDED)) == rows_of(expected)


def test_state_stays_bounded_and_late_rows_within_retention_match(spark, tmp_path):
    """Twenty days in twenty batches with two days of retention: old prints and clicks leave the state."""
    log, folder = str(tmp_path / "log"), str(tmp_path / "stream")
    for day in range(20):
        t = T0 + dt.timedelta(days=day)
        rows = [print_row(f"p{day}-{i}", f"x{day}-{i}", t=t) for i in range(30)]
        if day:  # logged a day late, but clicked in time
            rows.append(click_row(f"late{day}", f"x{day - 1}-0", t=t - dt.timedelta(hours=20)))
        events(spark, rows).coalesce(1).write.mode("append").parquet(log)
    query = stream.run_attribution(spark, log, folder, BANDED, retention="2 days", max_files_per_trigger=1)
    held = [sum(s.numRowsTotal for s in p.stateOperators) for p in query.recentProgress]
    assert len(held) >= 20
    assert max(held) <= 2 * 31 * 6  # two joins, each with the rows of a few days
    found = stream.attributed_rows(spark, folder, BANDED)
    assert found.count() == 600
    assert found.where("target = 1").count() == 19
