"""Ranking against a brute-force count, and physical-plan properties."""

from __future__ import annotations

import contextlib
import io
import random

from adbeta.operators.ranking import rank_descending
from adbeta.plans import facts, monitoring


def test_rank_matches_brute_force(spark):
    rng = random.Random(5)
    values = [rng.choice([None, 1.5, 2.0, -3.0, 0.0, 7.25, 7.25]) for _ in range(300)] + [float(i) for i in range(50)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v double")
    got = {r["k"]: r["rank"] for r in rank_descending(df, "v", "rank", buckets=8).collect()}
    non_null = [v for v in values if v is not None]
    for k, v in enumerate(values):
        expected = 1 + (sum(1 for w in non_null if w > v) if v is not None else len(non_null))
        assert got[k] == expected


def test_rank_of_all_nulls_and_of_one_value(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, v double")
    assert sorted(r["rank"] for r in rank_descending(df, "v").collect()) == [1, 1]
    df = spark.createDataFrame([(1, 4.0), (2, 4.0), (3, None)], "k int, v double")
    assert sorted(r["rank"] for r in rank_descending(df, "v").collect()) == [1, 1, 3]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_hourly_fact_plan_is_native_and_pushes_filters(spark, sf_dir):
    plan = _plan(facts.hourly_performance(spark, sf_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(event,display_prints)" in line for line in pushed)
    assert any("EqualTo(event,display_clicks)" in line for line in pushed)
    assert any("EqualTo(path,/display/attribution/orders)" in line for line in pushed)


def test_attribution_join_is_an_equi_join(spark, sf_dir):
    plan = _plan(facts.attribute_clicks(spark, sf_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_lift_report_has_no_python(spark, sf_dir):
    plan = _plan(monitoring.rank_by_lift(spark, sf_dir))
    assert "Python" not in plan


def test_pivot_matches_the_series(spark, sf_dir):
    series = {(r["ds"], str(r["creative_id"])): r["n_prints"] for r in monitoring.creative_ctr_series(spark, sf_dir).collect()}
    pivot = monitoring.pivot_by_creative(spark, sf_dir)
    for row in pivot.collect():
        for col in pivot.columns[1:]:
            assert row[col] == series.get((row["ds"], col))


def test_command_line_lists_and_runs(capsys, sf_dir):
    from adbeta.__main__ import main
    from adbeta.plans.catalog import runnables

    assert "hourly_performance" in runnables() and "lift_report" not in runnables()
    assert main(["run", "coverage", "--data", sf_dir, "--show", "1"]) == 0
    assert "campaigns" in capsys.readouterr().out
