"""Each rule kind has a passing and a failing case; reports and log rows have their shape."""

from __future__ import annotations

import datetime as dt

from adbeta.operators import quality as qa
from builders import fact, facts

D = dt.date(2024, 3, 27)


def report(spark, rows, rules):
    df = facts(spark, rows).withColumn("int_hour", qa.F.col("hour").try_cast("bigint"))
    groups = spark.createDataFrame([("MLA",), ("MLB",)], "site string")
    return {(r["site"], r["rule"]): r for r in qa.rule_report(df, rules, "site", groups).collect()}


def test_rules_pass_on_clean_rows(spark):
    rows = [fact(D, "01", 10, 2, 1), fact(D, "02", 5, 5, 0)]
    out = report(spark, rows, qa.hourly_fact_suite())
    assert len([k for k in out if k[0] == "MLA"]) == 25
    assert all(r["success"] for k, r in out.items())
    assert out[("MLB", "not_null_site")]["element_count"] == 0


def test_rules_fail_on_broken_rows(spark):
    rows = [
        fact(D, "01", 10, 12, 1),
        fact(D, "01", 10, 2, 11),
        fact(D, "24", -1, 0, None, site="XXX"),
        fact(D, "03", 1, 0, 0, key=(1, 10, None)),
    ]
    out = report(spark, rows, qa.hourly_fact_suite())
    assert not out[("MLA", "prints_ge_clicks")]["success"]
    assert not out[("MLA", "prints_ge_conversions")]["success"]
    assert out[("MLA", "unique_ds_hour_key")]["unexpected_count"] == 2
    assert out[("MLA", "unique_ds_hour_key")]["missing_count"] == 1
    assert not out[("MLA", "not_null_creative_id")]["success"]
    pct = out[("MLA", "prints_ge_clicks")]
    assert pct["unexpected_percent"] == 100.0 * pct["unexpected_count"] / (pct["element_count"] - pct["missing_count"])


def test_bad_site_and_hour_are_reported(spark):
    df = facts(spark, [fact(D, "24", -1, 0, None, site="MLB")]).withColumn("int_hour", qa.F.col("hour").try_cast("bigint"))
    out = {r["rule"]: r for r in qa.rule_report(df, qa.hourly_fact_suite(["MLA"])).collect()}
    assert not out["site_in_set"]["success"]
    assert not out["int_hour_0_23"]["success"]
    assert not out["n_prints_min_0"]["success"]
    assert out["n_conversions_min_0"]["missing_count"] == 1 and out["n_conversions_min_0"]["success"]
    assert not out["not_null_n_conversions"]["success"]


def test_type_rules_read_the_schema(spark):
    df = spark.createDataFrame([(1, "a")], "alpha int, campaign_id string")
    rules = [qa.expect_type("alpha", "double"), qa.expect_type("campaign_id", "integer"),
             qa.expect_column_exists("alpha"), qa.expect_regex("campaign_id", "^[0-9]+$")]
    out = {r["rule"]: r["success"] for r in qa.rule_report(df.withColumn("site", qa.F.lit("MLA")), rules).collect()}
    assert out == {"type_alpha_double": False, "type_campaign_id_integer": False,
                   "exists_alpha": True, "campaign_id_matches": False}


def test_log_rows_and_summary(spark):
    rows = [fact(D, "01", 10, 12, 1), fact(D, "02", 10, 2, 1)]
    rep = qa.rule_report(facts(spark, rows).withColumn("int_hour", qa.F.col("hour").try_cast("bigint")), qa.hourly_fact_suite())
    log = qa.validation_log_rows(rep, "init_data", D).collect()[0]
    assert log["process"] == "init_data" and log["execution_date"] == D and not log["success"]
    stats = log["success_statistics"]
    assert (stats["evaluated"], stats["successful"], stats["unsuccessful"]) == (25, 24, 1)
    assert len(log["expectations"]) == 25
    summary = qa.validation_summary(rep).collect()[0]
    assert summary["success_percent"] == 100.0 * 24 / 25


def test_fact_key_uniqueness(spark):
    rows = [fact(D, "01", 10, 1), fact(D, "01", 10, 1), fact(D, "02", 10, 1), fact(D, "02", 4, 1), fact(D, "03", 1, 0)]
    out = {r["hour"]: (r["n_rows"], r["identical"], r["total_prints"]) for r in qa.fact_key_uniqueness(facts(spark, rows)).collect()}
    assert out == {"01": (2, True, 20), "02": (2, False, 14)}


def test_report_samples_offending_values(spark):
    df = facts(spark, [fact(D, "24", 5, 1), fact(D, "30", 5, 1), fact(D, "02", 5, 1), fact(D, "40", 5, 1)])
    df = df.withColumn("int_hour", qa.F.col("hour").try_cast("bigint"))
    row = {r["rule"]: r for r in qa.rule_report(df, qa.hourly_fact_suite()).collect()}["int_hour_0_23"]
    assert row["unexpected_count"] == 3 and sorted(row["unexpected_sample"]) == ["24", "40"]
    assert row["unexpected_percent_total"] == 75.0 and row["missing_percent"] == 0.0
