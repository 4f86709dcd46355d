"""Laws the reports obey on the generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from adbeta.operators import cursor
from adbeta.plans import estimation, facts, monitoring


def test_hourly_facts_laws(spark, sf_dir):
    hourly = facts.hourly_performance(spark, sf_dir)
    bad = hourly.where((F.col("n_clicks") > F.col("n_prints")) | (F.col("n_prints") < 1) | F.col("sample_type").isNotNull())
    assert bad.count() == 0


def test_posterior_laws(spark, sf_dir):
    window = estimation.recency_window(spark, sf_dir)
    clicks = estimation.click_posterior(spark, sf_dir).join(window, ["site", "campaign_id", "line_item_id", "creative_id"])
    assert clicks.where(F.col("alpha") + F.col("beta") - 2 != F.col("window_prints")).count() == 0
    lifetime = estimation.eligible_creatives(spark, sf_dir)
    conv = estimation.conversion_posterior(spark, sf_dir).join(lifetime, ["site", "campaign_id", "line_item_id", "creative_id"])
    assert conv.where(F.col("alpha") + F.col("beta") - 2 != F.col("n_prints")).count() == 0


def test_all_sites_equals_per_site_runs(spark, sf_dir):
    together = estimation.all_sites_estimation(spark, sf_dir)
    for site in ["MLA", "MLB"]:
        alone = estimation.posteriors_from_facts(
            estimation.Tables(spark, sf_dir).creative_hours.where(F.col("site") == site), estimation.d.SETTINGS
        )
        assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.where(F.col("site") == site).collect()))


def test_shares_of_a_day_sum_to_one(spark, sf_dir):
    share = monitoring.print_share(spark, sf_dir)
    sums = share.groupBy("ds").agg(F.sum("share").alias("s")).where(F.col("s").isNotNull()).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_lift_by_site_adds_up(spark, sf_dir):
    total = monitoring.lift_summary(spark, sf_dir).collect()[0]
    per_site = monitoring.lift_summary_by_site(spark, sf_dir).collect()
    assert abs(sum(r["total_additional_clicks"] or 0 for r in per_site) - (total["total_additional_clicks"] or 0)) < 1e-6


def test_fact_drift_sides_cover_both_tables(spark, sf_dir):
    drift = monitoring.fact_drift(spark, sf_dir)
    recomputed = cursor.trim_open_hour(facts.hourly_performance(spark, sf_dir, start=monitoring.d.BACKFILL_START)).count()
    assert drift.where("side <> 'stored'").count() == recomputed
    both = drift.where("side = 'both'").where(F.col("delta_n_prints").isNull())
    assert both.count() == 0


def test_daily_job_publishes_the_bidder_document_of_served_sites(spark, sf_dir):
    from adbeta.plans import jobs

    served = {r["site"] for r in facts.recent_print_count(spark, sf_dir).collect() if r["has_traffic"]}
    expected = sorted((r["site"], r["campaign_id"], str(r["line_items"])) for r in estimation.bidder_document(spark, sf_dir).collect() if r["site"] in served)
    got = sorted((r["site"], r["campaign_id"], str(r["line_items"])) for r in jobs.site_beta_estimation(spark, sf_dir).collect())
    assert got == expected and got
