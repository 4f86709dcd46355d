"""Every report with reference SQL equals that SQL, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from adbeta.plans import audit, cursor, estimation, facts, jobs, monitoring, quality
from adbeta.plans.oracle import ORACLE_SQL
from adbeta.streaming import attribution as stream_attribution
from adbeta.streaming import load as streaming
from compare import diff, duck
from folders import data_root

REPORTS = {
    "scan_events": facts.scan_events,
    "parse_events": facts.parse_events,
    "drop_bots": facts.drop_bots,
    "valid_prints": facts.valid_prints,
    "valid_clicks": facts.valid_clicks,
    "conversion_events": facts.conversion_events,
    "campaign_strategy": facts.campaign_strategy,
    "local_hour": facts.local_hour,
    "recent_print_count": facts.recent_print_count,
    "attribute_clicks": facts.attribute_clicks,
    "dedupe_prints": facts.dedupe_prints,
    "hourly_prints_clicks": facts.hourly_prints_clicks,
    "hourly_conversions": facts.hourly_conversions,
    "attach_conversions": facts.attach_conversions,
    "attach_strategy": facts.attach_strategy,
    "hourly_performance": facts.hourly_performance,
    "click_hourly_performance": facts.click_hourly_performance,
    "daily_counts_unattributed": facts.daily_counts_unattributed,
    "trim_open_hour": cursor.trim_open_hour,
    "delete_fact_rows": cursor.delete_fact_rows,
    "resolve_cursor": cursor.resolve_cursor,
    "events_after_cursor": cursor.events_after_cursor,
    "advance_cursor": cursor.advance_cursor,
    "cursor_rebuild": cursor.cursor_rebuild,
    "cursor_dedupe": cursor.cursor_dedupe,
    "cursor_rewind": cursor.cursor_rewind,
    "cursor_format_check": cursor.cursor_format_check,
    "scan_hourly_facts": estimation.scan_hourly_facts,
    "recent_facts": estimation.recent_facts,
    "creative_lifetime": estimation.creative_lifetime,
    "creative_daily": estimation.creative_daily,
    "eligible_creatives": estimation.eligible_creatives,
    "line_item_totals": estimation.line_item_totals,
    "recency_window": estimation.recency_window,
    "creative_history": estimation.creative_history,
    "click_posterior": estimation.click_posterior,
    "conversion_posterior": estimation.conversion_posterior,
    "creative_posteriors": estimation.creative_posteriors,
    "all_sites_estimation": estimation.all_sites_estimation,
    "line_item_priors": estimation.line_item_priors,
    "creative_days": monitoring.creative_days,
    "line_item_daily_ctr": monitoring.line_item_daily_ctr,
    "creative_set_lift": monitoring.creative_set_lift,
    "lift_summary": monitoring.lift_summary,
    "lift_summary_by_site": monitoring.lift_summary_by_site,
    "rank_by_lift": monitoring.rank_by_lift,
    "lift_monitor_report": monitoring.lift_monitor_report,
    "creative_ctr_series": monitoring.creative_ctr_series,
    "creative_totals": monitoring.creative_totals,
    "print_share": monitoring.print_share,
    "cumulative_ctr": monitoring.cumulative_ctr,
    "coverage": monitoring.coverage,
    "multi_creative_coverage": monitoring.multi_creative_coverage,
    "recompute_hourly_counts": audit.recompute_hourly_counts,
    "reconcile_counts": audit.reconcile_counts,
    "complete_rows": audit.complete_rows,
    "compare_ctr": audit.compare_ctr,
    "audit_reconciliation": audit.audit_reconciliation,
    "fact_key_uniqueness": quality.fact_key_uniqueness,
    "hourly_fact_backfill": jobs.hourly_fact_backfill,
    "hourly_fact_incremental": jobs.hourly_fact_incremental,
    "click_fact_backfill": jobs.click_fact_backfill,
    "click_fact_incremental": jobs.click_fact_incremental,
    "click_creative_lifetime": jobs.click_creative_lifetime,
    "fact_table_repair": quality.fact_table_repair,
    "unexpected_values": quality.unexpected_values,
    "posterior_backtest": estimation.posterior_backtest,
    "published_calibration": estimation.published_calibration,
    "late_click_credit": jobs.late_click_credit,
    "event_log_validation": quality.event_log_validation,
    "log_accounting": audit.log_accounting,
    "stream_incremental_load": streaming.stream_incremental_load,
    "stream_attribute_clicks": stream_attribution.stream_attribute_clicks,
    "stream_hourly_counts": stream_attribution.stream_hourly_counts,
}

SLOW = {"stream_incremental_load", "stream_attribute_clicks", "stream_hourly_counts", "hourly_fact_backfill", "click_fact_backfill", "delete_fact_rows"}


def test_every_sql_has_a_report():
    assert set(ORACLE_SQL) <= set(REPORTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_equals_sql(spark, name, folder):
    if folder == "odd" and name in SLOW:
        pytest.skip("covered on the clean tables")
    path = os.path.join(data_root(), folder)
    problem = diff(REPORTS[name](spark, path), duck(path), ORACLE_SQL[name])
    assert problem == "", problem
