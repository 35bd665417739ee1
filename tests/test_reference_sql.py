"""Every job with a fixed result against its DuckDB reference SQL, on the shipped tables
and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from helpers import tables
from oracle import assert_same

from spikewatch.plans import (
    accounts,
    arrivals,
    comparisons,
    conforming,
    drivers,
    events,
    marts,
    monitor,
    outlook,
    quality,
    reports,
    runs,
    scenarios,
    trends,
)
from spikewatch.streaming import event_counts, monthly_facts, spike_monitor

CHECKS = [
    (monitor.mtd_spike_monitor, monitor.MTD_SCORES_SQL),
    (monitor.mtd_spike_monitor_by_account, monitor.MTD_SCORES_BY_ACCOUNT_SQL),
    (monitor.flagged_scores, monitor.FLAGGED_SCORES_SQL),
    (monitor.normal_scores, monitor.NORMAL_SCORES_SQL),
    (monitor.history_matrix, monitor.HISTORY_MATRIX_SQL),
    (monitor.trailing_baseline, monitor.TRAILING_BASELINE_SQL),
    (monitor.mtd_window_sums, monitor.MTD_WINDOW_SUMS_SQL),
    (monitor.mtd_window_rows, monitor.MTD_WINDOW_ROWS_SQL),
    (monitor.series_slice, monitor.SERIES_SLICE_SQL),
    (marts.stage_daily_issues, marts.STAGED_DAILY_SQL),
    (marts.monthly_issue_facts, marts.MONTHLY_FACTS_SQL),
    (marts.exclude_current_month, marts.EXCLUDE_CURRENT_MONTH_SQL),
    (marts.monthly_baseline, marts.MONTHLY_BASELINE_SQL),
    (marts.compliance_insights, marts.COMPLIANCE_INSIGHTS_SQL),
    (marts.compliance_insights_latest_window, marts.COMPLIANCE_INSIGHTS_LATEST_SQL),
    (marts.ordered_insights_preview, marts.ORDERED_INSIGHTS_PREVIEW_SQL),
    (marts.insights_fanout_check, marts.INSIGHTS_FANOUT_SQL),
    (marts.bucket_reconciliation, marts.BUCKET_RECONCILIATION_SQL),
    (quality.daily_null_counts, quality.DAILY_NULL_COUNTS_SQL),
    (quality.accepted_value_violations, quality.ACCEPTED_VALUE_VIOLATIONS_SQL),
    (quality.mart_quality_tests, quality.MART_QUALITY_TESTS_SQL),
    (quality.quarantine_daily_rows, quality.QUARANTINE_DAILY_ROWS_SQL),
    (quality.daily_key_duplicates, quality.DAILY_KEY_DUPLICATES_SQL),
    (quality.daily_issues_profile, quality.DAILY_ISSUES_PROFILE_SQL),
    (quality.series_inventory, quality.SERIES_INVENTORY_SQL),
    (quality.series_lifecycle, quality.SERIES_LIFECYCLE_SQL),
    (events.issue_event_dedup, events.ISSUE_EVENT_DEDUP_SQL),
    (events.daily_counts_from_events, events.DAILY_COUNTS_FROM_EVENTS_SQL),
    (events.event_spike_monitor, events.EVENT_SPIKE_MONITOR_SQL),
    (events.event_monthly_facts, events.EVENT_MONTHLY_FACTS_SQL),
    (events.event_arrival_delays, events.EVENT_ARRIVAL_DELAYS_SQL),
    (events.event_quality_checks, events.EVENT_QUALITY_CHECKS_SQL),
    (scenarios.scenario_multipliers, scenarios.SCENARIO_MULTIPLIERS_SQL),
    (scenarios.scenario_overlay, scenarios.SCENARIO_OVERLAY_SQL),
    (scenarios.planted_spike_detection, scenarios.PLANTED_SPIKE_DETECTION_SQL),
    (scenarios.expected_vs_observed, scenarios.EXPECTED_VS_OBSERVED_SQL),
    (scenarios.calendar_spine_fill, scenarios.CALENDAR_SPINE_FILL_SQL),
    (arrivals.late_arrival_report, arrivals.LATE_ARRIVAL_REPORT_SQL),
    (arrivals.point_in_time_scores, arrivals.POINT_IN_TIME_SCORES_SQL),
    (arrivals.late_row_score_drift, arrivals.LATE_ROW_SCORE_DRIFT_SQL),
    (arrivals.daily_restatement_upsert, arrivals.DAILY_RESTATEMENT_UPSERT_SQL),
    (accounts.region_alert_summary, accounts.REGION_ALERT_SUMMARY_SQL),
    (accounts.account_spike_leaderboard, accounts.ACCOUNT_SPIKE_LEADERBOARD_SQL),
    (reports.ranked_spikes, reports.RANKED_SPIKES_SQL),
    (reports.severity_grades, reports.SEVERITY_GRADES_SQL),
    (reports.alert_lines, reports.ALERT_LINES_SQL),
    (reports.alert_summary, reports.ALERT_SUMMARY_SQL),
    (reports.top_normal_rows, reports.TOP_NORMAL_ROWS_SQL),
    (reports.report_body_extract, reports.REPORT_BODY_EXTRACT_SQL),
    (reports.latest_report_narratives, reports.LATEST_REPORT_NARRATIVES_SQL),
    (reports.narrative_paragraphs, reports.NARRATIVE_PARAGRAPHS_SQL),
    (reports.reported_spike_audit, reports.REPORTED_SPIKE_AUDIT_SQL),
    (outlook.month_end_forecast, outlook.MONTH_END_FORECAST_SQL),
    (outlook.spike_onset_dates, outlook.SPIKE_ONSET_DATES_SQL),
    (outlook.alert_lead_time, outlook.ALERT_LEAD_TIME_SQL),
    (runs.spike_history_backfill, runs.SPIKE_HISTORY_SQL),
    (runs.score_table_reload, runs.SCORE_TABLE_RELOAD_SQL),
    (trends.spike_persistence, trends.SPIKE_PERSISTENCE_SQL),
    (trends.series_gap_report, trends.SERIES_GAP_REPORT_SQL),
    (comparisons.feed_reconciliation, comparisons.FEED_RECONCILIATION_SQL),
    (comparisons.weekly_alert_changes, comparisons.WEEKLY_ALERT_CHANGES_SQL),
    (comparisons.month_over_month_context, comparisons.MONTH_OVER_MONTH_CONTEXT_SQL),
    (comparisons.threshold_backtest, comparisons.THRESHOLD_BACKTEST_SQL),
    (conforming.conformed_daily_feed, conforming.CONFORMED_DAILY_FEED_SQL),
    (drivers.spike_account_drivers, drivers.SPIKE_ACCOUNT_DRIVERS_SQL),
    (drivers.spike_summary_terms, drivers.SPIKE_SUMMARY_TERMS_SQL),
    (event_counts.streaming_event_counts, events.DAILY_COUNTS_FROM_EVENTS_SQL),
    (monthly_facts.streaming_monthly_facts, marts.MONTHLY_FACTS_SQL),
    (spike_monitor.streaming_spike_monitor, monitor.MTD_SCORES_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_matches_reference_sql(spark, job, sql, sf):
    d = tables(sf)
    if not os.path.isdir(d):
        pytest.skip(f"no {sf} tables")
    assert_same(job(spark, d), sql, d)
