"""Each single-day report equals its reference SQL statement on the test tables."""

from __future__ import annotations

import os

import pytest

from boxsense.plans import catalog, jobs
from boxsense.plans import reference_sql as ref

from .conftest import assert_same_rows

CASES = [
    ("history_merge_all", ref.HISTORY_MERGE_ALL),
    ("parse_events", ref.PARSE_EVENTS),
    ("attribute_visits", ref.ATTRIBUTE_VISITS),
    ("weight_stats", ref.WEIGHT_STATS),
    ("trim_outliers", ref.TRIM_OUTLIERS),
    ("period_averages", ref.PERIOD_AVERAGES),
    ("compare_periods", ref.COMPARE_PERIODS),
    ("daily_counts", ref.DAILY_COUNTS),
    ("usage_slope", ref.USAGE_SLOPE),
    ("window_counts", ref.WINDOW_COUNTS),
    ("seen_today", ref.SEEN_TODAY),
    ("detect_weight_drop", ref.DETECT_WEIGHT_DROP),
    ("detect_usage_trend", ref.DETECT_USAGE_TREND),
    ("detect_absence", ref.DETECT_ABSENCE),
    ("daily_alerts", ref.DAILY_ALERTS),
    ("detect_usage_spike", ref.DETECT_USAGE_SPIKE),
    ("session_ids", ref.SESSION_IDS),
    ("session_rollup", ref.SESSION_ROLLUP),
    ("attribute_sessions", ref.ATTRIBUTE_SESSIONS),
    ("duration_baseline", ref.DURATION_BASELINE),
    ("score_durations", ref.SCORE_DURATIONS),
    ("detect_duration_anomaly", ref.DETECT_DURATION_ANOMALY),
    ("hourly_alerts", ref.HOURLY_ALERTS),
    ("activity_scan", ref.ACTIVITY_SCAN),
    ("history_cap", ref.HISTORY_CAP),
    ("event_dedup_by_identity", ref.EVENT_DEDUP_BY_IDENTITY),
    ("incremental_merge", ref.INCREMENTAL_MERGE),
    ("status_normalize", ref.STATUS_NORMALIZE),
    ("weight_extract", ref.WEIGHT_EXTRACT),
    ("cycle_count_extract", ref.CYCLE_COUNT_EXTRACT),
    ("calendar_slice", ref.CALENDAR_SLICE),
    ("whole_day_weight_drop", ref.WHOLE_DAY_WEIGHT_DROP),
    ("rolling_usage_spike", ref.ROLLING_USAGE_SPIKE),
    ("digest_subject", ref.DIGEST_SUBJECT),
    ("digest_body", ref.DIGEST_BODY),
    ("device_status_daily", ref.DEVICE_STATUS_DAILY),
    ("clean_cycle_daily", ref.CLEAN_CYCLE_DAILY),
    ("fetch_coverage_gaps", ref.FETCH_COVERAGE_GAPS),
    ("fetch_cap_hits", ref.FETCH_CAP_HITS),
    ("late_event_report", ref.LATE_EVENT_REPORT),
    ("unattributed_weights", ref.UNATTRIBUTED_WEIGHTS),
    ("profile_band_overlaps", ref.PROFILE_BAND_OVERLAPS),
    ("session_history", ref.SESSION_HISTORY),
    ("tag_agreement", ref.TAG_AGREEMENT),
    ("device_fault_daily", ref.DEVICE_FAULT_DAILY),
    ("cat_daily_summary", ref.CAT_DAILY_SUMMARY),
    ("absence_streaks", ref.ABSENCE_STREAKS),
    ("profile_quality_check", ref.PROFILE_QUALITY_CHECK),
]


JOB_CASES = [
    ("alert_replay_backfill", ref.ALERT_REPLAY_BACKFILL),
    ("hourly_replay_backfill", ref.HOURLY_REPLAY_BACKFILL),
    ("alert_store_upsert", ref.ALERT_STORE_UPSERT),
    ("alert_dedup", ref.ALERT_DEDUP),
    ("fleet_alert_rollup", ref.FLEET_ALERT_ROLLUP),
    ("late_alert_changes", ref.LATE_ALERT_CHANGES),
    ("history_refresh", ref.HISTORY_REFRESH),
    ("history_append", ref.HISTORY_APPEND),
    ("activity_export_ingest", ref.ACTIVITY_EXPORT_INGEST),
    ("digest_outbox", ref.DIGEST_OUTBOX),
    ("daily_alert_job", ref.DIGEST_OUTBOX),
    ("hourly_alert_job", ref.HOURLY_DIGEST_OUTBOX),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job_output_matches_reference_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    module = jobs if hasattr(jobs, JOB_FUNCTIONS[name]) else catalog
    df = getattr(module, JOB_FUNCTIONS[name])(spark, tables)
    assert assert_same_rows(df, sql, tables) > 0


JOB_FUNCTIONS = {
    "history_refresh": "history_refresh_report",
    "history_append": "history_append_report",
    "activity_export_ingest": "activity_export_ingest_report",
    "alert_replay_backfill": "alert_replay_backfill",
    "hourly_replay_backfill": "hourly_replay_backfill",
    "alert_store_upsert": "alert_store_upsert",
    "alert_dedup": "alert_dedup",
    "fleet_alert_rollup": "fleet_alert_rollup",
    "late_alert_changes": "late_alert_changes",
    "digest_outbox": "digest_outbox_report",
    "daily_alert_job": "daily_alert_job",
    "hourly_alert_job": "hourly_alert_job",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    df = getattr(catalog, name)(spark, tables)
    n = assert_same_rows(df, sql, tables)
    assert n > 0
