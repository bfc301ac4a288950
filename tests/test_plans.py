"""Plan checks: no Python evaluation, no single-partition window, no Cartesian
product, time bounds pushed into the scan, per-task limits for record caps."""

from __future__ import annotations

import pytest

from boxsense.plans import catalog

BATCH_REPORTS = [
    "history_merge_all",
    "parse_events",
    "daily_alerts",
    "hourly_alerts",
    "session_history",
    "digest_outbox_plan",
    "cat_daily_summary",
    "absence_streaks",
    "profile_band_overlaps",
    "unattributed_weights",
    "late_alert_changes",
    "alert_dedup",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _report(spark, tables, name):
    if name == "digest_outbox_plan":
        t = catalog.Tables(spark, tables)
        return catalog.digests.digest_outbox(catalog.daily_alerts(spark, tables), t.households)
    return getattr(catalog, name)(spark, tables)


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(_report(spark, sf0001, name))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_time_bounds_reach_the_scan(spark, sf0001):
    df = catalog.daily_alerts(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2026-10-06" in text


def test_record_cap_limits_each_task_before_the_shuffle(spark, sf0001):
    df = catalog.history_cap(spark, sf0001)
    assert "WindowGroupLimit" in _plan(df)


def test_both_suites_share_one_history(spark, sf0001):
    files = catalog.alert_dedup(spark, sf0001).inputFiles()
    assert not [f for f in files if "activity_log" in f]
