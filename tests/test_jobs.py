"""Jobs that write: reruns and restarts leave the same tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from boxsense.model import ACTIVITY_COLUMNS, ALERT_COLUMNS, RunDates
from boxsense.operators import history
from boxsense.plans import catalog, jobs
from boxsense.sources import store
from boxsense.sources.tables import Tables


def _bag(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="boxsense-job-test-")


def test_history_append_is_idempotent(spark, sf0001):
    stored, fetched = catalog._split_at_cut(spark, sf0001, catalog.MERGE_CUT)
    path = os.path.join(_scratch(), "history")
    first = jobs.history_append(spark, stored, fetched, path)
    expected = _bag(history.incremental_merge(stored, fetched), ACTIVITY_COLUMNS)
    assert _bag(first, ACTIVITY_COLUMNS) == expected
    again = jobs.history_append(spark, stored, fetched, path, initialise=False)
    assert _bag(again, ACTIVITY_COLUMNS) == expected
    dates = {r["event_date"] for r in again.select("event_date").distinct().collect()}
    assert len(dates) > 1


def test_history_refresh_resumes_after_a_stop(spark, sf0001):
    t = Tables(spark, sf0001)
    expected = _bag(history.history_merge_all(t.activity_log, t.fetches), ACTIVITY_COLUMNS)
    path = os.path.join(_scratch(), "history")
    # A stop after the first batch's rows were written but before it was recorded.
    ordered = history.replay_order(t.activity_log, t.fetches)
    first_req = ordered.agg(F.min("_replay.requested_at")).first()[0]
    first_rows = ordered.filter(
        F.col("_replay.requested_at") < F.lit(first_req) + F.expr("INTERVAL 2 DAYS")
    ).select(*ACTIVITY_COLUMNS)
    store.append_history(spark, history.history_merge_all(first_rows, t.fetches), path)
    resumed = jobs.history_refresh(spark, t.activity_log, t.fetches, path)
    assert _bag(resumed, ACTIVITY_COLUMNS) == expected
    rerun = jobs.history_refresh(spark, t.activity_log, t.fetches, path)
    assert _bag(rerun, ACTIVITY_COLUMNS) == expected


def test_history_refresh_finds_later_fetches_of_the_same_days(spark, sf0001):
    t = Tables(spark, sf0001)
    expected = _bag(history.history_merge_all(t.activity_log, t.fetches), ACTIVITY_COLUMNS)
    path = os.path.join(_scratch(), "history")
    # Cut in the middle of a week, between two fetches.
    times = [r[0] for r in t.fetches.select("requested_at").orderBy("requested_at").collect()]
    early = t.fetches.filter(F.col("requested_at") <= F.lit(times[len(times) // 2]))
    part = jobs.history_refresh(spark, t.activity_log.join(early, "fetch_id", "left_semi"), t.fetches, path)
    assert part.count() < len(expected)
    for _ in range(2):
        assert _bag(jobs.history_refresh(spark, t.activity_log, t.fetches, path), ACTIVITY_COLUMNS) == expected


def test_ingest_splits_history_and_reruns_cleanly(spark, sf0001):
    t = Tables(spark, sf0001)
    out = _scratch()
    events = jobs.activity_export_ingest(spark, t.activity_log, t.fetches, t.status_labels, out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    merged = history.history_merge_all(t.activity_log, t.fetches).count()
    assert events.count() + quarantine.count() == merged
    assert events.count() == catalog.Fleet(spark, sf0001).events().count()
    before = _bag(events)
    again = jobs.activity_export_ingest(spark, t.activity_log, t.fetches, t.status_labels, out)
    assert _bag(again) == before


def test_alert_runs_upsert_per_date_and_suite(spark, sf001):
    fleet = catalog.Fleet(spark, sf001)
    out = _scratch()
    day = catalog.REPORT_DATE
    inputs = fleet.inputs(RunDates.single(day))
    daily = jobs.alert_run(spark, inputs, fleet.tables.households, out, "daily")
    expected = catalog.digests.digest_outbox(catalog.daily_alerts(spark, sf001, day), fleet.tables.households)
    first = _bag(daily)
    assert first == _bag(expected, daily.columns)
    jobs.alert_run(spark, inputs, fleet.tables.households, out, "hourly")
    rerun = jobs.alert_run(spark, inputs, fleet.tables.households, out, "daily")
    assert _bag(rerun) == first
    stored = store.read_alerts(spark, os.path.join(out, "alerts"))
    daily_rows = stored.filter(F.col("suite") == "daily").select(*ALERT_COLUMNS)
    assert _bag(daily_rows) == _bag(catalog.daily_alerts(spark, sf001, day))
    assert stored.filter(F.col("suite") == "hourly").count() == catalog.hourly_alerts(spark, sf001, day).count()


def test_backfill_rerun_with_fewer_alerts_replaces_the_date(spark, sf001):
    fleet = catalog.Fleet(spark, sf001)
    path = os.path.join(_scratch(), "alerts")
    span = RunDates(dt.date(2026, 10, 11), dt.date(2026, 10, 12))
    jobs.alert_backfill(spark, fleet.inputs(span), path, "daily")
    # A run whose profiles are gone yields no alerts; it must still clear its dates.
    empty = catalog.rules.RuleInputs(
        fleet.events(), fleet.tables.cat_profiles.filter(F.lit(False)), span, fleet.cfg
    )
    jobs.alert_backfill(spark, empty, path, "daily")
    assert store.read_alerts(spark, path).count() == 0


def test_outbox_holds_digests_only_and_a_quiet_rerun_clears_its_date(spark, sf001):
    fleet = catalog.Fleet(spark, sf001)
    out = _scratch()
    dates = RunDates.single(catalog.REPORT_DATE)
    sent = jobs.alert_run(spark, fleet.inputs(dates), fleet.tables.households, out, "daily").count()
    files = spark.read.parquet(os.path.join(out, "outbox"))
    assert sent > 0
    assert files.count() == files.filter("household_id is not null and body is not null").count() == sent
    quiet = catalog.rules.RuleInputs(fleet.events(), fleet.tables.cat_profiles.filter(F.lit(False)), dates, fleet.cfg)
    assert jobs.alert_run(spark, quiet, fleet.tables.households, out, "daily").count() == 0
    assert spark.read.schema(store.OUTBOX_SCHEMA).parquet(os.path.join(out, "outbox")).count() == 0


def test_ingest_of_a_persisted_history_equals_ingest_from_fetches(spark, sf0001):
    t = Tables(spark, sf0001)
    root = _scratch()
    kept = jobs.history_refresh(spark, t.activity_log, t.fetches, os.path.join(root, "history"))
    from_table = jobs.activity_export_ingest(
        spark, t.activity_log, t.fetches, t.status_labels, os.path.join(root, "a"), merged=kept
    )
    from_fetches = jobs.activity_export_ingest(spark, t.activity_log, t.fetches, t.status_labels, os.path.join(root, "b"))
    assert _bag(from_table) == _bag(from_fetches)


def test_alert_store_derives_the_history_once(spark, sf0001, monkeypatch):
    derived, events = [], catalog.Fleet.events
    monkeypatch.setattr(catalog.Fleet, "events", lambda self, keep=(): derived.append(1) or events(self, keep))
    jobs.alert_store_upsert(spark, sf0001)
    assert len(derived) == 1
