"""Hourly runs of one day, stored-history runs, local days and own settings."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boxsense.__main__ import main
from boxsense.functions.timecols import utc_instant
from boxsense.model import ALERT_COLUMNS, DEFAULT_SETTINGS, HOUSEHOLD_SCHEMA, RunDates, Settings
from boxsense.operators import hourly, localdays, parse, rules
from boxsense.plans import catalog, jobs
from boxsense.sources import store
from boxsense.sources.tables import Tables

from . import fixtures as fx

DAY = catalog.REPORT_DATE


def _bag(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="boxsense-runs-")


def _expected_new(spark, events, profiles, day, hours):
    """Each run worked out apart from the rows it knew, less what earlier ones found."""
    found, out = set(), []
    for hour in hours:
        end = F.lit(utc_instant(day) + dt.timedelta(hours=hour))
        known = events.filter((F.col("ts") < end) & (F.col("logged_at") < end)).drop("logged_at")
        rows = rules.hourly_alerts(rules.RuleInputs(known, profiles, RunDates.single(day), DEFAULT_SETTINGS)).collect()
        key = lambda r: tuple(r[c] for c in hourly.ALERT_IDENTITY)
        out += [(hour, *map(str, (r[c] for c in ALERT_COLUMNS))) for r in rows if key(r) not in found]
        found |= {key(r) for r in rows}
    return sorted(out)


def _found(df):
    return sorted((r["run"], *map(str, (r[c] for c in ALERT_COLUMNS))) for r in df.collect())


def test_hourly_runs_in_one_plan_equal_runs_one_by_one(spark, sf001):
    fleet = catalog.Fleet(spark, sf001)
    events = fleet.events(keep=("logged_at",)).filter(F.col("ts") >= F.lit(utc_instant(DAY, -6))).persist()
    profiles, hours = fleet.tables.cat_profiles, [7, 14, 21, 24]
    got = _found(hourly.new_alerts(events, profiles, DAY, hours, DEFAULT_SETTINGS))
    assert got == _expected_new(spark, events, profiles, DAY, hours) and len({r[0] for r in got}) > 1
    events.unpersist()


def test_late_rows_change_later_runs_only(spark):
    """A burst of four visits, the second arriving late; a session is split by a late detection."""
    day = dt.date(2024, 1, 30)
    rows = [r for d in range(24, 30) for r in fx.session(fx.at(d, 8), 60 + d % 3)]
    rows += [fx.weight(fx.at(30, 4, 10), 4.0), fx.weight(fx.at(30, 4, 20), 4.0, logged=fx.at(30, 9, 30))]
    rows += [fx.weight(fx.at(30, 4, 30), 4.0), fx.weight(fx.at(30, 5, 59, 59), 4.0), fx.weight(fx.at(30, 5, 30), 4.0, logged=fx.at(31, 1))]
    rows += fx.session(fx.at(30, 12), 900) + [fx.status(fx.at(30, 12, 10), "CAT_DETECTED", logged=fx.at(30, 17))]
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark), ("logged_at",))
    profiles, hours = fx.profiles(spark), [9, 10, 13, 18, 24]
    got = _found(hourly.new_alerts(events, profiles, day, hours, DEFAULT_SETTINGS))
    assert got == _expected_new(spark, events, profiles, day, hours)
    # The fourth known visit of the window arrived at 09:30, so the run at 10:00 is the first to see a spike.
    assert [r[0] for r in got if "sudden" in r[4]] == [10]

    out = _scratch()
    run = lambda which: jobs.hourly_new_alert_run(spark, events, profiles, fx.households(spark), day, which, DEFAULT_SETTINGS, out)
    apart = sorted(x for hour in hours[1:] for x in _bag(run([hour])))
    before = _bag(store.read_outbox(spark, os.path.join(out, "outbox")))
    assert _bag(run([13])) == [x for x in apart if "13:00" in x[2]] and _bag(store.read_outbox(spark, os.path.join(out, "outbox"))) == before
    assert sorted(_bag(run(hours[1:]))) == apart and apart


def test_alerts_from_the_stored_history(spark, sf0001):
    t, out = Tables(spark, sf0001), _scratch()
    run = lambda: jobs.stored_history_alert_run(spark, t.activity_log, t.fetches, t.status_labels, t.cat_profiles, DAY, out)
    first = run()
    suites = jobs.both_suites(catalog.Fleet(spark, sf0001).inputs(RunDates.single(DAY)))
    expected = _bag(suites, ["suite", *ALERT_COLUMNS])
    assert _bag(first.filter("run = 'refreshed'"), ["suite", *ALERT_COLUMNS]) == expected
    made = t.fetches.filter(F.col("requested_at") < F.lit(utc_instant(DAY, 1)))
    early = catalog.history.history_merge_all(t.activity_log.join(made, "fetch_id", "left_semi"), t.fetches)
    stored = jobs.both_suites(rules.RuleInputs(parse.parse_events(early, t.status_labels), t.cat_profiles, RunDates.single(DAY), DEFAULT_SETTINGS))
    assert _bag(first.filter("run = 'stored'"), ["suite", *ALERT_COLUMNS]) == _bag(stored, ["suite", *ALERT_COLUMNS])
    # A later start finds the refreshed history: both runs give its alerts, and no row is added.
    rows = store.read_history(spark, os.path.join(out, "history")).count()
    again = run()
    assert all(_bag(again.filter(F.col("run") == r), ["suite", *ALERT_COLUMNS]) == expected for r in ("stored", "refreshed"))
    assert store.read_history(spark, os.path.join(out, "history")).count() == rows


def test_households_in_utc_get_the_usual_digests(spark, sf001):
    fleet = catalog.Fleet(spark, sf001)
    t = fleet.tables
    names = F.when(F.col("household_id") % 3 == 0, "Nowhere/City").when(F.col("household_id") % 3 == 1, "UTC")
    households = t.households.withColumn("time_zone", names)
    got = jobs.local_digest_run(spark, fleet.events(), t.cat_profiles, households, DAY, fleet.cfg, _scratch())
    for suite, job in (("daily", jobs.daily_alert_job), ("hourly", jobs.hourly_alert_job)):
        expected = job(spark, sf001)
        assert _bag(got.filter(F.col("suite") == suite), expected.columns) == _bag(expected)


# New York's clocks go forward on 10 March 2024 (23 hours) and back on 3 November (25 hours).
LONG_DAYS = [
    (dt.date(2024, 3, 10), dt.datetime(2024, 3, 10, 5), dt.datetime(2024, 3, 11, 4)),
    (dt.date(2024, 11, 3), dt.datetime(2024, 11, 3, 4), dt.datetime(2024, 11, 4, 5)),
]


@pytest.mark.parametrize(("day", "start", "end"), LONG_DAYS)
def test_days_of_23_and_25_hours(spark, day, start, end):
    start, end = start.replace(tzinfo=fx.UTC), end.replace(tzinfo=fx.UTC)
    homes = spark.createDataFrame([(1, None, "America/New_York", None, None, "basic"), (2, None, "UTC", None, None, "basic")], HOUSEHOLD_SCHEMA)
    second, minute = dt.timedelta(seconds=1), dt.timedelta(minutes=1)

    def alerts(*times):
        rows = [fx.weight(t, 4.0, household=h) for t in times for h in (1, 2)]
        profiles = fx.profiles(spark, [(3, 2, "small", 4.0, 1.0, 0, fx.at(1))]).filter("cat_name = 'small'")
        events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
        return [sorted((r.household_id, r.evidence_ts) for r in df.collect()) for df in localdays.local_alerts(spark, events, profiles, homes, day, DEFAULT_SETTINGS)]

    assert alerts(end - second)[0] == [(2, None)]
    assert alerts(start)[0] == [] and alerts(end)[0] == [(1, None), (2, None)]
    assert alerts(start - second)[0][0] == (1, None)
    # Four visits in the last window of the local day, which has an odd number of hours.
    last = end - dt.timedelta(hours=1)
    _, spikes = alerts(*(last + n * minute for n in range(4)))
    mine = [t.replace(tzinfo=fx.UTC) for h, t in spikes if h == 1]
    assert mine == [last]
    _, split = alerts(*(last + n * minute for n in (-2, -1, 1, 2)))
    assert [h for h, _ in split if h == 1] == []


def test_own_settings(spark, sf0001):
    file = os.path.join(_scratch(), "settings.json")

    def alerts(settings, delay):
        with open(file, "w") as out:
            json.dump(settings, out)
        fleet = catalog.Fleet(spark, sf0001, Settings.from_file(file))
        inputs = fleet.inputs(RunDates.single(DAY))
        inputs.devices = fleet.tables.devices.withColumn("cycle_delay_min", F.lit(delay).cast("int"))
        return _bag(jobs.both_suites(inputs))

    usual = _bag(jobs.both_suites(catalog.Fleet(spark, sf0001).inputs(RunDates.single(DAY))))
    assert alerts({}, 8) == alerts({}, None) == usual
    assert alerts({"spike_window": "120 minutes"}, 8) == sorted(tuple(c.replace("over 2 hours", "over 120 minutes") for c in r) for r in usual)
    for wrong in ({"spike_window": "2 days"}, {"spike_window": "7 hours"}, {"lookback": 3}, {"lookback_days": "6"}):
        with pytest.raises(ValueError):
            alerts(wrong, 8)


def test_durations_are_net_of_the_devices_delay(spark):
    rows = fx.session(fx.at(30, 8), 60)
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    for minutes, expected in ((3, 60 + 300), (None, 60), (10, 60 - 120)):
        devices = spark.createDataFrame([(fx.DEVICE, minutes)], "device_id long, cycle_delay_min int")
        inputs = rules.RuleInputs(events, fx.profiles(spark), RunDates.single(dt.date(2024, 1, 30)), DEFAULT_SETTINGS, devices=devices)
        assert [r.session_duration for r in inputs.sessions().collect()] == [expected]


def test_hourly_command_sends_each_alert_once(spark, sf001):
    out, settings = _scratch(), os.path.join(_scratch(), "s.json")
    with open(settings, "w") as file:
        json.dump({"spike_visit_threshold": 1, "spike_window": "30 minutes"}, file)
    assert main(["refresh", "--tables", sf001, "--out", out]) == 0
    for hour in ("12", "24", "24"):
        args = ["--date", str(DAY), "--hour", hour, "--history", os.path.join(out, "history"), "--settings", settings]
        assert main(["hourly", "--tables", sf001, "--out", out, *args]) == 0
    alerts = store.read_alerts(spark, os.path.join(out, "alerts"))
    assert {r.suite for r in alerts.select("suite").distinct().collect()} == {"hourly-12", "hourly-24"}
    suites = alerts.groupBy(*hourly.ALERT_IDENTITY).agg(F.count_distinct("suite").alias("n"))
    assert suites.filter("n > 1").count() == 0
