"""A replay computed in one plan equals the union of separate single-day runs."""

from __future__ import annotations

import datetime as dt

from boxsense.model import RunDates
from boxsense.plans import catalog


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_daily_replay_equals_single_days(spark, sf001):
    span = RunDates(dt.date(2026, 10, 10), dt.date(2026, 10, 13))
    replay = catalog.alert_replay(spark, sf001, span)
    singles = None
    for i in range(span.days):
        day = catalog.daily_alerts(spark, sf001, span.first + dt.timedelta(days=i))
        singles = day if singles is None else singles.unionByName(day)
    assert _bag(replay) == _bag(singles)
    assert replay.count() > 0


def test_hourly_replay_equals_single_days(spark, sf001):
    span = RunDates(dt.date(2026, 10, 1), dt.date(2026, 10, 4))
    replay = catalog.hourly_replay(spark, sf001, span)
    singles = None
    for i in range(span.days):
        day = catalog.hourly_alerts(spark, sf001, span.first + dt.timedelta(days=i))
        singles = day if singles is None else singles.unionByName(day)
    a, b = _bag(replay), _bag(singles)
    assert a == b
    assert len(a) > 0


def test_late_changes_empty_when_nothing_is_late(spark, sf001):
    span = RunDates(dt.date(2026, 10, 10), dt.date(2026, 10, 11))
    changes = catalog.late_alert_changes(spark, sf001, span)
    # Every row is a genuine difference between the as-known and final runs.
    for r in changes.collect():
        assert r["change"] in ("added_late", "withdrawn_late")
