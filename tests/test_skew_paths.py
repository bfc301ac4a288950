"""The shuffle fallbacks used beyond the broadcast bound give the same answers."""

from __future__ import annotations

from boxsense.operators import joins
from boxsense.plans import catalog


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_salted_joins_match_broadcast_joins(spark, sf001, monkeypatch):
    expected_daily = _bag(catalog.daily_alerts(spark, sf001))
    expected_hourly = _bag(catalog.hourly_alerts(spark, sf001))
    expected_outbox = _bag(catalog.digest_subject(spark, sf001))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    df = catalog.daily_alerts(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert _bag(df) == expected_daily
    assert _bag(catalog.hourly_alerts(spark, sf001)) == expected_hourly
    assert _bag(catalog.digest_subject(spark, sf001)) == expected_outbox
