"""Hand-sized cases for parsing, attribution, every rule, merging and digests.

Inputs are made up for the tests (one household, one device); evaluation date
2024-01-30 with the default settings.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxsense.model import DEFAULT_SETTINGS, RunDates
from boxsense.operators import attribution, digest, history, parse, rules, sessions

from . import fixtures as fx

AS_OF = dt.date(2024, 1, 30)


def _inputs(spark, rows, extra_profiles=()):
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    return rules.RuleInputs(events, fx.profiles(spark, extra_profiles), RunDates.single(AS_OF), DEFAULT_SETTINGS)


def _details(df):
    return sorted(r["details"] for r in df.collect())


PARSE_CASES = [
    ("status", "CAT_DETECTED", "Cat Detected", None),
    ("status", "CLEAN_CYCLE", "Clean Cycle In Progress", None),
    ("status", "UNKNOWN", "Unknown", None),
    ("status", "NOT_A_STATUS", None, None),
    ("text", "Pet Weight Recorded: 14.12 lbs", "Pet Weight Recorded", 14.12),
    ("text", "Pet Weight Recorded: 14lbs", "Pet Weight Recorded", 14.0),
    ("text", "Pet Weight Recorded: 14. lbs", "Pet Weight Recorded", 14.0),
    ("text", "Pet Weight Recorded: .5 lbs", "Pet Weight Recorded", 5.0),
    ("text", "Pet Weight Recorded: -3.2 lbs", "Pet Weight Recorded", 3.2),
    ("text", "Pet Weight Recorded: 1,234.5 lbs", "Pet Weight Recorded", 234.5),
    ("text", "Pet Weight Recorded: 6.4 kg", "Pet Weight Recorded", None),
    ("text", "Pet Weight Recorded: ١٢ lbs", "Pet Weight Recorded", None),
    ("text", "Clean Cycles: 5597", "Clean Cycles", 5597.0),
    ("text", "Clean Cycles: 12.5", "Clean Cycles", 5.0),
    ("text", "Clean Cycles: 12 total", "Clean Cycles", None),
    ("text", "Clean Cycles: 77\n", "Clean Cycles", 77.0),
    ("text", "pet weight recorded: 4 lbs", None, None),
    ("text", "Cat Detected", None, None),
    ("other", "CAT_DETECTED", None, None),
]


@pytest.mark.parametrize("kind,action,event_type,value", PARSE_CASES)
def test_parse_one_row(spark, kind, action, event_type, value):
    raw = fx.activity(spark, [fx.row(fx.at(30, 8), kind, action)])
    out = parse.parse_events(raw, fx.labels(spark)).collect()
    if event_type is None:
        assert out == []
    else:
        assert len(out) == 1
        assert out[0]["event_type"] == event_type
        assert out[0]["value"] == value
        assert out[0]["raw"] == action


def test_parse_drops_null_time_and_action_and_gives_reasons(spark):
    raw = fx.activity(
        spark,
        [
            fx.row(None, "status", "CAT_DETECTED"),
            fx.row(fx.at(30, 8), "status", None),
            fx.row(fx.at(30, 8), "status", "NOPE"),
            fx.row(fx.at(30, 8), "text", "Firmware updated"),
            fx.row(fx.at(30, 8), "blob", "x"),
        ],
    )
    reasons = [r["reject_reason"] for r in parse.classify(raw, fx.labels(spark)).collect()]
    assert sorted(reasons) == sorted(["null_ts", "null_action", "unknown_status", "unrecognised_text", "unknown_kind"])
    assert parse.parse_events(raw, fx.labels(spark)).count() == 0


def test_attribution_bands(spark):
    rows = [fx.weight(fx.at(30, 8, i), v) for i, v in enumerate([3.0, 5.0, 12.5, 14.5, 2.99, 5.01, 4.8])]
    rows.append(fx.text(fx.at(30, 9), "Clean Cycles: 4"))
    rows.append(fx.text(fx.at(30, 9, 1), "Pet Weight Recorded: n/a"))
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    named = {r["value"]: r["cat_name"] for r in attribution.attribute_visits(events, fx.profiles(spark)).collect()}
    assert named == {3.0: "small", 5.0: "small", 12.5: "large", 14.5: "large", 4.8: "small"}
    mid = [(3, fx.HOUSEHOLD, "mid", 5.5, 1.0, 2, fx.at(1))]
    named = {r["value"]: r["cat_name"] for r in attribution.attribute_visits(events, fx.profiles(spark, mid)).collect()}
    assert named[4.8] == "mid"


def test_weight_drop(spark):
    rows = [fx.weight(fx.at(d, 8), v) for d, v in zip(range(24, 30), [14.0, 14.2, 13.9, 13.4, 13.2, 13.0])]
    rows += [fx.weight(fx.at(24, 9), 4.5), fx.weight(fx.at(27, 9), 4.0)]
    out = rules.detect_weight_drop(_inputs(spark, rows))
    assert _details(out) == ["large weight changed by 0.8, from 14.1 to 13.3"]


def test_trimming_removes_outlier(spark):
    rows = [fx.weight(fx.at(d, 8), 14.4) for d in range(24, 29)] + [fx.weight(fx.at(28, 12), 12.5)]
    assert rules.detect_weight_drop(_inputs(spark, rows)).count() == 0


def test_tumbling_spike(spark):
    rows = [fx.weight(fx.at(30, h, m, s), 4.2) for h, m, s in [(8, 0, 0), (8, 30, 0), (9, 10, 0), (9, 59, 59)]]
    rows += [fx.weight(fx.at(30, h, m), 13.2) for h, m in [(9, 30), (9, 50), (10, 0), (10, 10)]]
    out = rules.detect_usage_spike(_inputs(spark, rows)).collect()
    assert [r["details"] for r in out] == ["over 2 hours, small used the litter box 4 times"]
    assert out[0]["evidence_ts"].replace(tzinfo=None) == dt.datetime(2024, 1, 30, 8, 0)


def test_rolling_spike_catches_straddling_burst(spark):
    rows = [fx.weight(fx.at(30, h, m), 13.2) for h, m in [(9, 30), (9, 50), (10, 0), (10, 10)]]
    out = rules.rolling_usage_spike(_inputs(spark, rows)).collect()
    assert [r["details"] for r in out] == ["over 2 hours, large used the litter box 4 times"]


@pytest.mark.parametrize(
    "per_day,alert",
    [
        ({27: 1, 28: 2, 29: 3}, True),
        ({27: 1, 28: 1, 29: 2}, False),
        ({24: 1, 29: 4}, True),
        ({28: 5}, False),
        ({28: 1, 29: 2}, True),  # slope 1 from numerator 1 over denominator 1
        ({27: 2, 29: 3}, False),  # slope exactly 0.5 over two days
    ],
)
def test_trend(spark, per_day, alert):
    rows = [fx.weight(fx.at(d, 8, i), 4.1) for d, n in per_day.items() for i in range(n)]
    out = rules.detect_usage_trend(_inputs(spark, rows)).count()
    assert out == (1 if alert else 0)


def test_duration_and_absence(spark):
    rows = []
    for d, dur in [(27, 60), (28, 70), (29, 80)]:
        rows += fx.session(fx.at(d, 8), dur)
    for h, dur in [(8, 120), (10, 90), (12, 40)]:
        rows += fx.session(fx.at(30, h), dur)
    inputs = _inputs(spark, rows)
    assert _details(rules.detect_duration_anomaly(inputs)) == [
        "small was in the litter box for an anomalous duration of 120 seconds",
        "small was in the litter box for an anomalous duration of 40 seconds",
    ]
    assert _details(rules.detect_absence(inputs)) == ["large was not seen using the litter box today"]


def test_no_events_alert_absence_for_every_cat(spark):
    inputs = _inputs(spark, [])
    assert len(_details(rules.detect_absence(inputs))) == 2
    assert rules.detect_weight_drop(inputs).count() == 0
    assert rules.hourly_alerts(inputs).count() == 0


def _sessions(spark, rows):
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    return sessions.session_history(events, DEFAULT_SETTINGS)


def test_session_edge_cases(spark):
    t = fx.at(20, 8)
    rows = [
        fx.status(fx.at(20, 7), "CLEAN_CYCLE_COMPLETE"),  # before the first detection: session 0
        fx.status(t, "CAT_DETECTED"),
        fx.status(t, "CAT_DETECTED"),  # a tie: one session, number rises by 2
        fx.status(t + dt.timedelta(seconds=100), "CLEAN_CYCLE_COMPLETE"),
        fx.status(t + dt.timedelta(seconds=300), "CLEAN_CYCLE_COMPLETE"),  # later completion ends it
    ]
    out = _sessions(spark, rows).collect()
    assert len(out) == 1
    assert out[0]["session_id"] == 2
    assert out[0]["session_duration"] == 300 - 480
    assert out[0]["value"] is None


def test_interleaved_devices_stay_apart(spark):
    t = fx.at(20, 8)
    rows = [
        fx.status(t, "CAT_DETECTED", device=1),
        fx.status(t + dt.timedelta(seconds=5), "CAT_DETECTED", device=2),
        fx.weight(t + dt.timedelta(seconds=10), 4.0, device=1),
        fx.status(t + dt.timedelta(seconds=600), "CLEAN_CYCLE_COMPLETE", device=1),
        fx.status(t + dt.timedelta(seconds=700), "CLEAN_CYCLE_COMPLETE", device=2),
    ]
    out = {r["device_id"]: r for r in _sessions(spark, rows).collect()}
    assert out[1]["session_duration"] == 120 and out[1]["value"] == 4.0
    assert out[2]["session_duration"] == 215 and out[2]["value"] is None


def test_session_numbering_crosses_hour_buckets(spark):
    rows = []
    for h in range(0, 30, 3):
        t = fx.at(20) + dt.timedelta(hours=h)
        rows += fx.session(t, 60)
    numbered = sessions.session_ids(parse.parse_events(fx.activity(spark, rows), fx.labels(spark)))
    ids = sorted({r["session_id"] for r in numbered.collect()})
    assert ids == list(range(1, 11))


def test_merge_keys(spark):
    a = fx.row(fx.at(20, 8), "text", "A", event_id=1)
    stored = fx.activity(spark, [a])
    fetched = fx.activity(
        spark,
        [
            fx.row(fx.at(20, 8), "text", "A", event_id=1, fetch=2),
            fx.row(fx.at(20, 8), "text", "B", event_id=2, fetch=2),
            fx.row(fx.at(20, 9), "text", "C", event_id=3, fetch=2),
            fx.row(fx.at(20, 9), "text", "C", event_id=3, fetch=2),
        ],
    )
    default = sorted(r["action"] for r in history.incremental_merge(stored, fetched).collect())
    assert default == ["A", "C", "C"]
    wider = history.incremental_merge(stored, fetched, keys=("household_id", "ts", "action"))
    assert sorted(r["action"] for r in wider.collect()) == ["A", "B", "C", "C"]
    assert history.incremental_merge(None, fetched).count() == 4


def test_history_replay_order_and_unlisted_fetches(spark):
    req = [
        (2, fx.HOUSEHOLD, fx.DEVICE, fx.at(21), fx.at(14), 1000, "ok"),
        (1, fx.HOUSEHOLD, fx.DEVICE, fx.at(22), fx.at(15), 1000, "ok"),
    ]
    rows = [
        fx.row(fx.at(20, 8), "text", "from-2", fetch=2),
        fx.row(fx.at(20, 8), "text", "from-1", fetch=1),
        fx.row(fx.at(20, 8), "text", "from-9", fetch=9),
        fx.row(fx.at(20, 9), "text", "only-9", fetch=9),
        fx.row(None, "text", "null-1", fetch=1),
        fx.row(None, "text", "null-2", fetch=2),
    ]
    merged = history.history_merge_all(fx.activity(spark, rows), fx.fetches(spark, req))
    assert sorted(r["action"] for r in merged.collect()) == ["from-2", "null-2", "only-9"]


def test_digest_text(spark):
    alerts = spark.createDataFrame(
        [
            (fx.HOUSEHOLD, AS_OF, "small", "upward_usage_trend_detection",
             "small has been using the litter box more over the past 6 days", None),
            (fx.HOUSEHOLD, AS_OF, "large", "missed_day_detection",
             "large was not seen using the litter box today", None),
            (fx.HOUSEHOLD, AS_OF, "large", "weight_trajectory_detection",
             "large weight changed by 0.8, from 14.1 to 13.3", None),
        ],
        "household_id long, date date, cat_name string, rule_triggered string, details string, evidence_ts timestamp",
    )
    out = digest.digest_outbox(alerts, fx.households(spark, prefix="Pet")).collect()
    assert len(out) == 1
    assert out[0]["subject"] == "Pet alert: large, small (3 total)"
    assert out[0]["body"] == (
        "large (2 alerts):\n"
        "  - weight_trajectory_detection: large weight changed by 0.8, from 14.1 to 13.3\n"
        "  - missed_day_detection: large was not seen using the litter box today\n"
        "\n"
        "small (1 alert):\n"
        "  - upward_usage_trend_detection: small has been using the litter box more over the past 6 days"
    )
    empty = alerts.filter(F.lit(False))
    assert digest.digest_outbox(empty, fx.households(spark)).count() == 0


def test_digest_defaults_and_empty_details(spark):
    alerts = spark.createDataFrame(
        [(fx.HOUSEHOLD, AS_OF, "small", "missed_day_detection", "", None)],
        "household_id long, date date, cat_name string, rule_triggered string, details string, evidence_ts timestamp",
    )
    out = digest.digest_outbox(alerts, fx.households(spark, prefix=None)).collect()[0]
    assert out["subject"] == "Pet alert: small (1 total)"
    assert out["body"] == "small (1 alert):\n  - missed_day_detection"


def test_keyed_merge_equals_window_merge(spark, data_root):
    import os

    from boxsense.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    a = history.history_merge_all(t.activity_log, t.fetches)
    b = history.history_merge_keyed(t.activity_log, t.fetches)
    assert sorted(tuple(str(x) for x in r) for r in a.collect()) == sorted(
        tuple(str(x) for x in r) for r in b.collect()
    )


def test_history_cap_split_path_equals_direct_path(spark, data_root):
    import os

    from boxsense.sources.tables import Tables

    activity = Tables(spark, os.path.join(data_root, "odd")).activity_log
    for n in (1, 37, 100):
        direct = history.history_cap(activity, n)
        split = history.history_cap(activity, n, splits=7)
        # Exact repeats may be kept in either copy; compare as bags of rows.
        a = sorted(tuple(str(x) for x in r) for r in direct.collect())
        b = sorted(tuple(str(x) for x in r) for r in split.collect())
        assert a == b
