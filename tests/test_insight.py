"""Threshold sweeps, causes of absence alerts, drawer forecasts and weight change points."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from boxsense.model import DEFAULT_SETTINGS, DRAWER_RESET_SCHEMA, RULE_DURATION, RULE_SPIKE, RULE_TREND, RULE_WEIGHT, RunDates
from boxsense.operators import insight, parse, rules
from boxsense.plans import catalog

from . import fixtures as fx

DAY = dt.date(2024, 1, 30)


def test_sweep_counts_the_rules_alerts(spark, sf001):
    span = RunDates(dt.date(2026, 10, 5), dt.date(2026, 10, 12))
    inputs = catalog.Fleet(spark, sf001).inputs(span)
    swept = {(r.rule_triggered, r.threshold): (r.alerts, r.households, r.cats) for r in insight.threshold_sweep(inputs).collect()}
    assert len(swept) == 16
    for rule, thresholds in insight.SWEEP.items():
        counts = [swept[rule, t] for t in thresholds]
        assert all(a >= b for x, y in zip(counts, counts[1:]) for a, b in zip(x, y))
    alerts = rules.daily_alerts(inputs).unionByName(rules.hourly_alerts(inputs)).collect()
    for rule, usual in ((RULE_WEIGHT, 0.5), (RULE_SPIKE, 3.0), (RULE_TREND, 0.5), (RULE_DURATION, 2.0)):
        mine = [r for r in alerts if r.rule_triggered == rule]
        assert swept[rule, usual] == (len(mine), len({r.household_id for r in mine}), len({(r.household_id, r.cat_name) for r in mine}))


def test_every_cause_of_an_absence(spark):
    """Made-up households: each has one cat without a visit, for another reason."""
    band = lambda n, home, name, avg, width, rank: (n, home, name, avg, width, rank, fx.at(1))
    profiles = [
        band(10, 2, "unbanded", 4.0, None, 0), band(11, 2, "unbanded", None, 1.0, 1), band(12, 2, "seen", 9.0, 1.0, 2),
        band(13, 3, "silent", 4.0, 1.0, 0),
        band(14, 4, "hidden", 4.0, 1.0, 0), band(15, 4, "hidden", 4.1, 1.0, 1), band(16, 4, "winner", 4.0, 0.5, 2),
        band(17, 5, "outgrown", 4.0, 1.0, 0),
        band(18, 6, "away", 4.0, 1.0, 0), band(19, 6, "other", 9.0, 1.0, 1),
    ]
    rows = [fx.weight(fx.at(30, 8), 9.0, household=2), fx.weight(fx.at(30, 9), 4.0, household=4), fx.weight(fx.at(30, 9), 4.0, household=4)]
    rows += [fx.weight(fx.at(29, 8), 4.0, household=3), fx.weight(fx.at(30, 8), 5.5, household=5), fx.text(fx.at(30, 8), "Pet Weight Recorded: n/a", household=5)]
    rows += [fx.weight(fx.at(30, 8), 9.0, household=6), fx.status(fx.at(30, 8), "READY", household=6)]
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    inputs = rules.RuleInputs(events, fx.profiles(spark, profiles).filter("household_id > 1"), RunDates.single(DAY), DEFAULT_SETTINGS)
    found = {r.cat_name: (r.household_events, r.own_band_readings, r.unmatched_readings, r.cause) for r in insight.absence_causes(inputs).collect()}
    assert found == {
        "unbanded": (1, 0, 0, "no_band"),
        "silent": (0, 0, 0, "no_data"),
        "hidden": (2, 2, 0, "other_cat"),
        "outgrown": (2, 0, 1, "out_of_band"),
        "away": (2, 0, 0, "not_seen"),
    }


def test_drawer_forecast(spark):
    count = lambda device, day, hour, n: fx.text(fx.at(day, hour), f"Clean Cycles: {n}", device=device)
    rows = [
        count(1, 9, 0, 100), count(1, 10, 0, 105), count(1, 12, 0, 125), count(1, 11, 0, 115), count(1, 12, 0, 124),
        count(2, 12, 0, 50), count(2, 13, 0, 60),
        count(3, 12, 0, 50), count(3, 13, 0, 40),
        count(5, 9, 0, 1), count(6, 11, 0, 1), count(6, 12, 0, 2), count(7, 9, 0, 1), count(7, 12, 0, 9), count(8, 12, 0, "unknown"),
    ]
    resets = [
        (1, 1, 1, fx.at(8), 10, "app"), (2, 1, 1, fx.at(10), 30, "app"), (3, 1, 1, fx.at(10), 40, "app"),
        (4, 1, 2, fx.at(10), 20, "app"), (5, 1, 3, fx.at(10), 20, "app"), (6, 1, 4, fx.at(10), 20, "app"), (7, 1, 5, fx.at(10), 20, "app"),
        (8, 1, 6, fx.at(10), 2_000_000_000, "app"), (9, 1, 7, fx.at(10), None, "app"), (10, 1, 8, fx.at(10), 5, "app"),
    ]
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    found = {r.device_id: (r.capacity_cycles, r.cycles_used, r.full_date) for r in insight.drawer_forecast(events, spark.createDataFrame(resets, DRAWER_RESET_SCHEMA)).collect()}
    day = lambda n: dt.date(2024, 1, n)
    assert found == {
        1: (40, 20.0, day(14)),  # 20 cycles in 2 days since the later of two resets at once
        2: (20, 10.0, day(16)),  # no reading before the reset: the first one counts
        3: (20, -10.0, None),  # the counter ran backwards
        4: (20, None, None),  # no readings
        5: (20, 0.0, None),  # none since the reset
        6: (2_000_000_000, 1.0, None),  # after the last date there is
        7: (None, 8.0, None),
        8: (5, None, None),
    }


def _changes_by_the_book(weights):
    """One direction at a time, each sum worked out anew from where the level was set."""
    out, begin, level = [], 6, sum(weights[:6]) / 6
    while begin < len(weights):
        hits = []
        for name, sign in (("loss", -1), ("gain", 1)):
            total, zero = 0.0, begin
            for i in range(begin, len(weights)):
                total = max(0.0, total + sign * (weights[i] - level) - 0.25)
                if total == 0:
                    zero = i + 1
                if total > 1:
                    hits.append((i, name, zero))
                    break
        if not hits:
            break
        i, name, zero = min(hits)
        after = sum(weights[zero : i + 1]) / (i + 1 - zero)
        out.append((name, zero, i, level, after))
        begin, level = i + 1, after
    return out


def test_change_points(spark):
    rng = random.Random(5)
    for _ in range(200):
        drift = rng.choice([0, -0.05, 0.1, -0.3])
        weights = [10 + drift * i + rng.gauss(0, 0.3) for i in range(rng.randrange(0, 60))]
        assert list(insight.change_points(list(range(len(weights))), weights)) == (_changes_by_the_book(weights) if len(weights) > 6 else [])

    # Twelve steady days, then a tenth of a pound a day is lost; the loss is found within eight days.
    start = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)
    rows = [(1, name, start + dt.timedelta(days=d, hours=h), 10 - loss * max(0, d - 11) + h / 100) for name, loss in (("steady", 0), ("losing", 0.1)) for d in range(20) for h in (-1, 0, 1)]
    visits = spark.createDataFrame(rows, "household_id long, cat_name string, ts timestamp, value double")
    found = insight.weight_change_points(visits).collect()
    assert [(r.cat_name, r.direction) for r in found] == [("losing", "loss")]
    assert dt.date(2024, 1, 13) <= found[0].started_on < found[0].found_on <= dt.date(2024, 1, 20) and found[0].level_before == 10
    assert insight.weight_change_points(visits.filter(F.lit(False))).count() == 0
