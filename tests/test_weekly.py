"""Weekly cat reports and cat profiles suggested by weights."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import tempfile

import numpy as np
import pytest

from boxsense.model import DEFAULT_SETTINGS
from boxsense.operators import insight, parse
from boxsense.plans import jobs

from . import fixtures as fx

SUNDAY = dt.date(2024, 1, 28)


def test_weekly_report_counts_both_weeks_and_reruns_replace_one(spark):
    # Made-up readings: five on the last day, one at the first instant of each week, one too early, one too late.
    rows = [fx.weight(fx.at(28, 8 + i), 4.0 + i / 10) for i in range(5)]
    rows += [fx.weight(fx.at(22), 4.0), fx.weight(fx.at(21, 23, 59, 59), 4.4), fx.weight(fx.at(15), 4.2), fx.weight(fx.at(14, 23), 4.0), fx.weight(fx.at(29), 4.0)]
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    profiles = fx.profiles(spark, [(3, fx.HOUSEHOLD, "large", 20.0, 1.0, 2, fx.at(1))])
    path = os.path.join(tempfile.mkdtemp(prefix="boxsense-weekly-"), "cats")
    run = lambda day: {r.cat_name: r for r in jobs.weekly_report_run(spark, events, profiles, day, DEFAULT_SETTINGS, path).collect()}
    found = run(SUNDAY)
    small, large = found["small"], found["large"]
    assert len(found) == 2 and small.week_end == SUNDAY
    assert (small.visits, small.visits_before, small.days_unseen, small.busy_days) == (6, 2, 5, 1)
    assert small.mean_weight == pytest.approx(25.0 / 6) and small.mean_weight_before == pytest.approx(4.3)
    assert (large.visits, large.mean_weight, large.days_unseen, large.busy_days, large.alerts) == (0, None, 7, 0, 7)
    # The five quiet days of the small cat; its other alerts come from the same rules.
    assert small.alerts >= 5
    run(SUNDAY - dt.timedelta(7))
    assert run(SUNDAY) == found
    assert spark.read.parquet(path).count() == 4


def cheapest(values: list[float]) -> float:
    """The smallest cost over every cut of the sorted values that keeps equal ones together."""
    values = sorted(values)
    places = [i for i in range(1, len(values)) if values[i] != values[i - 1]]
    costs = []
    for k in range(len(places) + 1):
        for cuts in itertools.combinations(places, k):
            groups = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
            costs.append(sum(np.var(g) * len(g) for g in groups) / len(values) + insight.GROUP_COST * len(groups))
    return min(costs)


@pytest.mark.parametrize("seed", range(30))
def test_weight_groups_cost_no_more_than_any_cut(seed):
    rng = random.Random(seed)
    drawn = [round(rng.choice((4, 5, 9)) + rng.gauss(0, 0.5), 1) for _ in range(rng.randint(1, 11))]
    values, counts = np.unique(drawn, return_counts=True)
    groups = insight.weight_groups(values, counts)
    assert [i for a, b in groups for i in range(a, b)] == list(range(len(values)))
    spread = sum(np.var(np.repeat(values[a:b], counts[a:b])) * counts[a:b].sum() for a, b in groups)
    assert spread / len(drawn) + insight.GROUP_COST * len(groups) == pytest.approx(cheapest(drawn))


def test_profile_suggestions(spark):
    # Made-up readings of two cats and one misreading; household 2 has no profile and one reading.
    rows = [fx.weight(fx.at(1, 1, i), w) for i, w in enumerate([4.0, 4.2] * 10 + [10.0, 12.0] * 10 + [25.0])]
    rows += [fx.weight(fx.at(1, 1), 7.0, household=2), fx.text(fx.at(1, 2), "Pet Weight Recorded: n/a", household=3)]
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    insight_rows = insight.profile_suggestions(events, fx.profiles(spark)).orderBy("household_id", "cat_no").collect()
    found = [(r.household_id, r.cat_no, round(r.avg_weight, 6), r.weight_range, r.readings, r.known) for r in insight_rows]
    assert found == [(1, 1, 4.1, 0.5, 20, True), (1, 2, 10.0, 0.5, 10, False), (1, 3, 12.0, 0.5, 10, False), (2, 1, 7.0, 0.5, 1, False)]
