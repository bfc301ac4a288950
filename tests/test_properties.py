"""Properties of the suites: independent of partitioning, of other households
and of rows after the evaluation day; merging is idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxsense.functions.timecols import utc_instant
from boxsense.model import DEFAULT_SETTINGS, RunDates
from boxsense.operators import history, parse, rules
from boxsense.plans import catalog
from boxsense.sources.tables import Tables

DAY = catalog.REPORT_DATE


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def _suites(spark, tables, activity):
    events = parse.parse_events(history.history_merge_all(activity, tables.fetches), tables.status_labels)
    inputs = rules.RuleInputs(events, tables.cat_profiles, RunDates.single(DAY), DEFAULT_SETTINGS)
    return rules.daily_alerts(inputs).unionByName(rules.hourly_alerts(inputs))


def test_partition_count_does_not_matter(spark, sf001):
    t = Tables(spark, sf001)
    before = _bag(_suites(spark, t, t.activity_log))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _bag(_suites(spark, t, t.activity_log.repartition(5)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_other_households_do_not_matter(spark, sf001):
    t = Tables(spark, sf001)
    everyone = _suites(spark, t, t.activity_log)
    dropped = t.activity_log.agg(F.min("household_id")).first()[0]
    without = _suites(spark, t, t.activity_log.filter(F.col("household_id") != dropped))
    keep = F.col("household_id") != dropped
    assert _bag(everyone.filter(keep)) == _bag(without.filter(keep))


def test_rows_after_the_day_do_not_matter(spark, sf001):
    t = Tables(spark, sf001)
    cut = F.lit(utc_instant(DAY, 1))
    upto = t.activity_log.filter(F.col("ts").isNull() | (F.col("ts") < cut))
    assert _bag(_suites(spark, t, t.activity_log)) == _bag(_suites(spark, t, upto))


def test_merging_twice_equals_merging_once(spark, sf001):
    stored, fetched = catalog._split_at_cut(spark, sf001, catalog.MERGE_CUT)
    once = history.incremental_merge(stored, fetched)
    twice = history.incremental_merge(once, fetched)
    assert _bag(once) == _bag(twice)


def test_replay_of_a_past_day_ignores_later_rows(spark, sf001):
    t = Tables(spark, sf001)
    day = dt.date(2026, 9, 30)
    events = parse.parse_events(history.history_merge_all(t.activity_log, t.fetches), t.status_labels)
    cut_events = events.filter(F.col("ts") < F.lit(utc_instant(day, 1)))
    span = RunDates.single(day)
    full = rules.daily_alerts(rules.RuleInputs(events, t.cat_profiles, span, DEFAULT_SETTINGS))
    cut = rules.daily_alerts(rules.RuleInputs(cut_events, t.cat_profiles, span, DEFAULT_SETTINGS))
    assert _bag(full) == _bag(cut)
