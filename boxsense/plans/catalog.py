"""Ready-made reports over a folder of fleet tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(`activity_log`, `fetches`, `cat_profiles`, ...) and returns a lazy DataFrame; those that
run several suites first write the events that these share.
Rule reports evaluate the date `as_of` (default `REPORT_DATE`), replays every
date of a span; all of them read the whole tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import utc_instant
from ..model import (
    ACTIVITY_COLUMNS,
    ALERT_COLUMNS,
    DEFAULT_SETTINGS,
    EVENT_COLUMNS,
    RunDates,
    Settings,
)
from ..operators import attribution, estimates, history, insight, parse, rules, series, sessions
from ..operators import fleet as fleet_ops
from ..operators import digest as digests
from ..operators.runs import expand_runs
from ..sources import store
from ..sources.tables import Tables
from ..sources.workspace import fresh_run_dir

# Evaluation date of the packaged single-day reports, and the replay span
# (the first date with a full lookback through the last day of the data).
REPORT_DATE = dt.date(2026, 10, 12)
REPLAY_FIRST = dt.date(2026, 9, 13)
REPLAY_LAST = dt.date(2026, 10, 18)
# Cut between the stored history and the newly fetched batch in the merge reports.
MERGE_CUT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
CAP_RECORDS = 100


class Fleet:
    """The history and parsed events of one table folder, built lazily.

    `merge` picks how the history is decided: "window" (one shuffle of the rows
    by household and timestamp) or "keyed" (a narrow aggregate of the keys, then
    a semi-join that only ships the rows a report reads). The first is faster
    when reports read most rows; the second when rows are wide and reports read
    a slice, such as only weights. With `stored`, the path of a persisted history,
    that is read instead and no fetch is looked at.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        cfg: Settings = DEFAULT_SETTINGS,
        merge: str = "window",
        stored: str | None = None,
    ):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.cfg = cfg
        self.merge = merge
        self.stored = stored

    def history(self) -> DataFrame:
        if self.stored is not None:
            return store.read_history(self.spark, self.stored)
        if self.merge == "keyed":
            return history.history_merge_keyed(self.tables.activity_log, self.tables.fetches)
        return history.history_merge_all(self.tables.activity_log, self.tables.fetches)

    def events(self, keep=()) -> DataFrame:
        return parse.parse_events(self.history(), self.tables.status_labels, keep)

    def events_until(self, as_of: dt.date) -> DataFrame:
        return self.events().filter(F.col("ts") < F.lit(utc_instant(as_of, 1)))

    def inputs(self, dates: RunDates, known: bool = False) -> rules.RuleInputs:
        events = self.events(keep=("logged_at",) if known else ())
        return rules.RuleInputs(events, self.tables.cat_profiles, dates, self.cfg, "logged_at" if known else None)

    def stored_inputs(self, dates: RunDates) -> rules.RuleInputs:
        """Inputs for several suites over the same dates: the events that rules read are
        derived from the history once and written to a table of this run."""
        read = sessions.session_input(self.events(), dates, self.cfg).drop("raw")
        path = os.path.join(fresh_run_dir(self.spark, "rule-events"), "events")
        read.write.parquet(path)
        events = self.spark.read.schema(read.schema).parquet(path)
        return rules.RuleInputs(events, self.tables.cat_profiles, dates, self.cfg)

    def visits_on(self, as_of: dt.date) -> DataFrame:
        """Attributed visits copied for the run date `as_of` (its lookback and day)."""
        visits = attribution.attribute_visits(self.events(), self.tables.cat_profiles)
        return expand_runs(visits, RunDates.single(as_of), 0, self.cfg.lookback_days)

    def sessions_on(self, as_of: dt.date) -> DataFrame:
        return sessions.session_rollup_by_run(self.events(), RunDates.single(as_of), self.cfg)


def _drop_run(df: DataFrame) -> DataFrame:
    return df.drop("as_of")


# --- scans and history -------------------------------------------------------


def activity_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported activity of all households, every row as delivered."""
    return Tables(spark, tables_dir).activity_log


def history_cap(spark: SparkSession, tables_dir: str, n: int = CAP_RECORDS) -> DataFrame:
    """The newest `n` records of each device, as a capped fetch returns them."""
    return history.history_cap(Tables(spark, tables_dir).activity_log, n)


def history_merge_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch replayed in request order into each household's history."""
    return Fleet(spark, tables_dir).history()


def _split_at_cut(spark: SparkSession, tables_dir: str, cut: dt.datetime):
    t = Tables(spark, tables_dir)
    fetches = t.fetches
    before = fetches.filter(F.col("requested_at") < F.lit(cut))
    after = fetches.filter(F.col("requested_at") >= F.lit(cut)).select("fetch_id")
    activity = t.activity_log
    stored_rows = activity.join(before.select("fetch_id"), "fetch_id", "left_semi").select(*ACTIVITY_COLUMNS)
    stored = history.history_merge_all(stored_rows, before)
    fetched = activity.join(after, "fetch_id", "left_semi").select(*ACTIVITY_COLUMNS)
    return stored, fetched


def incremental_merge(spark: SparkSession, tables_dir: str, cut: dt.datetime = MERGE_CUT) -> DataFrame:
    """History of fetches before `cut` merged with the batch fetched from `cut` on."""
    stored, fetched = _split_at_cut(spark, tables_dir, cut)
    return history.incremental_merge(stored, fetched)


def event_dedup_by_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per device event with its delivery counts."""
    return history.event_dedup_by_identity(Tables(spark, tables_dir).activity_log)


# --- parsing -------------------------------------------------------------------


def _raw_and_labels(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.activity_log, t.status_labels


def status_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled status events of the exported activity."""
    return parse.status_normalize(*_raw_and_labels(spark, tables_dir))


def weight_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight events of the exported activity, in pounds."""
    return parse.weight_extract(*_raw_and_labels(spark, tables_dir))


def cycle_count_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-cycle counter events of the exported activity."""
    return parse.cycle_count_extract(*_raw_and_labels(spark, tables_dir))


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table of the exported activity."""
    return parse.parse_events(*_raw_and_labels(spark, tables_dir))


def calendar_slice(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, lo: int = 6, hi: int | None = 3
) -> DataFrame:
    """History events with D-lo <= ts <= D-hi (or ts >= D-lo, cut at D+1, without hi)."""
    ts = F.col("ts")
    cond = ts >= F.lit(utc_instant(as_of, -lo))
    if hi is None:
        cond = cond & (ts < F.lit(utc_instant(as_of, 1)))
    else:
        cond = cond & (ts <= F.lit(utc_instant(as_of, -hi)))
    return Fleet(spark, tables_dir).events().filter(cond).select(*EVENT_COLUMNS)


# --- attribution and per-cat statistics -----------------------------------------


def attribute_visits(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Weight readings up to the end of `as_of`, named with their cat."""
    fleet = Fleet(spark, tables_dir)
    visits = attribution.attribute_visits(fleet.events_until(as_of), fleet.tables.cat_profiles)
    return visits.select("household_id", "device_id", "event_id", "ts", "value", "cat_name")


def weight_stats(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Mean and sample deviation of each cat's weight over the lookback."""
    fleet = Fleet(spark, tables_dir)
    return _drop_run(series.weight_stats(fleet.visits_on(as_of), fleet.cfg))


def trim_outliers(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """All readings up to `as_of` within k deviations of their cat's lookback mean."""
    fleet = Fleet(spark, tables_dir)
    stats = series.weight_stats(fleet.visits_on(as_of), fleet.cfg)
    visits = attribution.attribute_visits(fleet.events_until(as_of), fleet.tables.cat_profiles)
    trimmed = series.trim_outliers(visits.withColumn("as_of", F.lit(as_of)), stats, fleet.cfg)
    return trimmed.select("household_id", "device_id", "event_id", "ts", "value", "cat_name")


def _trimmed(fleet: Fleet, as_of: dt.date) -> DataFrame:
    visits = fleet.visits_on(as_of)
    return series.trim_outliers(visits, series.weight_stats(visits, fleet.cfg), fleet.cfg)


def period_averages(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Exact half-up mean trimmed weight per cat in the earlier and later period."""
    fleet = Fleet(spark, tables_dir)
    out = series.period_averages(_trimmed(fleet, as_of), fleet.cfg)
    return out.select("household_id", "cat_name", "period", "average_weight", "n_readings")


def compare_periods(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each cat's past and current average weight and their difference."""
    fleet = Fleet(spark, tables_dir)
    out = series.compare_periods(_trimmed(fleet, as_of), fleet.cfg)
    return out.select("household_id", "cat_name", "past_average", "current_average", "difference")


def window_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each cat's visits on `as_of` per tumbling two-hour window."""
    fleet = Fleet(spark, tables_dir)
    return _drop_run(series.window_counts(fleet.visits_on(as_of), fleet.cfg))


def daily_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each cat's visits per UTC day over the lookback, with the day index."""
    fleet = Fleet(spark, tables_dir)
    out = series.daily_counts(fleet.visits_on(as_of), fleet.cfg)
    return out.select("household_id", "cat_name", "visit_date", F.col("day_index").cast("int"), "daily_count")


def usage_slope(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Least-squares slope of each cat's daily visit count over the lookback."""
    fleet = Fleet(spark, tables_dir)
    out = series.usage_slope(series.daily_counts(fleet.visits_on(as_of), fleet.cfg))
    return out.select("household_id", "cat_name", "n_days", "slope")


def seen_today(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Cats with at least one attributed visit on `as_of`."""
    fleet = Fleet(spark, tables_dir)
    return _drop_run(series.seen_today(fleet.visits_on(as_of)))


# --- sessions -----------------------------------------------------------------


def session_ids(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Events of [D-L, D+1) numbered by the visit session they belong to."""
    fleet = Fleet(spark, tables_dir)
    ts = F.col("ts")
    window = fleet.events().filter(
        (ts >= F.lit(utc_instant(as_of, -fleet.cfg.lookback_days))) & (ts < F.lit(utc_instant(as_of, 1)))
    )
    numbered = sessions.session_ids(window)
    return numbered.select(
        "household_id", "device_id", "event_id", "ts", "event_type", "value", "session_id"
    )


def session_rollup(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One row per complete session of the lookback window."""
    fleet = Fleet(spark, tables_dir)
    return _drop_run(fleet.sessions_on(as_of))


def attribute_sessions(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Complete sessions of the lookback named by their first weight."""
    fleet = Fleet(spark, tables_dir)
    return _drop_run(attribution.attribute_sessions(fleet.sessions_on(as_of), fleet.tables.cat_profiles))


def _attributed_sessions(fleet: Fleet, as_of: dt.date) -> DataFrame:
    return attribution.attribute_sessions(fleet.sessions_on(as_of), fleet.tables.cat_profiles)


def duration_baseline(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Mean and sample deviation of each cat's session duration before `as_of`."""
    fleet = Fleet(spark, tables_dir)
    return _drop_run(sessions.duration_baseline(_attributed_sessions(fleet, as_of)))


def score_durations(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Today's sessions scored against their cat's duration baseline."""
    fleet = Fleet(spark, tables_dir)
    s = _attributed_sessions(fleet, as_of)
    scored = sessions.score_durations(s, sessions.duration_baseline(s))
    return scored.select(
        "household_id", "device_id", "session_id", "cat_name", "start_time",
        "session_duration", "mean_duration", "stddev_duration", "z_score",
    )


def session_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed sessions over every device's whole history."""
    named = _session_history(Fleet(spark, tables_dir))
    return named.select(
        "household_id", "device_id", "start_time", "end_time", "value", "session_duration", "cat_name"
    )


# --- rules and suites ----------------------------------------------------------


def _one_day(spark, tables_dir, as_of) -> rules.RuleInputs:
    return Fleet(spark, tables_dir).inputs(RunDates.single(as_of))


def detect_weight_drop(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Weight-drop alerts of `as_of`."""
    return rules.detect_weight_drop(_one_day(spark, tables_dir, as_of))


def whole_day_weight_drop(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Weight-drop alerts of `as_of` with half-open whole-day periods."""
    return rules.detect_weight_drop(_one_day(spark, tables_dir, as_of), whole_days=True)


def detect_usage_spike(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Spike alerts of `as_of` on tumbling two-hour windows."""
    return rules.detect_usage_spike(_one_day(spark, tables_dir, as_of))


def rolling_usage_spike(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Spike alerts of `as_of` on a rolling two-hour window."""
    return rules.rolling_usage_spike(_one_day(spark, tables_dir, as_of))


def detect_usage_trend(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Rising-usage alerts of `as_of`."""
    return rules.detect_usage_trend(_one_day(spark, tables_dir, as_of))


def detect_absence(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Missed-day alerts of `as_of`."""
    return rules.detect_absence(_one_day(spark, tables_dir, as_of))


def detect_duration_anomaly(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Unusual visit-length alerts of `as_of`."""
    return rules.detect_duration_anomaly(_one_day(spark, tables_dir, as_of))


def daily_alerts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The daily suite of `as_of`."""
    return rules.daily_alerts(_one_day(spark, tables_dir, as_of))


def hourly_alerts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The hourly suite of `as_of`."""
    return rules.hourly_alerts(_one_day(spark, tables_dir, as_of))


# --- digests -------------------------------------------------------------------


def digest_body(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Digest texts of the daily alerts of `as_of`."""
    return digests.digest_body(daily_alerts(spark, tables_dir, as_of))


def digest_subject(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Digest subject lines of the daily alerts of `as_of`."""
    t = Tables(spark, tables_dir)
    return digests.digest_subject(daily_alerts(spark, tables_dir, as_of), t.households)


def replay_span() -> RunDates:
    return RunDates(REPLAY_FIRST, REPLAY_LAST)


def alert_replay(spark: SparkSession, tables_dir: str, dates: RunDates | None = None) -> DataFrame:
    """The daily suite for every date of the span, computed in one plan."""
    return rules.daily_alerts(Fleet(spark, tables_dir).inputs(dates or replay_span()))


def hourly_replay(spark: SparkSession, tables_dir: str, dates: RunDates | None = None) -> DataFrame:
    """The hourly suite for every date of the span, computed in one plan."""
    return rules.hourly_alerts(Fleet(spark, tables_dir).inputs(dates or replay_span()))


def alert_threshold_sweep(spark: SparkSession, tables_dir: str, dates: RunDates | None = None) -> DataFrame:
    """Alerts, households and cats each rule would report over the replay span for several thresholds."""
    return insight.threshold_sweep(Fleet(spark, tables_dir).stored_inputs(dates or replay_span()))


def absence_alert_causes(spark: SparkSession, tables_dir: str, dates: RunDates | None = None) -> DataFrame:
    """Every absence alert of the replay span with its most likely cause."""
    return insight.absence_causes(Fleet(spark, tables_dir).inputs(dates or replay_span()))


def drawer_full_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The date each box's waste drawer fills, as known at the end of `as_of`."""
    fleet = Fleet(spark, tables_dir)
    resets = fleet.tables.drawer_resets.filter(F.col("reset_at") < F.lit(utc_instant(as_of, 1)))
    return insight.drawer_forecast(fleet.events_until(as_of), resets)


def weight_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each cat's weight began to shift, over the whole history."""
    return insight.weight_change_points(_all_visits(Fleet(spark, tables_dir)))


def cat_profile_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cat profiles suggested by each household's weight readings over the whole history."""
    fleet = Fleet(spark, tables_dir)
    return insight.profile_suggestions(fleet.events(), fleet.tables.cat_profiles)


def alert_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct alerts of the daily and hourly replays with their multiplicity."""
    inputs = Fleet(spark, tables_dir).stored_inputs(replay_span())
    both = rules.daily_alerts(inputs).unionByName(rules.hourly_alerts(inputs))
    return both.groupBy(*ALERT_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))


def fleet_alert_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per rule and date across the fleet, with households and cats affected."""
    alerts = alert_replay(spark, tables_dir)
    return alerts.groupBy("date", "rule_triggered").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("household_id").alias("households"),
        F.count_distinct("household_id", "cat_name").alias("cats"),
    )


def late_alert_changes(spark: SparkSession, tables_dir: str, dates: RunDates | None = None) -> DataFrame:
    """Daily alerts that change per replayed date once late-arriving rows are included.

    Both replays read the same parsed events (with logged_at), so the history
    is derived once; the as-known replay only lets a visit reach runs on or
    after the day it was logged. The bag difference is a signed count per
    distinct alert, expanded back to one row per surplus copy.
    """
    fleet = Fleet(spark, tables_dir)
    span = dates or replay_span()
    events = fleet.events(keep=("logged_at",))
    profiles = fleet.tables.cat_profiles
    final = rules.daily_alerts(rules.RuleInputs(events, profiles, span, fleet.cfg))
    known = rules.daily_alerts(rules.RuleInputs(events, profiles, span, fleet.cfg, "logged_at"))
    signed = final.withColumn("_side", F.lit(1)).unionByName(known.withColumn("_side", F.lit(-1)))
    counted = signed.groupBy(*ALERT_COLUMNS).agg(F.sum("_side").alias("_net"))
    changes = counted.filter(F.col("_net") != 0).withColumn(
        "change", F.when(F.col("_net") > 0, F.lit("added_late")).otherwise(F.lit("withdrawn_late"))
    )
    return changes.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs(F.col("_net"))))).select(
        *ALERT_COLUMNS, "change"
    )


# --- fleet monitoring -----------------------------------------------------------


def device_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per device, day and event type over the whole history."""
    return fleet_ops.device_status_daily(Fleet(spark, tables_dir).events())


def device_fault_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault statuses per device and day, flagged when a box needs attention."""
    return fleet_ops.device_fault_daily(Fleet(spark, tables_dir).events())


def clean_cycle_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cleaning-cycle counter figures per device."""
    return fleet_ops.clean_cycle_daily(Fleet(spark, tables_dir).events())


def fetch_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of device time no successful fetch covered."""
    return fleet_ops.fetch_coverage_gaps(Tables(spark, tables_dir).fetches)


def fetch_cap_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that returned as many records as their cap."""
    t = Tables(spark, tables_dir)
    return fleet_ops.fetch_cap_hits(t.fetches, t.activity_log)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays of distinct device events per household and day."""
    deduped = history.event_dedup_by_identity(Tables(spark, tables_dir).activity_log)
    return fleet_ops.late_event_report(deduped)


def _all_visits(fleet: Fleet) -> DataFrame:
    return attribution.attribute_visits(fleet.events(), fleet.tables.cat_profiles)


def absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days without a visit, per configured cat."""
    fleet = Fleet(spark, tables_dir)
    return fleet_ops.absence_streaks(fleet.events(), _all_visits(fleet), fleet.tables.cat_profiles)


def _session_history(fleet: Fleet) -> DataFrame:
    rolled = sessions.session_history(fleet.events(), fleet.cfg)
    return attribution.attribute_sessions(rolled, fleet.tables.cat_profiles)


def cat_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per cat and day: visits, weights and sessions."""
    fleet = Fleet(spark, tables_dir)
    return fleet_ops.cat_daily_summary(_all_visits(fleet), _session_history(fleet))


def unattributed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight readings per household and day that fall in no band."""
    fleet = Fleet(spark, tables_dir)
    return fleet_ops.unattributed_weights(fleet.events(), fleet.tables.cat_profiles)


def profile_band_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a household's profiles with overlapping bands."""
    return fleet_ops.profile_band_overlaps(Tables(spark, tables_dir).cat_profiles)


def profile_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with problems the rules cannot handle as intended."""
    t = Tables(spark, tables_dir)
    return fleet_ops.profile_quality_check(t.cat_profiles, t.households)


# --- estimates and models --------------------------------------------------------


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weight percentiles of each cat over the whole history."""
    return estimates.approx_weight_quantiles(_all_visits(Fleet(spark, tables_dir)))


def approx_active_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices and households reporting per day."""
    return estimates.approx_active_devices_daily(Tables(spark, tables_dir).activity_log)


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fleet-wide session duration percentiles per day."""
    return estimates.approx_duration_percentiles(_session_history(Fleet(spark, tables_dir)))


def weight_band_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cat weight centres refitted per household by one-dimensional k-means."""
    fleet = Fleet(spark, tables_dir)
    readings = attribution.weight_events(fleet.events())
    return estimates.weight_band_fit(spark, readings, fleet.tables.cat_profiles)


def tag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of band attribution with owners' visit tags."""
    fleet = Fleet(spark, tables_dir)
    return estimates.tag_agreement(fleet.tables.visit_tags, _session_history(fleet))


def visit_cat_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged sessions labelled by a classifier learned from owners' tags."""
    fleet = Fleet(spark, tables_dir)
    rolled = sessions.session_history(fleet.events(), fleet.cfg)
    named = attribution.attribute_values(rolled, fleet.tables.cat_profiles, how="left")
    return estimates.visit_cat_classifier(fleet.tables.visit_tags, named)


def weight_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cat's mean weight forecast a week ahead."""
    return estimates.weight_forecast(_all_visits(Fleet(spark, tables_dir)))


def duration_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions scored against a learned per-cat duration model."""
    return estimates.duration_anomaly_model(_session_history(Fleet(spark, tables_dir)))
