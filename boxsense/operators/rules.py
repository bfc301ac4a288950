"""The five health rules and the two suites, as lazy plans over run dates.

Each rule returns alert rows (household_id, date, cat_name, rule_triggered,
details, evidence_ts); `date` is the run date. Nothing is collected: alert text
is built with column expressions, so a suite is one plan from scan to alerts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import hundredths_text
from ..model import (
    ALERT_COLUMNS,
    RULE_ABSENCE,
    RULE_DURATION,
    RULE_ROLLING_SPIKE,
    RULE_SPIKE,
    RULE_TREND,
    RULE_WEIGHT,
    RunDates,
    Settings,
)
from . import series
from .attribution import attribute_sessions, attribute_visits
from .runs import expand_runs, run_dates_frame
from .sessions import (
    duration_baseline,
    score_durations,
    session_input,
    session_rollup_by_run,
    with_device_delays,
)


def _alerts(df: DataFrame, rule: str, details, evidence=None) -> DataFrame:
    """Alert rows of the hits; a `run` column, the run within the day, is carried along."""
    return df.select(
        "household_id",
        F.col("as_of").alias("date"),
        "cat_name",
        F.lit(rule).alias("rule_triggered"),
        details.alias("details"),
        (evidence if evidence is not None else F.lit(None).cast("timestamp")).alias("evidence_ts"),
        *(["run"] if "run" in df.columns else []),
    )


@dataclass
class RuleInputs:
    """Parsed events, profiles, run dates and settings of one rule run.

    With `keep`, the attributed visits and sessions are persisted on first use,
    so the rules of a suite read them once instead of re-deriving them from the
    history per rule; `release()` frees them after the run has written. With
    `devices`, durations are net of each device's own cycle delay.
    """

    events: DataFrame
    profiles: DataFrame
    dates: RunDates
    cfg: Settings
    known_col: str | None = None
    keep: bool = False
    devices: DataFrame | None = None
    _made: dict = field(default_factory=dict, repr=False)

    def _hold(self, name: str, build) -> DataFrame:
        if name not in self._made:
            df = build()
            self._made[name] = df.persist(StorageLevel.MEMORY_AND_DISK) if self.keep else df
        return self._made[name]

    def visits(self) -> DataFrame:
        """Attributed visits, copied to every run date whose lookback holds them."""

        def build():
            visits = attribute_visits(self.events, self.profiles)
            return expand_runs(visits, self.dates, 0, self.cfg.lookback_days, known_col=self.known_col)

        return self._hold("visits", build)

    def sessions(self) -> DataFrame:
        """Attributed sessions of every run date.

        Session numbering reads its input twice (per-hour totals, then the
        numbering itself); when kept, that input is persisted so the history
        behind it is derived once.
        """

        def build():
            relevant = self._hold("session_events", lambda: session_input(self.events, self.dates, self.cfg))
            rolled = session_rollup_by_run(relevant, self.dates, self.cfg)
            if self.devices is not None:
                rolled = with_device_delays(rolled, self.devices, self.cfg)
            return attribute_sessions(rolled, self.profiles)

        return self._hold("sessions", build)

    def release(self) -> None:
        if self.keep:
            for df in self._made.values():
                df.unpersist()
        self._made.clear()


def weight_drop_from_visits(visits: DataFrame, cfg: Settings, whole_days: bool = False) -> DataFrame:
    stats = series.weight_stats(visits, cfg, whole_days)
    candidates = visits
    if whole_days:
        candidates = visits.filter(series.in_range(F.col("ts"), cfg.lookback_days, 0, hi_inclusive=False))
    trimmed = series.trim_outliers(candidates, stats, cfg)
    compared = series.compare_periods(trimmed, cfg, whole_days)
    threshold_h = round(cfg.weight_drop_threshold * 100, 6)
    hits = compared.filter(F.col("difference_h") > F.lit(threshold_h))
    details = F.concat(
        F.col("cat_name"),
        F.lit(" weight changed by "),
        hundredths_text(F.col("difference_h")),
        F.lit(", from "),
        hundredths_text(F.col("past_h")),
        F.lit(" to "),
        hundredths_text(F.col("current_h")),
    )
    return _alerts(hits, RULE_WEIGHT, details)


def detect_weight_drop(inputs: RuleInputs, whole_days: bool = False) -> DataFrame:
    """Cats whose average weight fell by more than the threshold between the halves."""
    return weight_drop_from_visits(inputs.visits(), inputs.cfg, whole_days)


def usage_spike_from_counts(counts: DataFrame, cfg: Settings) -> DataFrame:
    """Spike alerts of cats' visit counts per window."""
    hits = counts.filter(F.col("visit_count") > cfg.spike_visit_threshold)
    details = F.concat(
        F.lit(f"over {cfg.spike_window}, "),
        F.col("cat_name"),
        F.lit(" used the litter box "),
        F.col("visit_count").cast("string"),
        F.lit(" times"),
    )
    return _alerts(hits, RULE_SPIKE, details, F.col("window_start"))


def usage_spike_from_visits(visits: DataFrame, cfg: Settings) -> DataFrame:
    return usage_spike_from_counts(series.window_counts(visits, cfg), cfg)


def detect_usage_spike(inputs: RuleInputs) -> DataFrame:
    """Cats with more than the threshold of visits in one tumbling window today.

    Reads the same dated visits as the daily rules (and the same time slice as
    the session rules), so suites share one history exchange.
    """
    return usage_spike_from_visits(inputs.visits(), inputs.cfg)


def usage_trend_from_visits(visits: DataFrame, cfg: Settings) -> DataFrame:
    slopes = series.usage_slope(series.daily_counts(visits, cfg))
    hits = slopes.filter(series.slope_exceeds(cfg.usage_increase_threshold))
    details = F.concat(
        F.col("cat_name"),
        F.lit(f" has been using the litter box more over the past {cfg.lookback_days} days"),
    )
    return _alerts(hits, RULE_TREND, details)


def detect_usage_trend(inputs: RuleInputs) -> DataFrame:
    """Cats whose daily visit count rises faster than the threshold over the lookback."""
    return usage_trend_from_visits(inputs.visits(), inputs.cfg)


def absence_details() -> Column:
    return F.concat(F.col("cat_name"), F.lit(" was not seen using the litter box today"))


def absence_from_visits(visits: DataFrame, profiles: DataFrame, dates: RunDates) -> DataFrame:
    cats = run_dates_frame(profiles.select("household_id", "cat_name").distinct(), dates)
    seen = series.seen_today(visits)
    missing = cats.join(seen, ["household_id", "cat_name", "as_of"], "left_anti")
    return _alerts(missing, RULE_ABSENCE, absence_details())


def detect_absence(inputs: RuleInputs) -> DataFrame:
    """Configured cats without a visit on the run date, including cats never seen."""
    visits = attribute_visits(inputs.events, inputs.profiles)
    today_visits = expand_runs(visits, inputs.dates, 0, 0, known_col=inputs.known_col)
    return absence_from_visits(today_visits, inputs.profiles, inputs.dates)


def duration_anomaly_from_sessions(sessions: DataFrame, cfg: Settings) -> DataFrame:
    return duration_alerts(score_durations(sessions, duration_baseline(sessions)), cfg)


def duration_alerts(scored: DataFrame, cfg: Settings) -> DataFrame:
    """Duration alerts of scored sessions."""
    hits = scored.filter(F.col("z_score") > cfg.duration_stddev_multiplier)
    details = F.concat(
        F.col("cat_name"),
        F.lit(" was in the litter box for an anomalous duration of "),
        F.col("session_duration").cast("string"),
        F.lit(" seconds"),
    )
    return _alerts(hits, RULE_DURATION, details, F.col("start_time"))


def detect_duration_anomaly(inputs: RuleInputs) -> DataFrame:
    """Today's sessions whose duration lies too far from the cat's baseline."""
    return duration_anomaly_from_sessions(inputs.sessions(), inputs.cfg)


def rolling_usage_spike(inputs: RuleInputs) -> DataFrame:
    """Spike alerts on a truly rolling window ending at each visit."""
    visits = expand_runs(attribute_visits(inputs.events, inputs.profiles), inputs.dates, 0, 0)
    counts = series.rolling_counts(visits, inputs.cfg)
    peaks = (
        counts.filter(F.col("rolling_count") > inputs.cfg.spike_visit_threshold)
        .groupBy("household_id", "cat_name", "as_of", "ts")
        .agg(F.max("rolling_count").alias("rolling_count"))
    )
    details = F.concat(
        F.lit(f"over {inputs.cfg.spike_window}, "),
        F.col("cat_name"),
        F.lit(" used the litter box "),
        F.col("rolling_count").cast("string"),
        F.lit(" times"),
    )
    return _alerts(peaks, RULE_ROLLING_SPIKE, details, F.col("ts"))


def daily_alerts(inputs: RuleInputs) -> DataFrame:
    """The daily suite: weight-drop, trend and absence alerts (a bag union)."""
    visits = inputs.visits()
    return (
        weight_drop_from_visits(visits, inputs.cfg)
        .unionByName(usage_trend_from_visits(visits, inputs.cfg))
        .unionByName(absence_from_visits(visits, inputs.profiles, inputs.dates))
        .select(*ALERT_COLUMNS)
    )


def hourly_alerts(inputs: RuleInputs) -> DataFrame:
    """The hourly suite: spike alerts, then duration alerts (a bag union)."""
    return (
        detect_usage_spike(inputs)
        .unionByName(detect_duration_anomaly(inputs))
        .select(*ALERT_COLUMNS)
    )
