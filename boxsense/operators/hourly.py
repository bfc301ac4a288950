"""The hourly suite as the runs of one day saw it, each raising only what is new.

A run knows the rows whose event time and arrival time both lie before it, so an
event counts from the first run after both. All runs are worked out in one plan:
visits are counted up from run to run, and sessions are built again only for the
runs at which their device had something new. An alert belongs to the first run
that finds it, by household, cat, rule and evidence time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import utc_instant
from ..model import RunDates, Settings
from . import rules, series
from .attribution import attribute_sessions, attribute_visits
from .sessions import (
    CAT_RUN_KEYS,
    DEVICE_KEYS,
    duration_baseline,
    score_durations,
    session_ids,
    session_input,
    session_rollup,
)

ALERT_IDENTITY = ["household_id", "cat_name", "rule_triggered", "evidence_ts"]


def first_known(events: DataFrame, day: dt.date, hours: Sequence[int]) -> DataFrame:
    """Events with `run`, the first of the hours after `day` began by which they had
    happened and arrived; those that no run knows are dropped."""
    known = F.greatest(F.col("ts"), F.col("logged_at"))
    run = F.lit(None).cast("int")
    for hour in sorted(hours, reverse=True):
        run = F.when(known < F.lit(utc_instant(day) + dt.timedelta(hours=hour)), F.lit(hour)).otherwise(run)
    return events.withColumn("run", run).filter(F.col("run").isNotNull())


def _spikes(known: DataFrame, profiles: DataFrame, day: dt.date, cfg: Settings) -> DataFrame:
    """Spike alerts of every run at which a window's count rose."""
    todays = known.filter(F.col("ts") >= F.lit(utc_instant(day)))
    visits = attribute_visits(todays, profiles).withColumn("as_of", F.lit(day))
    counts = series.window_counts(visits, cfg, extra=("run",))
    so_far = Window.partitionBy(*series.CAT_KEYS, "window_start").orderBy("run")
    return rules.usage_spike_from_counts(counts.withColumn("visit_count", F.sum("visit_count").over(so_far)), cfg)


def _durations(known: DataFrame, profiles: DataFrame, day: dt.date, hours: Sequence[int], cfg: Settings) -> DataFrame:
    """Duration alerts of every run."""
    relevant = session_input(known, RunDates.single(day), cfg)
    # The runs at which a device had something new, each with the last run before the next of them.
    news = relevant.groupBy(*DEVICE_KEYS).agg(F.sort_array(F.collect_set("run")).alias("_news"))
    until = F.transform(
        "_news", lambda run, i: F.struct(run.alias("run"), F.coalesce(F.get("_news", i + 1) - 1, F.lit(max(hours))).alias("until"))
    )
    seen = relevant.withColumnRenamed("run", "_first").join(news.withColumn("_news", until), DEVICE_KEYS)
    copies = seen.withColumn("_run", F.explode(F.filter("_news", lambda n: n["run"] >= F.col("_first")))).select(
        *[c for c in relevant.columns if c != "run"], F.col("_run.run").alias("_from"), F.col("_run.until").alias("_until")
    )
    keys = [*DEVICE_KEYS, "_from", "_until"]
    sessions = attribute_sessions(session_rollup(session_ids(copies, keys=keys), cfg, keys), profiles)
    runs = F.filter(F.array(*map(F.lit, sorted(hours))), lambda hour: hour.between(F.col("_from"), F.col("_until")))
    sessions = sessions.withColumns({"run": F.explode(runs), "as_of": F.lit(day)})
    per_run = [*CAT_RUN_KEYS, "run"]
    return rules.duration_alerts(score_durations(sessions, duration_baseline(sessions, per_run), per_run), cfg)


def new_alerts(
    events: DataFrame, profiles: DataFrame, day: dt.date, hours: Sequence[int], cfg: Settings
) -> DataFrame:
    """Hourly alerts of `day` with `run`, the hour of the first run that finds them.

    `events` carry `logged_at`. Repeats within that run stay.
    """
    known = first_known(events, day, hours)
    found = _spikes(known, profiles, day, cfg).unionByName(_durations(known, profiles, day, hours, cfg))
    first = F.min("run").over(Window.partitionBy(*ALERT_IDENTITY))
    return found.withColumn("_first", first).filter(F.col("run") == F.col("_first")).drop("_first")
