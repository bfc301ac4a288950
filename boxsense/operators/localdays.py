"""Alert suites whose days are those of each household's own time zone.

A local day runs from the first instant of its date to that of the next, so it may
last 23 or 25 hours. The first instants of the days that a run looks at are worked
out once for every zone name, a list of about 600, and joined to the households.

The daily rules ask only on which day, and in what order, visits happened. Each local
day is therefore laid onto the 24 hours of the same UTC date, keeping its first instant
and the order inside it, and the rules run as they are. Where lengths matter, real time
counts: spike windows run from the start of the local day, and sessions are built
before their start is laid onto the date.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_DAY, utc_instant
from ..model import ALERT_COLUMNS, RunDates, Settings
from . import rules
from .attribution import attribute_sessions, attribute_visits
from .joins import dimension_join
from .series import CAT_KEYS
from .sessions import SESSION_EVENT_TYPES, duration_baseline, score_durations, session_ids, session_rollup

FALLBACK_ZONE = "UTC"
# No zone is further from UTC than this.
MOST_SHIFT = dt.timedelta(hours=26)


def zone_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """For every IANA zone name, the first instants of the dates `first` to `last`, and of the day after."""
    dates = [first + dt.timedelta(days=n) for n in range((last - first).days + 2)]
    rows = []
    for name in sorted(zoneinfo.available_timezones()):
        zone = zoneinfo.ZoneInfo(name)
        rows.append((name, [dt.datetime(d.year, d.month, d.day, tzinfo=zone).astimezone(dt.timezone.utc) for d in dates]))
    return spark.createDataFrame(rows, "time_zone string, days array<timestamp>")


def household_days(households: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every household's days; a name that is no zone, or none, means UTC."""
    # One row for each of the world's zones, so broadcasting them is bounded.
    zones = F.broadcast(zone_days(households.sparkSession, first, last))
    return households.select("household_id", "time_zone").join(zones, "time_zone", "left").select("household_id", "days")


def _with_days(events: DataFrame, households: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Events of the local days `first` to `last`, with `_days` and `_day`, their day's place in it."""
    utc = F.array(*(F.lit(utc_instant(first, n)) for n in range((last - first).days + 2)))
    ts = F.col("ts")
    near = events.filter(ts.between(F.lit(utc_instant(first) - MOST_SHIFT), F.lit(utc_instant(last, 1) + MOST_SHIFT)))
    named = dimension_join(near, household_days(households, first, last), ["household_id"], "left")
    days = named.withColumn("_days", F.coalesce("days", utc)).drop("days")
    begun = F.size(F.filter("_days", lambda d: d <= ts))
    return days.withColumn("_day", begun - 1).filter((begun > 0) & (begun < F.size("_days")))


def _on_date(ts: Column, first: dt.date) -> Column:
    """The instant laid onto the 24 hours of its local date in UTC."""
    start, end = (F.unix_micros(F.get("_days", F.col("_day") + n)) for n in (0, 1))
    into = F.floor((F.unix_micros(ts) - start) / (end - start) * MICROS_PER_DAY).cast("long")
    return F.timestamp_micros(F.unix_micros(F.lit(utc_instant(first))) + F.col("_day") * F.lit(MICROS_PER_DAY) + into)


def local_alerts(
    spark: SparkSession, events: DataFrame, profiles: DataFrame, households: DataFrame, day: dt.date, cfg: Settings
) -> tuple[DataFrame, DataFrame]:
    """Daily and hourly alerts of the calendar date `day` in each household's zone.

    Households missing from `households` live in UTC.
    """
    first = day - dt.timedelta(days=cfg.lookback_days)
    dated = _with_days(events, households, first, day)
    visits = attribute_visits(dated, profiles).withColumn("as_of", F.lit(day))
    laid = visits.withColumn("ts", _on_date(F.col("ts"), first)).drop("_days", "_day")
    daily = (
        rules.weight_drop_from_visits(laid, cfg)
        .unionByName(rules.usage_trend_from_visits(laid, cfg))
        .unionByName(rules.absence_from_visits(laid, profiles, RunDates.single(day)))
    )

    start = F.unix_micros(F.get("_days", F.lit(cfg.lookback_days)))
    length = cfg.spike_window_seconds * 1_000_000
    since = F.unix_micros("ts") - start
    counts = (
        visits.filter(F.col("_day") == cfg.lookback_days)
        .groupBy(*CAT_KEYS, F.timestamp_micros(start + since - since % length).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )
    spikes = rules.usage_spike_from_counts(counts, cfg)

    relevant = dated.filter(F.col("event_type").isin(*SESSION_EVENT_TYPES))
    sessions = attribute_sessions(session_rollup(session_ids(relevant.drop("_days", "_day")), cfg), profiles)
    days = household_days(households, day, day).select("household_id", F.get("days", F.lit(0)).alias("_today"))
    placed = dimension_join(sessions.withColumn("as_of", F.lit(day)), days, ["household_id"], "left")
    # Durations are known by now; only the day of a session's start still matters.
    begun = F.col("start_time") >= F.coalesce("_today", F.lit(utc_instant(day)))
    scored = score_durations(placed, duration_baseline(placed, today=begun), today=begun)
    return daily.select(*ALERT_COLUMNS), spikes.unionByName(rules.duration_alerts(scored, cfg)).select(*ALERT_COLUMNS)
