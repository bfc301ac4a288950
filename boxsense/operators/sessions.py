"""Visit sessions: every 'Cat Detected' event opens a new session on its device.

Numbering is a running count of detections per device in time order, with equal
timestamps sharing a number. A single window over a whole device would put a
busy device's full history in one task, so the count is built in two levels:
detections are counted per device and hour (a partial aggregate), those counts
are prefix-summed per device over hours (a small table), and the running count
inside each device-hour adds that offset. Every task then holds at most one
device-hour of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import utc_date, utc_instant, whole_seconds
from ..model import CAT_DETECTED, CLEAN_CYCLE_COMPLETE, PET_WEIGHT_RECORDED, RunDates, Settings
from .runs import expand_runs, run_midnight

DEVICE_KEYS = ["household_id", "device_id"]
HOUR_KEYS = [*DEVICE_KEYS, "hour"]
BUCKET_MICROS = 3_600_000_000
SESSION_EVENT_TYPES = (CAT_DETECTED, CLEAN_CYCLE_COMPLETE, PET_WEIGHT_RECORDED)


def session_ids(events: DataFrame, bucket_micros: int = BUCKET_MICROS, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Events with `session_id` (detections at or before the row's ts on its device)
    and `session_start` (ts of the latest such detection, NULL for session 0).

    `keys` names what is numbered apart: a device, or a device as a run saw it."""
    is_marker = F.col("event_type") == CAT_DETECTED
    tagged = events.withColumn(
        "_bucket", F.floor(F.unix_micros(F.col("ts")) / F.lit(bucket_micros)).cast("long")
    ).withColumn("_flag", is_marker.cast("long"))

    per_bucket = tagged.groupBy(*keys, "_bucket").agg(
        F.sum("_flag").alias("_n"), F.max(F.when(is_marker, F.col("ts"))).alias("_last")
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.max("_last").over(before).alias("_prev_start"),
    )
    within = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("ts")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = (
        tagged.join(offsets, [*keys, "_bucket"], "inner")
        .withColumn("session_id", F.col("_offset") + F.sum("_flag").over(within))
        .withColumn(
            "session_start",
            F.coalesce(F.max(F.when(is_marker, F.col("ts"))).over(within), F.col("_prev_start")),
        )
    )
    return numbered.drop("_bucket", "_flag", "_offset", "_prev_start")


def _slice_aggs():
    ts = F.col("ts")
    et = F.col("event_type")
    first_weight = F.min(
        F.when(
            (et == PET_WEIGHT_RECORDED) & F.col("value").isNotNull(),
            F.struct(ts.alias("ts"), F.col("event_id").alias("event_id"), F.col("value").alias("value")),
        )
    )
    return [
        F.min(F.when(et == CAT_DETECTED, ts)).alias("start_time"),
        F.max(F.when(et == CLEAN_CYCLE_COMPLETE, ts)).alias("end_time"),
        first_weight.alias("_w"),
    ]


def _finish(rolled: DataFrame, cfg: Settings, keys: list[str]) -> DataFrame:
    duration = whole_seconds(F.col("end_time")) - whole_seconds(F.col("start_time")) - F.lit(cfg.cycle_delay_seconds)
    return (
        rolled.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
        .select(
            *keys,
            "start_time",
            "end_time",
            F.col("_w.value").alias("value"),
            duration.cast("long").alias("session_duration"),
        )
    )


def session_rollup(numbered: DataFrame, cfg: Settings, keys: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """One row per numbered session: first detection, last completed cycle, first
    non-NULL weight by (ts, event_id), and duration net of the cycle delay.
    Sessions without a start or an end are dropped (so session 0 always is)."""
    keys = [*keys, "session_id"]
    rolled = numbered.groupBy(*keys).agg(*_slice_aggs())
    return _finish(rolled, cfg, keys)


def hour_of(ts: Column) -> Column:
    """Full hours since 1970 of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(BUCKET_MICROS)).cast("long")


def hour_slices(events: DataFrame) -> DataFrame:
    """What each device hour adds to sessions, from events with their `hour`.

    One row per detection of the hour, and one without `session_start` for the
    events before the first of them. An hour's rows follow from its own events.
    """
    so_far = Window.partitionBy(*HOUR_KEYS).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.max(F.when(F.col("event_type") == CAT_DETECTED, F.col("ts"))).over(so_far)
    return events.withColumn("session_start", start).groupBy(*HOUR_KEYS, "session_start").agg(*_slice_aggs())


def join_slices(slices: DataFrame, cfg: Settings) -> DataFrame:
    """Whole sessions from the slices of all hours: what precedes an hour's first
    detection belongs to the device's latest session of an earlier hour."""
    before = Window.partitionBy(*DEVICE_KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = slices.groupBy(*HOUR_KEYS).agg(F.max("session_start").alias("_last"))
    opened = hours.select(*HOUR_KEYS, F.max("_last").over(before).alias("_open"))
    whole = (
        slices.join(opened, HOUR_KEYS)
        .withColumn("session_start", F.coalesce("session_start", "_open"))
        .filter(F.col("session_start").isNotNull())
        .groupBy(*DEVICE_KEYS, "session_start")
        .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.min("_w").alias("_w"))
    )
    return _finish(whole, cfg, DEVICE_KEYS)


def session_input(events: DataFrame, dates: RunDates, cfg: Settings, window_start_days: int | None = None) -> DataFrame:
    """The events sessions of the run dates are built from: detections, completed
    cycles and weights in [first - L, last + 1)."""
    L = cfg.lookback_days if window_start_days is None else window_start_days
    ts = F.col("ts")
    return events.filter(
        F.col("event_type").isin(*SESSION_EVENT_TYPES)
        & (ts >= F.lit(utc_instant(dates.first, -L)))
        & (ts < F.lit(utc_instant(dates.last, 1)))
    )


def session_rollup_by_run(
    events: DataFrame,
    dates: RunDates,
    cfg: Settings,
    window_start_days: int | None = None,
) -> DataFrame:
    """Sessions as each run date D sees them: events in [D-L, D+1) numbered per device.

    Sessions are numbered once over the whole span; a run's sessions are those
    that start inside its window, cut at D+1. Each session is first summarised
    per UTC day, and only those day slices are copied to the runs they reach,
    so no raw event is copied.
    """
    L = cfg.lookback_days if window_start_days is None else window_start_days
    ts = F.col("ts")
    relevant = session_input(events, dates, cfg, window_start_days)
    numbered = session_ids(relevant).filter(F.col("session_start").isNotNull())
    keys = DEVICE_KEYS + ["session_id"]
    slices = numbered.withColumn("_day", utc_date(ts)).groupBy(*keys, "session_start", "_day").agg(
        F.min("ts").alias("_slice_ts"), *_slice_aggs()
    )
    dated = expand_runs(slices, dates, 0, L, ts_col="_slice_ts", anchor_col="session_start")
    rolled = dated.groupBy(*keys, "as_of").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.min("_w").alias("_w"),
    )
    return _finish(rolled, cfg, keys + ["as_of"])


def session_history(events: DataFrame, cfg: Settings) -> DataFrame:
    """Sessions over each device's whole history (no run date)."""
    relevant = events.filter(F.col("event_type").isin(*SESSION_EVENT_TYPES))
    return session_rollup(session_ids(relevant), cfg)


def with_device_delays(sessions: DataFrame, devices: DataFrame, cfg: Settings) -> DataFrame:
    """Sessions whose duration is net of their own device's cycle delay; devices
    without one, or missing from `devices`, keep the delay of the settings."""
    delays = devices.filter(F.col("cycle_delay_min").isNotNull()).select("device_id", "cycle_delay_min")
    own = F.coalesce(F.col("cycle_delay_min") * 60, F.lit(cfg.cycle_delay_seconds))
    net = F.col("session_duration") + F.lit(cfg.cycle_delay_seconds) - own
    return sessions.join(delays, "device_id", "left").withColumn("session_duration", net.cast("long")).select(*sessions.columns)


CAT_RUN_KEYS = ["household_id", "cat_name", "as_of"]


def duration_baseline(sessions: DataFrame, keys: Sequence[str] = CAT_RUN_KEYS, today: Column | None = None) -> DataFrame:
    """Mean and sample deviation of duration per cat over sessions begun before D.

    `today` tells the sessions begun on D; by default its start is 00:00 UTC.
    """
    return (
        sessions.filter(~(_begun_today() if today is None else today))
        .groupBy(*keys)
        .agg(
            F.avg("session_duration").alias("mean_duration"),
            F.stddev_samp("session_duration").alias("stddev_duration"),
            F.count(F.lit(1)).alias("n_sessions"),
        )
    )


def _begun_today() -> Column:
    return F.col("start_time") >= run_midnight(0)


def score_durations(
    sessions: DataFrame, baseline: DataFrame, keys: Sequence[str] = CAT_RUN_KEYS, today: Column | None = None
) -> DataFrame:
    """Today's sessions with the z-score of their duration against the cat's baseline."""
    joined = sessions.filter(_begun_today() if today is None else today).join(
        baseline.select(*keys, "mean_duration", "stddev_duration"),
        list(keys),
        "inner",
    )
    sd = F.col("stddev_duration")
    z = F.when(sd.isNotNull() & (sd != 0), F.abs(F.col("session_duration") - F.col("mean_duration")) / sd)
    return joined.withColumn("z_score", z)
