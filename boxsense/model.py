"""Schemas, settings and the event vocabulary shared by every operator."""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import dataclass, fields

from pyspark.sql import types as T

# Raw activity as exported from the fleet service, one row per delivered record.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("action_kind", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("fetch_id", T.LongType()),
    ]
)
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("record_cap", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("cat_name", T.StringType()),
        T.StructField("avg_weight", T.DoubleType()),
        T.StructField("weight_range", T.DoubleType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

HOUSEHOLD_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("digest_prefix", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("plan", T.StringType()),
    ]
)

DEVICE_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("serial", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("cycle_delay_min", T.IntegerType()),
        T.StructField("activated_at", T.TimestampType()),
    ]
)

VISIT_TAG_SCHEMA = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("visit_ts", T.TimestampType()),
        T.StructField("cat_name", T.StringType()),
        T.StructField("tagged_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

DRAWER_RESET_SCHEMA = T.StructType(
    [
        T.StructField("reset_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("reset_at", T.TimestampType()),
        T.StructField("capacity_cycles", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

STATUS_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "activity_log": ACTIVITY_SCHEMA,
    "fetches": FETCH_SCHEMA,
    "cat_profiles": PROFILE_SCHEMA,
    "households": HOUSEHOLD_SCHEMA,
    "devices": DEVICE_SCHEMA,
    "visit_tags": VISIT_TAG_SCHEMA,
    "drawer_resets": DRAWER_RESET_SCHEMA,
    "status_labels": STATUS_LABEL_SCHEMA,
}

# Typed event table: one row per recognised device record.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("raw", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("cat_name", T.StringType()),
        T.StructField("rule_triggered", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("evidence_ts", T.TimestampType()),
    ]
)
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]

SESSION_COLUMNS = [
    "household_id",
    "device_id",
    "session_id",
    "start_time",
    "end_time",
    "value",
    "session_duration",
]

# Event labels the rules read.
PET_WEIGHT_RECORDED = "Pet Weight Recorded"
CLEAN_CYCLES = "Clean Cycles"
CAT_DETECTED = "Cat Detected"
CLEAN_CYCLE_COMPLETE = "Clean Cycle Complete"

# The 26 device status member names, in the device vocabulary's order. Each maps to
# its name in title case with spaces, except CLEAN_CYCLE -> "Clean Cycle In Progress".
STATUS_NAMES = (
    "BONNET_REMOVED", "CAT_DETECTED", "CAT_SENSOR_FAULT", "CAT_SENSOR_INTERRUPTED",
    "CAT_SENSOR_TIMING", "CLEAN_CYCLE_COMPLETE", "CLEAN_CYCLE", "DRAWER_FULL",
    "DRAWER_FULL_1", "DRAWER_FULL_2", "DUMP_HOME_POSITION_FAULT", "DUMP_POSITION_FAULT",
    "EMPTY_CYCLE", "HOME_POSITION_FAULT", "OFF", "OFFLINE", "OVER_TORQUE_FAULT", "PAUSED",
    "PINCH_DETECT", "POWER_DOWN", "POWER_UP", "READY", "STARTUP_CAT_SENSOR_FAULT",
    "STARTUP_DRAWER_FULL", "STARTUP_PINCH_DETECT", "UNKNOWN",
)


def status_label(name: str) -> str:
    """Event label of a status member name."""
    if name == "CLEAN_CYCLE":
        return "Clean Cycle In Progress"
    return name.replace("_", " ").title()


# Status labels that report a mechanical or sensor fault of the box.
FAULT_LABELS = (
    "Cat Sensor Fault", "Dump Home Position Fault", "Dump Position Fault", "Home Position Fault",
    "Over Torque Fault", "Pinch Detect", "Startup Cat Sensor Fault", "Startup Pinch Detect",
)

# Rule labels written to alerts.
RULE_WEIGHT = "weight_trajectory_detection"
RULE_SPIKE = "sudden_usage_spike_detection"
RULE_TREND = "upward_usage_trend_detection"
RULE_ABSENCE = "missed_day_detection"
RULE_DURATION = "visit_duration_anomaly_detection"
RULE_ROLLING_SPIKE = "rolling_usage_spike_detection"

DAILY_RULE_ORDER = (RULE_WEIGHT, RULE_TREND, RULE_ABSENCE)
HOURLY_RULE_ORDER = (RULE_SPIKE, RULE_DURATION)


@dataclass(frozen=True)
class Settings:
    """Thresholds of the health rules; passed explicitly, never global."""

    lookback_days: int = 6
    weight_drop_threshold: float = 0.5
    weight_stddev_multiplier: float = 2.0
    spike_window: str = "2 hours"
    spike_visit_threshold: int = 3
    usage_increase_threshold: float = 0.5
    duration_stddev_multiplier: float = 2.0
    cycle_delay_seconds: int = 480
    digest_prefix: str = "Pet"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[1-9][0-9]* (minutes?|hours?)", self.spike_window) or 86400 % self.spike_window_seconds:
            raise ValueError(f"spike_window must be minutes or hours that divide a day, such as '30 minutes': {self.spike_window!r}")

    @property
    def spike_window_seconds(self) -> int:
        number, unit = self.spike_window.split()
        return int(number) * (60 if unit.startswith("minute") else 3600)

    @staticmethod
    def from_file(path: str) -> "Settings":
        """Settings from a JSON object; what it leaves out keeps its default."""
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        known = {f.name: type(f.default) for f in fields(Settings)}
        for name, value in given.items():
            if name not in known:
                raise ValueError(f"unknown setting {name!r} in {path}")
            wanted = (int, float) if known[name] is float else known[name]
            if isinstance(value, bool) or not isinstance(value, wanted):
                raise ValueError(f"setting {name!r} in {path} must be of type {known[name].__name__}")
        return Settings(**given)


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class RunDates:
    """Evaluation dates of a rule run: one day, or every day of a replay span."""

    first: dt.date
    last: dt.date

    @staticmethod
    def single(day: dt.date) -> "RunDates":
        return RunDates(day, day)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
