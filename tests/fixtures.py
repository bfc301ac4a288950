"""Small hand-built inputs for one household and device.

All rows here are made up for the tests; the profiles are two cats, 'small'
(4.0 +/- 1, priority 0) and 'large' (13.5 +/- 1, priority 1).
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from boxsense.model import (
    ACTIVITY_SCHEMA,
    FETCH_SCHEMA,
    HOUSEHOLD_SCHEMA,
    PROFILE_SCHEMA,
    STATUS_LABEL_SCHEMA,
    STATUS_NAMES,
    status_label,
)

UTC = dt.timezone.utc
HOUSEHOLD = 1
DEVICE = 10
_ids = itertools.count(1000)


def at(day: int, hh: int = 0, mm: int = 0, ss: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, hh, mm, ss, tzinfo=UTC)


def row(ts, kind, action, device=DEVICE, household=HOUSEHOLD, fetch=1, event_id=None, logged=None):
    return (
        household,
        device,
        next(_ids) if event_id is None else event_id,
        ts,
        kind,
        action,
        logged or (ts if ts is not None else at(1)),
        fetch,
    )


def status(ts, name, **kw):
    return row(ts, "status", name, **kw)


def text(ts, action, **kw):
    return row(ts, "text", action, **kw)


def weight(ts, lbs, **kw):
    return text(ts, f"Pet Weight Recorded: {lbs} lbs", **kw)


def activity(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(n, status_label(n), i) for i, n in enumerate(STATUS_NAMES)], STATUS_LABEL_SCHEMA
    )


def profiles(spark: SparkSession, extra=()) -> DataFrame:
    base = [
        (1, HOUSEHOLD, "small", 4.0, 1.0, 0, at(1)),
        (2, HOUSEHOLD, "large", 13.5, 1.0, 1, at(1)),
    ]
    return spark.createDataFrame(base + list(extra), PROFILE_SCHEMA)


def fetches(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def households(spark: SparkSession, prefix=None, recipient="owner@example.org") -> DataFrame:
    return spark.createDataFrame([(HOUSEHOLD, at(1), "UTC", prefix, recipient, "basic")], HOUSEHOLD_SCHEMA)


def session(t: dt.datetime, duration: int, lbs: float = 4.0):
    """A detection at t, a weight 10 s later and a completed cycle 480 s + duration after t."""
    return [
        status(t, "CAT_DETECTED"),
        weight(t + dt.timedelta(seconds=10), lbs),
        status(t + dt.timedelta(seconds=480 + duration), "CLEAN_CYCLE_COMPLETE"),
    ]
