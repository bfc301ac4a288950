"""Time expressions that read instants in UTC whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date column."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def midnight_lit(day: dt.date, offset_days: int = 0) -> Column:
    """Literal instant 00:00 UTC of `day` shifted by `offset_days`."""
    d = day + dt.timedelta(days=offset_days)
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


def utc_instant(day: dt.date, offset_days: int = 0) -> dt.datetime:
    d = day + dt.timedelta(days=offset_days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch, truncated towards the past."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")
