"""Evaluation dates as data.

A rule run for date D reads rows in ranges such as [D-6, D]. To evaluate many
dates in one plan (replays, backfills), each row is copied once per run date
whose ranges can hold it, tagged with that date in `as_of`; every aggregate
then keys on `as_of` as well. A single-date run is the same plan with one date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import midnight, utc_date, utc_instant
from ..model import RunDates


def run_midnight(offset_days: int = 0) -> Column:
    """00:00 UTC of the row's run date shifted by `offset_days`."""
    return midnight(F.date_add(F.col("as_of"), offset_days))


def expand_runs(
    df: DataFrame,
    dates: RunDates,
    lo_days: int,
    hi_days: int,
    ts_col: str = "ts",
    anchor_col: str | None = None,
    known_col: str | None = None,
) -> DataFrame:
    """Copies of each row for every run date D in `dates` with
    date(ts) + lo_days <= D <= date(anchor) + hi_days.

    `anchor_col` defaults to `ts_col`. With `known_col`, a row only reaches runs
    on or after the UTC date it was logged, as a run on that date knew it.
    Rows outside every run are dropped by a time filter that reaches the scan.
    """
    anchor = anchor_col or ts_col
    ts = F.col(ts_col)
    scoped = df.filter(
        (ts >= F.lit(utc_instant(dates.first, -hi_days))) & (ts < F.lit(utc_instant(dates.last, 1 - lo_days)))
    )
    lo = F.greatest(F.date_add(utc_date(ts), lo_days), F.lit(dates.first))
    if known_col is not None:
        lo = F.greatest(lo, utc_date(F.col(known_col)))
    hi = F.least(F.date_add(utc_date(F.col(anchor)), hi_days), F.lit(dates.last))
    return (
        scoped.withColumns({"_lo": lo, "_hi": hi})
        .filter(F.col("_lo") <= F.col("_hi"))
        .select(*df.columns, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("as_of"))
    )


def run_dates_frame(df: DataFrame, dates: RunDates) -> DataFrame:
    """`df` with one copy of each row per run date."""
    return df.withColumn("as_of", F.explode(F.sequence(F.lit(dates.first), F.lit(dates.last))))


def in_range(ts: Column, lo_days: int, hi_days: int | None, *, hi_inclusive: bool = True) -> Column:
    """D-lo <= ts and ts <= D-hi (or < when not inclusive); open-ended when hi is None."""
    cond = ts >= run_midnight(-lo_days)
    if hi_days is not None:
        upper = run_midnight(-hi_days)
        cond = cond & ((ts <= upper) if hi_inclusive else (ts < upper))
    return cond


def today(ts: Column) -> Column:
    """D <= ts < D+1 day."""
    return (ts >= run_midnight(0)) & (ts < run_midnight(1))
