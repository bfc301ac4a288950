"""Per-cat statistics over the lookback: weights, trimming, periods and usage counts.

Every function here works on rows tagged with a run date `as_of` (see runs.py)
and keys its aggregates by (household_id, cat_name, as_of). Aggregations are
partial per task before their shuffle, so a cat with many readings costs no
more than its number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import hundredths_to_double, mean_hundredths, to_millionths
from ..functions.timecols import utc_date
from ..model import Settings
from .runs import in_range, today

CAT_KEYS = ["household_id", "cat_name", "as_of"]


def weight_stats(visits: DataFrame, cfg: Settings, whole_days: bool = False) -> DataFrame:
    """Mean, sample deviation and count of each cat's readings over [D-L, D].

    With whole_days the range is [D-L, D), every reading of the lookback days.
    """
    L = cfg.lookback_days
    cond = in_range(F.col("ts"), L, 0, hi_inclusive=not whole_days)
    return (
        visits.filter(cond)
        .groupBy(*CAT_KEYS)
        .agg(
            F.avg("value").alias("mean_weight"),
            F.stddev_samp("value").alias("stddev_weight"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def trim_outliers(visits: DataFrame, stats: DataFrame, cfg: Settings) -> DataFrame:
    """Readings within k standard deviations of their cat's lookback mean.

    Cats without statistics or with a NULL deviation lose all readings.
    """
    k = cfg.weight_stddev_multiplier
    joined = visits.join(stats.select(*CAT_KEYS, "mean_weight", "stddev_weight"), CAT_KEYS, "inner")
    keep = F.abs(F.col("value") - F.col("mean_weight")) <= F.lit(k) * F.col("stddev_weight")
    return joined.filter(keep).drop("mean_weight", "stddev_weight")


def period_of(cfg: Settings, whole_days: bool = False):
    """'past' or 'current' for a reading's place in the lookback, else NULL.

    By default the halves are D-L..D-(L//2+1) and D-(L//2)..D-1 with inclusive
    midnight bounds; whole_days makes them [D-L, D-L//2) and [D-L//2, D).
    """
    L = cfg.lookback_days
    half = L // 2
    ts = F.col("ts")
    if whole_days:
        past = in_range(ts, L, half, hi_inclusive=False)
        current = in_range(ts, half, 0, hi_inclusive=False)
    else:
        past = in_range(ts, L, half + 1)
        current = in_range(ts, half, 1)
    return F.when(past, F.lit("past")).when(current, F.lit("current"))


def period_averages(trimmed: DataFrame, cfg: Settings, whole_days: bool = False) -> DataFrame:
    """Exact half-up mean weight of each cat per period, in hundredths and pounds."""
    return (
        trimmed.withColumn("period", period_of(cfg, whole_days))
        .filter(F.col("period").isNotNull())
        .groupBy(*CAT_KEYS, "period")
        .agg(F.sum(to_millionths(F.col("value"))).alias("_s"), F.count(F.lit(1)).alias("n_readings"))
        .select(
            *CAT_KEYS,
            "period",
            "n_readings",
            mean_hundredths(F.col("_s"), F.col("n_readings")).alias("average_h"),
        )
        .withColumn("average_weight", hundredths_to_double(F.col("average_h")))
    )


def compare_periods(trimmed: DataFrame, cfg: Settings, whole_days: bool = False) -> DataFrame:
    """Past and current averages per cat and their difference, from one aggregation.

    Columns in hundredths (`past_h`, `current_h`, `difference_h`) keep the
    comparison exact; the double columns are for output.
    """
    period = period_of(cfg, whole_days)
    mill = to_millionths(F.col("value"))
    agg = (
        trimmed.withColumn("period", period)
        .filter(F.col("period").isNotNull())
        .groupBy(*CAT_KEYS)
        .agg(
            F.sum(F.when(F.col("period") == "past", mill)).alias("_sp"),
            F.count(F.when(F.col("period") == "past", F.lit(1))).alias("_np"),
            F.sum(F.when(F.col("period") == "current", mill)).alias("_sc"),
            F.count(F.when(F.col("period") == "current", F.lit(1))).alias("_nc"),
        )
    )
    past_h = F.when(F.col("_np") > 0, mean_hundredths(F.col("_sp"), F.col("_np")))
    current_h = F.when(F.col("_nc") > 0, mean_hundredths(F.col("_sc"), F.col("_nc")))
    both = agg.select(*CAT_KEYS, past_h.alias("past_h"), current_h.alias("current_h"))
    return both.select(
        *CAT_KEYS,
        "past_h",
        "current_h",
        (F.col("past_h") - F.col("current_h")).alias("difference_h"),
        hundredths_to_double(F.col("past_h")).alias("past_average"),
        hundredths_to_double(F.col("current_h")).alias("current_average"),
        hundredths_to_double(F.col("past_h") - F.col("current_h")).alias("difference"),
    )


def window_counts(visits: DataFrame, cfg: Settings, extra: Sequence[str] = ()) -> DataFrame:
    """Each cat's visits today per tumbling window aligned to 00:00 UTC (and per `extra` column)."""
    return (
        visits.filter(today(F.col("ts")))
        .groupBy(*CAT_KEYS, *extra, F.window("ts", cfg.spike_window).alias("w"))
        .agg(F.count(F.lit(1)).alias("visit_count"))
        .select(
            *CAT_KEYS,
            *extra,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "visit_count",
        )
    )


def daily_counts(visits: DataFrame, cfg: Settings) -> DataFrame:
    """Visits per cat and UTC day over [D-L, D], with the day's index from D-L."""
    L = cfg.lookback_days
    return (
        visits.filter(in_range(F.col("ts"), L, 0))
        .withColumns(
            {
                "visit_date": utc_date(F.col("ts")),
                "day_index": F.datediff(utc_date(F.col("ts")), F.date_sub(F.col("as_of"), L)),
            }
        )
        .groupBy(*CAT_KEYS, "visit_date", "day_index")
        .agg(F.count("value").alias("daily_count"))
    )


def usage_slope(daily: DataFrame) -> DataFrame:
    """Least-squares slope of daily count on day index, from exact integer sums.

    `_num` and `_den` hold the slope's numerator and denominator so thresholds
    compare exactly; slope is NULL when the denominator is 0.
    """
    x = F.col("day_index").cast("long")
    y = F.col("daily_count").cast("long")
    agg = daily.groupBy(*CAT_KEYS).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(x).alias("_sx"),
        F.sum(y).alias("_sy"),
        F.sum(x * y).alias("_sxy"),
        F.sum(x * x).alias("_sxx"),
    )
    n = F.col("n_days")
    num = n * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    den = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    parts = agg.select(*CAT_KEYS, "n_days", num.alias("_num"), den.alias("_den"))
    return parts.withColumn("slope", F.when(F.col("_den") != 0, F.col("_num").cast("double") / F.col("_den")))


def slope_exceeds(threshold: float):
    """Exact test slope > threshold on the integer numerator and denominator.

    The threshold is taken as the fraction p/q of its decimal text, so the test
    is num * q > den * p in integers, with no rounding anywhere.
    """
    p, q = Decimal(str(threshold)).as_integer_ratio()
    return (F.col("_den") > 0) & (F.col("_num") * F.lit(q) > F.col("_den") * F.lit(p))


def seen_today(visits: DataFrame) -> DataFrame:
    """Distinct cats with at least one visit (a reading) on the run date."""
    return visits.filter(today(F.col("ts")) & F.col("value").isNotNull()).select(*CAT_KEYS).distinct()


def rolling_counts(visits: DataFrame, cfg: Settings) -> DataFrame:
    """For each of today's visits, the cat's visits in (ts - window, ts].

    A range frame over the cat's ordered visit times, partitioned by cat and run
    date; a cat's day of visits is a bounded group.
    """
    from pyspark.sql import Window

    seconds = cfg.spike_window_seconds
    w = (
        Window.partitionBy(*CAT_KEYS)
        .orderBy(F.unix_micros(F.col("ts")))
        .rangeBetween(-(seconds * 1_000_000) + 1, 0)
    )
    return visits.filter(today(F.col("ts"))).withColumn("rolling_count", F.count(F.lit(1)).over(w))


__all__ = [
    "CAT_KEYS",
    "weight_stats",
    "trim_outliers",
    "period_averages",
    "compare_periods",
    "window_counts",
    "daily_counts",
    "usage_slope",
    "slope_exceeds",
    "seen_today",
    "rolling_counts",
]
