"""One report row per configured cat and week, for owners and vets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import utc_date, utc_instant

WEEK_DAYS = 7
# More visits than this make a busy day.
USUAL_VISITS = 4


def weekly_cat_report(visits: DataFrame, alerts: DataFrame, profiles: DataFrame, week_end: dt.date) -> DataFrame:
    """Visits, weight, unseen and busy days and alerts of each configured cat in the week
    that ends on `week_end`, beside visits and weight of the week before.

    Visits are counted per cat and day first, so a household with very many readings
    moves as few rows as any other. Cats without a visit have no mean weight. Repeated
    visits and alerts count every time; profiles of the same name are one cat.
    """
    cat = ["household_id", "cat_name"]
    in_weeks = (F.col("ts") >= F.lit(utc_instant(week_end, 1 - 2 * WEEK_DAYS))) & (F.col("ts") < F.lit(utc_instant(week_end, 1)))
    per_day = visits.filter(in_weeks).groupBy(*cat, utc_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("pounds"))
    this, before = (F.col("day") > F.lit(week_end - dt.timedelta(WEEK_DAYS)), F.col("day") <= F.lit(week_end - dt.timedelta(WEEK_DAYS)))

    def total(column: str, week: Column) -> Column:
        return F.sum(F.when(week, F.col(column)))

    weeks = per_day.groupBy(*cat).agg(
        total("n", this).alias("visits"),
        total("n", before).alias("visits_before"),
        (total("pounds", this) / total("n", this)).alias("mean_weight"),
        (total("pounds", before) / total("n", before)).alias("mean_weight_before"),
        F.count_if(this).alias("days_seen"),
        F.count_if(this & (F.col("n") > USUAL_VISITS)).alias("busy_days"),
    )
    of_week = F.col("date").between(F.lit(week_end - dt.timedelta(WEEK_DAYS - 1)), F.lit(week_end))
    warned = alerts.filter(of_week).groupBy(*cat).agg(F.count(F.lit(1)).alias("alerts"))
    joined = profiles.select(*cat).distinct().join(weeks, cat, "left").join(warned, cat, "left")
    counts = joined.na.fill(0, ["visits", "visits_before", "days_seen", "busy_days", "alerts"])
    return counts.select(
        "household_id",
        F.lit(week_end).alias("week_end"),
        "cat_name",
        "visits",
        "visits_before",
        "mean_weight",
        "mean_weight_before",
        (F.lit(WEEK_DAYS) - F.col("days_seen")).cast("long").alias("days_unseen"),
        "busy_days",
        "alerts",
    )
