"""Absence alerts from the live stream.

Absence has no event to react to, so a day's alerts are raised when the stream itself,
by the arrival times it carries, has passed the day's end. That needs no event from the
household: cats of silent boxes are reported like all others. A visit that arrives later
counts for its own day and withdraws the alert.

Every batch commits which cats it saw on which day and how far it reached. What is read
per batch are the days that it ends or touches, never the stream's whole past. A repeated
batch overwrites its own partitions, so a restart from the checkpoint changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timecols import utc_date
from ..model import ALERT_COLUMNS, RULE_ABSENCE, RunDates
from ..operators import attribution, parse
from ..operators.rules import absence_details
from ..sources.store import read_or_empty, replace_partitions
from .pipelines import start_batches

CAT_DAY = ["household_id", "cat_name", "date"]
CAT_DAY_SCHEMA = "household_id long, cat_name string, date date, batch_id long"
REACHED_SCHEMA = "reached date, batch_id long"


def _read(spark: SparkSession, out_dir: str, name: str, schema: str = CAT_DAY_SCHEMA) -> DataFrame:
    return read_or_empty(spark, os.path.join(out_dir, name), schema)


def _reached(spark: SparkSession, out_dir: str, before: int | None = None) -> dt.date | None:
    """The date that the stream has come to, by the batches before this one."""
    reached = _read(spark, out_dir, "reached", REACHED_SCHEMA)
    if before is not None:
        reached = reached.filter(F.col("batch_id") < before)
    return reached.agg(F.max("reached").alias("d")).first()["d"]


def _raise(profiles: DataFrame, out_dir: str, dates: RunDates, batch_id: int) -> None:
    """Alerts for every cat that no batch so far saw on these dates, which are over now."""
    spark = profiles.sparkSession
    days = F.explode(F.sequence(F.lit(dates.first), F.lit(dates.last))).alias("date")
    cats = profiles.select("household_id", "cat_name").distinct().select("household_id", "cat_name", days)
    seen = _read(spark, out_dir, "seen").filter(
        F.col("date").between(F.lit(dates.first), F.lit(dates.last)) & (F.col("batch_id") <= batch_id)
    )
    missing = cats.join(seen, CAT_DAY, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
    replace_partitions(missing, os.path.join(out_dir, "raised"), ["date", "batch_id"])


def absence_stream(
    activity_stream: DataFrame,
    status_labels: DataFrame,
    profiles: DataFrame,
    dates: RunDates,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise and withdraw absence alerts of `dates` as activity arrives.

    Refetched copies need no removal: a cat seen twice is a cat seen.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        visits = attribution.attribute_visits(parse.parse_events(batch, status_labels), profiles)
        seen = visits.select("household_id", "cat_name", utc_date(F.col("ts")).alias("date")).distinct()
        seen = seen.filter(F.col("date").between(F.lit(dates.first), F.lit(dates.last)))
        seen = seen.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        replace_partitions(seen, os.path.join(out_dir, "seen"), ["date", "batch_id"])

        before = _reached(spark, out_dir, batch_id) or dates.first
        now = batch.agg(F.max(utc_date(F.col("logged_at"))).alias("d")).first()["d"] or before
        late = seen.filter(F.col("date") < F.lit(before)).drop("batch_id")
        touched = [r["date"] for r in late.select("date").distinct().collect()]
        if touched:
            raised = _read(spark, out_dir, "raised").filter(F.col("date").isin(touched) & (F.col("batch_id") < batch_id))
            back = late.join(raised, CAT_DAY, "left_semi").withColumn("batch_id", F.lit(batch_id).cast("long"))
            replace_partitions(back, os.path.join(out_dir, "withdrawn"), ["date", "batch_id"])
        over = RunDates(max(before, dates.first), min(now - dt.timedelta(days=1), dates.last))
        if over.days > 0:
            _raise(profiles, out_dir, over, batch_id)
        row = spark.createDataFrame([(max(before, now), batch_id)], REACHED_SCHEMA)
        replace_partitions(row, os.path.join(out_dir, "reached"), ["batch_id"])
        seen.unpersist()

    return start_batches(activity_stream, handle, checkpoint, available_now)


def end_stream(profiles: DataFrame, dates: RunDates, out_dir: str) -> None:
    """Raise the alerts of the dates that were still open when the stream ended for good."""
    spark = profiles.sparkSession
    open_from = max(_reached(spark, out_dir) or dates.first, dates.first)
    if open_from <= dates.last:
        last_batch = _read(spark, out_dir, "reached", REACHED_SCHEMA).agg(F.max("batch_id").alias("b")).first()["b"]
        _raise(profiles, out_dir, RunDates(open_from, dates.last), 0 if last_batch is None else last_batch + 1)


def read_absence_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand: raised and not withdrawn."""
    standing = _read(spark, out_dir, "raised").join(_read(spark, out_dir, "withdrawn"), CAT_DAY, "left_anti")
    return standing.select(
        *CAT_DAY,
        F.lit(RULE_ABSENCE).alias("rule_triggered"),
        absence_details().alias("details"),
        F.lit(None).cast("timestamp").alias("evidence_ts"),
    ).select(*ALERT_COLUMNS)
