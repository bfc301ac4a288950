"""Persisted tables: the history, the event and quarantine tables, alerts and outbox.

All writes go through Spark's file commit protocol, so a failed job leaves no
partial task output behind. Appends are made idempotent by content: the rows to
add are always recomputed against what the table holds now, and every key group
is written by a single task, so a rerun after a stop at any point adds exactly
the groups still missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timecols import utc_date
from ..model import ACTIVITY_SCHEMA, ALERT_SCHEMA
from ..operators.history import DEFAULT_MERGE_KEYS, new_rows

HISTORY_SCHEMA = T.StructType(ACTIVITY_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date(F.col("ts")))


def _by_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows by date, then key: each task writes a few date
    folders, and every key group (whose date follows from its ts) stays in one task."""
    return df.repartitionByRange("event_date", *keys)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The persisted history, with `event_date` as the partition column."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def write_history(df: DataFrame, path: str, keys: Sequence[str] = DEFAULT_MERGE_KEYS) -> None:
    """Replace the history table at `path` with `df`, partitioned by event_date."""
    _by_date(with_event_date(df), keys).write.mode("overwrite").partitionBy("event_date").parquet(path)


def append_history(
    spark: SparkSession, fetched: DataFrame, path: str, keys: Sequence[str] = DEFAULT_MERGE_KEYS
) -> None:
    """Append the fetched rows whose key the stored history lacks.

    Rows are grouped by key before writing, so each key's rows sit in one file;
    rerunning after a complete or a partial commit adds only the missing groups.
    """
    if not exists(spark, path):
        write_history(fetched, path, keys)
        return
    dated = with_event_date(fetched)
    stored = read_history(spark, path)
    if "ts" in keys:
        # Only partitions of the batch's own dates can hold matching keys, so the
        # stored side is pruned to them (plus the NULL-time partition).
        span = dated.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
        in_span = F.col("event_date").isNull()
        if span["lo"] is not None:
            in_span = in_span | F.col("event_date").between(F.lit(span["lo"]), F.lit(span["hi"]))
        stored = stored.filter(in_span)
    adds = new_rows(stored.drop("event_date"), dated.drop("event_date"), keys)
    _by_date(with_event_date(adds), keys).write.mode("append").partitionBy("event_date").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write `df`, replacing only the partitions it has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _files_of_runs(
    spark: SparkSession, path: str, first: dt.date, last: dt.date, suites: Sequence[str]
) -> set[tuple[dt.date, str, str]]:
    """The stored files of the runs that hold rows; files, not rows, reach the driver."""
    try:
        stored = spark.read.schema("date date, suite string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    of_run = stored.filter(F.col("suite").isin(*suites) & F.col("date").between(F.lit(first), F.lit(last)))
    return {tuple(r) for r in of_run.select("date", "suite", "_metadata.file_path").distinct().collect()}


def _replace_runs(rows: DataFrame, path: str, first: dt.date, last: dt.date, suites: Sequence[str]) -> None:
    """Replace the rows of some suites on all dates of a run; dates without new rows are left empty.

    `rows` holds the suite of each row, unless there is only one.
    """
    spark = rows.sparkSession
    before = _files_of_runs(spark, path, first, last, suites)
    if "suite" not in rows.columns:
        rows = rows.withColumn("suite", F.lit(suites[0]))
    replace_partitions(rows.hint("rebalance", "date", "suite"), path, ["date", "suite"])
    if before:
        # Files that outlived the write belong to dates that have no rows any more.
        stale = {(date, suite) for date, suite, _ in before & _files_of_runs(spark, path, first, last, suites)}
        nothing = spark.createDataFrame([], T.StructType([f for f in rows.schema.fields if f.name not in ("date", "suite")]))
        for date, suite in sorted(stale):
            nothing.write.mode("overwrite").parquet(f"{path}/date={date}/suite={suite}")


def write_alerts(alerts: DataFrame, path: str, first: dt.date, last: dt.date, *suites: str) -> None:
    """Upsert a run's alerts: each (date, suite) of the run is replaced as a whole."""
    _replace_runs(alerts, path, first, last, suites)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table by its declared schema; an empty one when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


ALERT_STORE_SCHEMA = T.StructType(
    ALERT_SCHEMA.fields + [T.StructField("suite", T.StringType())]
)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, ALERT_STORE_SCHEMA)


OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.LongType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("suite", T.StringType()),
    ]
)


def write_outbox(digests: DataFrame, path: str, first: dt.date, last: dt.date, *suites: str) -> None:
    """Upsert digests: each (date, suite) of the run is replaced as a whole."""
    _replace_runs(digests.select(*[f.name for f in OUTBOX_SCHEMA.fields if f.name in digests.columns]), path, first, last, suites)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, OUTBOX_SCHEMA)
