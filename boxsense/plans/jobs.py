"""Whole jobs that persist their results: history refresh, ingest, alert runs, outbox.

Every job takes the locations it writes as arguments and is safe to rerun:
history appends are idempotent by content, and alert and digest tables are
upserted per (date, suite) partition. The `*_report` wrappers at the end run a
job into a fresh folder under the session's checkpoint folder and return what
it wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import (
    ACTIVITY_COLUMNS,
    ALERT_COLUMNS,
    DAILY_RULE_ORDER,
    EVENT_COLUMNS,
    HOURLY_RULE_ORDER,
    RunDates,
    Settings,
)
from ..functions.timecols import midnight_lit
from ..operators import attribution, digest, history, hourly, localdays, parse, rules, weekly
from ..sources import store
from ..sources.tables import Tables
from ..sources.workspace import fresh_run_dir
from . import catalog

OUTBOX_COLUMNS = ["household_id", "date", "recipient", "subject", "body"]


# --- history ---------------------------------------------------------------------


def history_append(
    spark: SparkSession, stored: DataFrame, fetched: DataFrame, path: str, initialise: bool = True
) -> DataFrame:
    """Write `stored` as the history table (when initialising), append the fetched
    rows it lacks, and return the whole table read back."""
    if initialise:
        store.write_history(stored, path)
    store.append_history(spark, fetched, path)
    return store.read_history(spark, path)


LEDGER_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType())])


def history_refresh(
    spark: SparkSession,
    activity: DataFrame,
    fetches: DataFrame,
    path: str,
    ledger_path: str | None = None,
) -> DataFrame:
    """Apply every fetch that the persisted history lacks, in replay order; resumable.

    The ledger names the fetches applied so far, so a later fetch is found whatever
    day it was made on. All new fetches are merged in one pass, which equals
    applying them one by one, and appended at once; then their ids are recorded. A
    run that stopped in between appends nothing the second time.
    """
    ledger_path = ledger_path or path.rstrip("/") + "_applied_fetches"
    applied = store.read_or_empty(spark, ledger_path, LEDGER_SCHEMA).distinct()
    new = activity.join(applied, "fetch_id", "left_anti").select(*ACTIVITY_COLUMNS)
    ids = new.select("fetch_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    if not ids.isEmpty():
        store.append_history(spark, history.history_merge_all(new, fetches), path)
        ids.write.mode("append").parquet(ledger_path)
    ids.unpersist()
    return store.read_history(spark, path)


# --- ingest ----------------------------------------------------------------------


def activity_export_ingest(
    spark: SparkSession,
    activity: DataFrame,
    fetches: DataFrame,
    status_labels: DataFrame,
    out_dir: str,
    merged: DataFrame | None = None,
) -> DataFrame:
    """Merge, parse and write the typed event table; rejected rows go to quarantine.

    Pass `merged` (for instance the table kept by `history_refresh`) to parse an
    already merged history instead of replaying the fetches again. Both tables
    are rewritten whole, so a rerun over the same input leaves them unchanged.
    Returns the event table read back.
    """
    if merged is None:
        merged = history.history_merge_all(activity, fetches)
    merged = merged.select(*ACTIVITY_COLUMNS)
    classified = parse.classify(merged, status_labels).persist(StorageLevel.MEMORY_AND_DISK)
    events_path = os.path.join(out_dir, "events")
    quarantine_path = os.path.join(out_dir, "quarantine")
    accepted = classified.filter(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)
    (
        store.with_event_date(accepted)
        .repartitionByRange("event_date", "household_id", "device_id")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(events_path)
    )
    rejected = classified.filter(F.col("reject_reason").isNotNull()).select(*ACTIVITY_COLUMNS, "reject_reason")
    rejected.write.mode("overwrite").parquet(quarantine_path)
    classified.unpersist()
    return spark.read.parquet(events_path).select(*EVENT_COLUMNS, "event_date")


# --- alert runs --------------------------------------------------------------------


def alert_run(
    spark: SparkSession,
    inputs: rules.RuleInputs,
    households: DataFrame,
    out_dir: str,
    suite: str = "daily",
) -> DataFrame:
    """Run a suite for the inputs' dates, upsert its alerts and digests, and
    return the digests of those dates read back."""
    dates = inputs.dates
    inputs = dataclasses.replace(inputs, keep=True, _made={})
    alerts = rules.daily_alerts(inputs) if suite == "daily" else rules.hourly_alerts(inputs)
    alerts = alerts.persist(StorageLevel.MEMORY_AND_DISK)
    alerts_path = os.path.join(out_dir, "alerts")
    outbox_path = os.path.join(out_dir, "outbox")
    store.write_alerts(alerts, alerts_path, dates.first, dates.last, suite)
    order = DAILY_RULE_ORDER if suite == "daily" else HOURLY_RULE_ORDER
    digests = digest.digest_outbox(alerts, households, inputs.cfg.digest_prefix, order)
    store.write_outbox(digests, outbox_path, dates.first, dates.last, suite)
    alerts.unpersist()
    inputs.release()
    out = store.read_outbox(spark, outbox_path)
    return out.filter(
        (F.col("suite") == suite) & F.col("date").between(F.lit(dates.first), F.lit(dates.last))
    ).select(*OUTBOX_COLUMNS)


def alert_backfill(
    spark: SparkSession, inputs: rules.RuleInputs, path: str, suite: str = "daily"
) -> DataFrame:
    """Replay a suite for every date of the inputs in one plan, upsert the alerts
    partitioned by date, and return the replayed rows read back."""
    dates = inputs.dates
    inputs = dataclasses.replace(inputs, keep=True, _made={})
    alerts = rules.daily_alerts(inputs) if suite == "daily" else rules.hourly_alerts(inputs)
    store.write_alerts(alerts, path, dates.first, dates.last, suite)
    inputs.release()
    out = store.read_alerts(spark, path)
    return out.filter(
        (F.col("suite") == suite) & F.col("date").between(F.lit(dates.first), F.lit(dates.last))
    ).select(*ALERT_COLUMNS)


def hour_suite(hour: int) -> str:
    """The suite name under which the run `hour` hours into a day keeps its alerts and digests."""
    return f"hourly-{hour:02d}"


def hourly_new_alert_run(
    spark: SparkSession,
    events: DataFrame,
    profiles: DataFrame,
    households: DataFrame,
    day: dt.date,
    hours: Sequence[int],
    cfg: Settings,
    out_dir: str,
) -> DataFrame:
    """The hourly runs of `day` at these hours after its start, 1 to 24, one after another.

    Each run sends a household only the alerts that no earlier run found. The alert
    table remembers them: its rows of the day's earlier hours are left out, so a
    scheduler may start one run at a time or replay many at once. A rerun replaces
    its own hours only. `events` carry `logged_at`. Returns the hours' digests with
    `run_at`.
    """
    hours = sorted(hours)
    suites = [hour_suite(h) for h in hours]
    alerts_path, outbox_path = os.path.join(out_dir, "alerts"), os.path.join(out_dir, "outbox")
    earlier = (
        store.read_alerts(spark, alerts_path)
        .filter((F.col("date") == F.lit(day)) & F.col("suite").startswith("hourly-") & (F.col("suite") < suites[0]))
        .select(*hourly.ALERT_IDENTITY)
    )
    found = hourly.new_alerts(events, profiles, day, hours, cfg).join(earlier, hourly.ALERT_IDENTITY, "left_anti")
    named = found.withColumn("suite", F.format_string("hourly-%02d", "run")).select(*ALERT_COLUMNS, "suite")
    new = named.persist(StorageLevel.MEMORY_AND_DISK)
    digests = digest.digest_outbox(new, households, cfg.digest_prefix, HOURLY_RULE_ORDER, ["household_id", "date", "suite"])
    store.write_outbox(digests, outbox_path, day, day, *suites)
    store.write_alerts(new, alerts_path, day, day, *suites)
    new.unpersist()
    run_at = F.timestamp_seconds(
        F.unix_seconds(midnight_lit(day)) + 3600 * F.substring("suite", len("hourly-") + 1, 2).cast("int")
    )
    out = store.read_outbox(spark, outbox_path)
    return out.filter((F.col("date") == F.lit(day)) & F.col("suite").isin(*suites)).select(
        "household_id", "date", run_at.alias("run_at"), "recipient", "subject", "body"
    )


def stored_inputs(
    spark: SparkSession,
    history_path: str,
    status_labels: DataFrame,
    profiles: DataFrame,
    dates: RunDates,
    cfg: Settings = catalog.DEFAULT_SETTINGS,
) -> rules.RuleInputs:
    """Rule inputs read from the persisted history alone, without any fetch."""
    return rules.RuleInputs(parse.parse_events(store.read_history(spark, history_path), status_labels), profiles, dates, cfg)


def both_suites(inputs: rules.RuleInputs) -> DataFrame:
    """Alerts of the daily and the hourly suite with their suite, duplicates kept."""
    daily = rules.daily_alerts(inputs).withColumn("suite", F.lit("daily"))
    return daily.unionByName(rules.hourly_alerts(inputs).withColumn("suite", F.lit("hourly")))


def stored_history_alert_run(
    spark: SparkSession,
    activity: DataFrame,
    fetches: DataFrame,
    status_labels: DataFrame,
    profiles: DataFrame,
    day: dt.date,
    out_dir: str,
    cfg: Settings = catalog.DEFAULT_SETTINGS,
) -> DataFrame:
    """Alert from the stored history, refresh it with every fetch it lacks, alert again.

    The history lies in OUT/history; without one there, it is first built from the
    fetches made up to the end of `day`. Returns the alerts of both runs with
    `run`, 'stored' or 'refreshed'; both are kept under OUT/alerts-stored and
    OUT/alerts-refreshed.
    """
    path = os.path.join(out_dir, "history")
    if not store.exists(spark, path):
        made = fetches.filter(F.col("requested_at") < midnight_lit(day, 1)).select("fetch_id")
        history_refresh(spark, activity.join(made, "fetch_id", "left_semi"), fetches, path)
    runs = []
    for run in ("stored", "refreshed"):
        if run == "refreshed":
            history_refresh(spark, activity, fetches, path)
        inputs = stored_inputs(spark, path, status_labels, profiles, RunDates.single(day), cfg)
        kept = dataclasses.replace(inputs, keep=True)
        alerts_path = os.path.join(out_dir, f"alerts-{run}")
        store.write_alerts(both_suites(kept), alerts_path, day, day, "daily", "hourly")
        kept.release()
        runs.append(store.read_alerts(spark, alerts_path).filter(F.col("date") == F.lit(day)).withColumn("run", F.lit(run)))
    return runs[0].unionByName(runs[1]).select("run", "suite", *ALERT_COLUMNS)


def local_digest_run(
    spark: SparkSession,
    events: DataFrame,
    profiles: DataFrame,
    households: DataFrame,
    day: dt.date,
    cfg: Settings,
    out_dir: str,
) -> DataFrame:
    """Daily and hourly digests of `day` as each household's own calendar has it,
    written to OUT/outbox by date and suite; returned with their suite."""
    path = os.path.join(out_dir, "outbox")
    daily, of_hours = localdays.local_alerts(spark, events, profiles, households, day, cfg)
    for suite, alerts, order in (("daily", daily, DAILY_RULE_ORDER), ("hourly", of_hours, HOURLY_RULE_ORDER)):
        store.write_outbox(digest.digest_outbox(alerts, households, cfg.digest_prefix, order), path, day, day, suite)
    out = store.read_outbox(spark, path).filter((F.col("date") == F.lit(day)) & F.col("suite").isin("daily", "hourly"))
    return out.select("household_id", "date", "suite", "recipient", "subject", "body")


def weekly_report_run(spark: SparkSession, events: DataFrame, profiles: DataFrame, week_end: dt.date, cfg: Settings, path: str) -> DataFrame:
    """Run both suites for every date of the week that ends on `week_end`, store its report and return it.

    Each week has its own partition of the table at `path`; a rerun replaces that alone.
    """
    dates = RunDates(week_end - dt.timedelta(weekly.WEEK_DAYS - 1), week_end)
    inputs = rules.RuleInputs(events, profiles, dates, cfg, keep=True)
    visits = attribution.attribute_visits(events, profiles)
    report = weekly.weekly_cat_report(visits, both_suites(inputs), profiles, week_end)
    report.drop("week_end").write.mode("overwrite").parquet(f"{path}/week_end={week_end}")
    inputs.release()
    return spark.read.schema(report.schema).parquet(path).filter(F.col("week_end") == F.lit(week_end)).select(*report.columns)


# --- reports over a table folder ------------------------------------------------


def history_append_report(spark: SparkSession, tables_dir: str, cut: dt.datetime = catalog.MERGE_CUT) -> DataFrame:
    """The merged history persisted by appending the batch fetched from `cut` on."""
    stored, fetched = catalog._split_at_cut(spark, tables_dir, cut)
    path = os.path.join(fresh_run_dir(spark, "history_append"), "history")
    return history_append(spark, stored, fetched, path)


def history_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch applied to a fresh persisted history in replay order."""
    t = Tables(spark, tables_dir)
    path = os.path.join(fresh_run_dir(spark, "history_refresh"), "history")
    return history_refresh(spark, t.activity_log, t.fetches, path)


def activity_export_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table written by a fresh ingest run, read back."""
    t = Tables(spark, tables_dir)
    out = fresh_run_dir(spark, "ingest")
    return activity_export_ingest(spark, t.activity_log, t.fetches, t.status_labels, out)


def digest_outbox_report(spark: SparkSession, tables_dir: str, as_of: dt.date = catalog.REPORT_DATE) -> DataFrame:
    """Digests of the daily alerts of `as_of`, written to an outbox partitioned by date."""
    t = Tables(spark, tables_dir)
    alerts = catalog.daily_alerts(spark, tables_dir, as_of)
    digests = digest.digest_outbox(alerts, t.households)
    path = os.path.join(fresh_run_dir(spark, "outbox"), "outbox")
    store.write_outbox(digests, path, as_of, as_of, "daily")
    return store.read_outbox(spark, path).filter(F.col("date") == F.lit(as_of)).select(*OUTBOX_COLUMNS)


def daily_alert_job(spark: SparkSession, tables_dir: str, as_of: dt.date = catalog.REPORT_DATE) -> DataFrame:
    """The daily job for `as_of`: alerts and digests written, digests returned."""
    fleet = catalog.Fleet(spark, tables_dir)
    out = fresh_run_dir(spark, "daily")
    return alert_run(spark, fleet.inputs(RunDates.single(as_of)), fleet.tables.households, out, "daily")


def hourly_alert_job(spark: SparkSession, tables_dir: str, as_of: dt.date = catalog.REPORT_DATE) -> DataFrame:
    """The hourly job for `as_of`: alerts and digests written, digests returned."""
    fleet = catalog.Fleet(spark, tables_dir)
    out = fresh_run_dir(spark, "hourly")
    return alert_run(spark, fleet.inputs(RunDates.single(as_of)), fleet.tables.households, out, "hourly")


def alert_replay_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily suite replayed for every date of the span, written by date."""
    fleet = catalog.Fleet(spark, tables_dir)
    path = os.path.join(fresh_run_dir(spark, "replay"), "alerts")
    return alert_backfill(spark, fleet.inputs(catalog.replay_span()), path, "daily")


def hourly_replay_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly suite replayed for every date of the span, written by date."""
    fleet = catalog.Fleet(spark, tables_dir)
    path = os.path.join(fresh_run_dir(spark, "hourly-replay"), "alerts")
    return alert_backfill(spark, fleet.inputs(catalog.replay_span()), path, "hourly")


CORRECTION_FIRST = dt.date(2026, 10, 10)
CORRECTION_LAST = dt.date(2026, 10, 12)


def alert_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A persistent alert table kept by upserts: the daily replay, the hourly
    replay, then a daily correction run over three dates."""
    fleet = catalog.Fleet(spark, tables_dir)
    path = os.path.join(fresh_run_dir(spark, "alert-store"), "alerts")
    span = catalog.replay_span()
    inputs = fleet.stored_inputs(RunDates(min(span.first, CORRECTION_FIRST), max(span.last, CORRECTION_LAST)))
    for dates, suite in ((span, "daily"), (span, "hourly"), (RunDates(CORRECTION_FIRST, CORRECTION_LAST), "daily")):
        alert_backfill(spark, dataclasses.replace(inputs, dates=dates), path, suite)
    return store.read_alerts(spark, path).select(
        "household_id", "date", "suite", "cat_name", "rule_triggered", "details", "evidence_ts"
    )


def hourly_new_alert_digests(spark: SparkSession, tables_dir: str, as_of: dt.date = catalog.REPORT_DATE) -> DataFrame:
    """The digests that 24 hourly runs of `as_of` send, each with new alerts only."""
    fleet = catalog.Fleet(spark, tables_dir)
    t, out = fleet.tables, fresh_run_dir(spark, "hourly-new")
    events = fleet.events(keep=("logged_at",))
    return hourly_new_alert_run(spark, events, t.cat_profiles, t.households, as_of, range(1, 25), fleet.cfg, out)


def stored_history_alert_report(spark: SparkSession, tables_dir: str, as_of: dt.date = catalog.REPORT_DATE) -> DataFrame:
    """Alerts of `as_of` from the history stored by its end, and again after a refresh."""
    t, out = Tables(spark, tables_dir), fresh_run_dir(spark, "stored-history")
    return stored_history_alert_run(spark, t.activity_log, t.fetches, t.status_labels, t.cat_profiles, as_of, out)


def household_local_digests(spark: SparkSession, tables_dir: str, as_of: dt.date = catalog.REPORT_DATE) -> DataFrame:
    """Both suites' digests for `as_of` in every household's own time zone."""
    fleet = catalog.Fleet(spark, tables_dir)
    t, out = fleet.tables, fresh_run_dir(spark, "local-digests")
    return local_digest_run(spark, fleet.events(), t.cat_profiles, t.households, as_of, fleet.cfg, out)


def weekly_cat_report(spark: SparkSession, tables_dir: str, week_end: dt.date = catalog.REPORT_DATE) -> DataFrame:
    """The report of every configured cat for the week that ends on `week_end`."""
    fleet = catalog.Fleet(spark, tables_dir)
    path = os.path.join(fresh_run_dir(spark, "weekly"), "cats")
    return weekly_report_run(spark, fleet.events(), fleet.tables.cat_profiles, week_end, fleet.cfg, path)


SENSITIVE_SETTINGS = os.path.join(os.path.dirname(__file__), "sensitive_settings.json")


def own_settings_alerts(
    spark: SparkSession, tables_dir: str, as_of: dt.date = catalog.REPORT_DATE, settings_file: str = SENSITIVE_SETTINGS
) -> DataFrame:
    """Both suites under the settings of a file and each device's own cycle delay."""
    fleet = catalog.Fleet(spark, tables_dir, Settings.from_file(settings_file))
    inputs = dataclasses.replace(fleet.inputs(RunDates.single(as_of)), devices=fleet.tables.devices)
    return both_suites(inputs).select("suite", *ALERT_COLUMNS)
