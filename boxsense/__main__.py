"""Command line for scheduled runs, meant for spark-submit or `python -m boxsense`.

    python -m boxsense daily   --tables DIR --out DIR [--date YYYY-MM-DD] [--history PATH] [--settings FILE]
    python -m boxsense hourly  --tables DIR --out DIR [--date YYYY-MM-DD] [--history PATH] [--settings FILE] [--hour N]
    python -m boxsense replay  --tables DIR --out DIR --first D --last D [--suite daily|hourly] [--settings FILE]
    python -m boxsense refresh --tables DIR --out DIR
    python -m boxsense ingest  --tables DIR --out DIR [--history PATH]

`daily` and `hourly` write alerts and digests under OUT/alerts and OUT/outbox,
replacing only the run's (date, suite) partitions. With `--history` they alert
from that persisted history alone, without reading any fetch. `hourly --hour N`
is the run N hours after the day began: it sends only alerts that no earlier
hour's run sent. `refresh` brings the history table OUT/history up to date with
every fetch; `ingest` writes the typed event table and the quarantine under OUT.
`--settings` names a JSON file with the thresholds that differ from the defaults.
Cluster settings come from spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from .model import DEFAULT_SETTINGS, RunDates, Settings, as_date
from .plans import catalog, jobs
from .sources import store
from .sources.tables import Tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="boxsense")
    p.add_argument("command", choices=["daily", "hourly", "replay", "refresh", "ingest"])
    p.add_argument("--tables", required=True, help="folder holding the fleet Parquet tables")
    p.add_argument("--out", required=True, help="folder the run writes to")
    p.add_argument("--date", help="evaluation date (default: today, UTC)")
    p.add_argument("--first", help="first replay date")
    p.add_argument("--last", help="last replay date")
    p.add_argument("--suite", default="daily", choices=["daily", "hourly"])
    p.add_argument("--history", help="read this persisted history table instead of merging the fetches")
    p.add_argument("--settings", help="JSON file with the rule settings that differ from the defaults")
    p.add_argument("--hour", type=int, choices=range(1, 25), help="hourly: send only what no earlier hour's run sent")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"boxsense-{args.command}").getOrCreate()
    cfg = Settings.from_file(args.settings) if args.settings else DEFAULT_SETTINGS
    fleet = catalog.Fleet(spark, args.tables, cfg, stored=args.history)
    if args.command in ("daily", "hourly"):
        day = as_date(args.date) if args.date else dt.datetime.now(dt.timezone.utc).date()
        if args.hour and args.command == "hourly":
            t, events = fleet.tables, fleet.events(keep=("logged_at",))
            digests = jobs.hourly_new_alert_run(spark, events, t.cat_profiles, t.households, day, [args.hour], cfg, args.out)
        else:
            digests = jobs.alert_run(spark, fleet.inputs(RunDates.single(day)), fleet.tables.households, args.out, args.command)
        print(f"{digests.count()} digests for {day}")
    elif args.command == "replay":
        span = RunDates(as_date(args.first), as_date(args.last))
        alerts = jobs.alert_backfill(spark, fleet.inputs(span), os.path.join(args.out, "alerts"), args.suite)
        print(f"{alerts.count()} {args.suite} alerts for {span.first} to {span.last}")
    elif args.command == "refresh":
        t = Tables(spark, args.tables)
        table = jobs.history_refresh(spark, t.activity_log, t.fetches, os.path.join(args.out, "history"))
        print(f"history holds {table.count()} rows")
    else:
        t = Tables(spark, args.tables)
        merged = store.read_history(spark, args.history) if args.history else None
        events = jobs.activity_export_ingest(spark, t.activity_log, t.fetches, t.status_labels, args.out, merged)
        print(f"{events.count()} events written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
