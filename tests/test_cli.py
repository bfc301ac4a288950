"""The command line runs the scheduled jobs against a table folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from boxsense.__main__ import main
from boxsense.plans import catalog
from boxsense.sources import store


def test_daily_and_hourly_runs_write_their_partitions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="boxsense-cli-")
    assert main(["daily", "--tables", sf0001, "--out", out, "--date", "2026-10-12"]) == 0
    assert main(["hourly", "--tables", sf0001, "--out", out, "--date", "2026-10-12"]) == 0
    alerts = store.read_alerts(spark, os.path.join(out, "alerts"))
    daily = alerts.filter(F.col("suite") == "daily").count()
    assert daily == catalog.daily_alerts(spark, sf0001).count() > 0
    assert alerts.filter(F.col("suite") == "hourly").count() == catalog.hourly_alerts(spark, sf0001).count()


def test_refresh_then_ingest_from_the_kept_history(spark, sf0001):
    out = tempfile.mkdtemp(prefix="boxsense-cli-")
    assert main(["refresh", "--tables", sf0001, "--out", out]) == 0
    ingest = os.path.join(out, "ingest")
    assert main(["ingest", "--tables", sf0001, "--out", ingest, "--history", os.path.join(out, "history")]) == 0
    events = spark.read.parquet(os.path.join(ingest, "events"))
    assert events.count() == catalog.Fleet(spark, sf0001).events().count()
