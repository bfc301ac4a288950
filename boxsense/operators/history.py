"""Merging refetched device histories into one stored history.

The fleet service asks every device for its last seven days again and again, so
most records arrive several times. The stored history keeps, for each household
and timestamp, the rows of the first fetch that delivered that timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..model import ACTIVITY_COLUMNS
from .joins import broadcast_if_small

DEFAULT_MERGE_KEYS = ("household_id", "ts")


def replay_order(activity: DataFrame, fetches: DataFrame) -> DataFrame:
    """Activity rows with `_replay`, a sortable key of their fetch's place in the replay.

    Fetches replay by request time, then fetch id; rows of fetches missing from
    `fetches` replay after all others, by fetch id.
    """
    requests, _ = broadcast_if_small(fetches.select("fetch_id", F.col("requested_at").alias("_requested_at")))
    joined = activity.join(requests, "fetch_id", "left")
    key = F.struct(
        F.col("_requested_at").isNull().alias("unlisted"),
        F.coalesce(F.col("_requested_at"), F.timestamp_micros(F.lit(0))).alias("requested_at"),
        F.col("fetch_id"),
    )
    return joined.withColumn("_replay", key).drop("_requested_at")


def history_merge_all(activity: DataFrame, fetches: DataFrame) -> DataFrame:
    """The stored history rebuilt by replaying every fetch in request order.

    A fetch contributes all of its rows at a (household_id, ts) that no earlier
    fetch delivered; NULL ts counts as one timestamp. Repeats inside the first
    delivering fetch all stay, and a different event at a stored timestamp is lost.

    One shuffle on (household_id, ts): the group of a timestamp is only its
    copies, so no household or device is ever gathered in one task, and filters
    on `ts` pass below the window to the scan.
    """
    ordered = replay_order(activity, fetches)
    first = F.min("_replay").over(Window.partitionBy("household_id", "ts"))
    return (
        ordered.withColumn("_first", first)
        .filter(F.col("_replay") == F.col("_first"))
        .select(*ACTIVITY_COLUMNS)
    )


def history_merge_keyed(activity: DataFrame, fetches: DataFrame) -> DataFrame:
    """The same history as `history_merge_all`, decided on narrow keys first.

    The first delivering fetch of every (household_id, ts) is found by an
    aggregate over (household_id, ts, replay key) only, combined per task before
    the shuffle; rows are then kept by a semi-join on that winner. Filters that
    later steps put on other columns (event kind, text prefix) pass below the
    semi-join, so only the rows a report needs are shuffled wide, never the
    whole activity with its long diagnostic texts.
    """
    ordered = replay_order(activity, fetches)
    firsts = ordered.groupBy("household_id", "ts").agg(F.min("_replay").alias("_first"))
    cond = (
        (ordered["household_id"] == firsts["household_id"])
        & ordered["ts"].eqNullSafe(firsts["ts"])
        & (ordered["_replay"] == firsts["_first"])
    )
    return ordered.join(firsts, cond, "left_semi").select(*ACTIVITY_COLUMNS)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def incremental_merge(
    stored: DataFrame | None,
    fetched: DataFrame,
    keys: Sequence[str] = DEFAULT_MERGE_KEYS,
) -> DataFrame:
    """Stored rows plus the fetched rows whose key matches no stored row.

    Keys compare NULL as equal to NULL. The fetched rows are not merged among
    themselves, so repeats inside one batch stay. Without a stored history the
    batch is returned as it is.
    """
    if stored is None:
        return fetched
    stored_keys = stored.select(*keys)
    new_rows = fetched.join(stored_keys, _null_safe_on(fetched, stored_keys, keys), "left_anti")
    return stored.unionByName(new_rows.select(*stored.columns))


def new_rows(stored: DataFrame, fetched: DataFrame, keys: Sequence[str] = DEFAULT_MERGE_KEYS) -> DataFrame:
    """Only the fetched rows `incremental_merge` would add."""
    stored_keys = stored.select(*keys)
    return fetched.join(stored_keys, _null_safe_on(fetched, stored_keys, keys), "left_anti")


# Spark applies a row_number limit per task before the shuffle up to this n
# (spark.sql.optimizer.windowGroupLimitThreshold); above it the cap is split.
GROUP_LIMIT_THRESHOLD = 1000
CAP_SPLITS = 64


def _newest_first(*keys: str):
    return Window.partitionBy(*keys).orderBy(
        F.col("ts").desc_nulls_last(), F.col("event_id").desc(), F.col("fetch_id").desc()
    )


def _keep_newest(df: DataFrame, n: int, keys: list[str]) -> DataFrame:
    return df.withColumn("_rank", F.row_number().over(_newest_first(*keys))).filter(F.col("_rank") <= n).drop("_rank")


def history_cap(activity: DataFrame, n: int, splits: int | None = None) -> DataFrame:
    """At most the newest `n` records of each device, as a capped fetch returns them.

    Newest by ts (NULL last), then event_id, then fetch_id. For n up to Spark's
    window group-limit threshold the limit is applied per task before the
    shuffle, so a device with a huge history never ships more than n rows from
    any task. For larger n (or when `splits` is given) each device is first cut
    to its newest n rows within each of `splits` hash slices, then to n overall:
    exact, and no task ever ranks more than `splits` x n rows of one device.
    """
    keys = ["household_id", "device_id"]
    if splits is None and n <= GROUP_LIMIT_THRESHOLD:
        return _keep_newest(activity, n, keys)
    slices = splits or CAP_SPLITS
    sliced = activity.withColumn("_slice", F.pmod(F.xxhash64("event_id", "fetch_id", "ts"), F.lit(slices)))
    candidates = _keep_newest(sliced, n, keys + ["_slice"]).drop("_slice")
    return _keep_newest(candidates, n, keys)


def event_dedup_by_identity(activity: DataFrame) -> DataFrame:
    """One row per device event with how often and in which fetches it arrived.

    Values come from the copy of the smallest fetch_id; the aggregation is
    partial per task, so refetched copies are combined before the shuffle.
    """
    first_copy = F.min(F.struct("fetch_id", "ts", "action_kind", "action", "logged_at"))
    return (
        activity.groupBy("household_id", "device_id", "event_id")
        .agg(
            first_copy.alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("fetch_id")).cast("long").alias("fetches"),
        )
        .select(
            "household_id",
            "device_id",
            "event_id",
            F.col("_first.ts").alias("ts"),
            F.col("_first.action_kind").alias("action_kind"),
            F.col("_first.action").alias("action"),
            F.col("_first.logged_at").alias("logged_at"),
            "copies",
            "fetches",
            F.col("_first.fetch_id").alias("first_fetch_id"),
        )
    )
