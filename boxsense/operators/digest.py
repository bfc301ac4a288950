"""Digests: one subject and body per household and date, built by aggregation.

A household's alerts of one day are bounded by its cats times the rules, so they
are gathered into one sorted array per (household_id, date) and rendered with
higher-order functions; nothing passes through the Python driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import DAILY_RULE_ORDER
from .joins import dimension_join

DIGEST_KEYS = ["household_id", "date"]


def _sorted_alerts(alerts: DataFrame, rule_order: Sequence[str], keys: Sequence[str] = DIGEST_KEYS) -> DataFrame:
    order = F.array(*[F.lit(r) for r in rule_order])
    pos = F.array_position(order, F.col("rule_triggered"))
    item = F.struct(
        F.when(pos == 0, F.lit(len(rule_order) + 1)).otherwise(pos).alias("pos"),
        F.col("cat_name").alias("cat"),
        F.col("evidence_ts").isNotNull().alias("has_ts"),
        F.coalesce(F.col("evidence_ts"), F.timestamp_micros(F.lit(0))).alias("ts"),
        F.coalesce(F.col("details"), F.lit("")).alias("details"),
        F.coalesce(F.col("rule_triggered"), F.lit("")).alias("rule"),
    )
    return alerts.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_items"))


def _body(items: Column) -> Column:
    def line(x):
        tail = F.when(x["details"] == "", F.lit("")).otherwise(F.concat(F.lit(": "), x["details"]))
        return F.concat(F.lit("  - "), x["rule"], tail)

    def block(cat):
        mine = F.filter(items, lambda x: x["cat"] == cat)
        n = F.size(mine)
        header = F.concat(
            cat,
            F.lit(" ("),
            n.cast("string"),
            F.when(n > 1, F.lit(" alerts):")).otherwise(F.lit(" alert):")),
        )
        return F.concat(header, F.lit("\n"), F.array_join(F.transform(mine, line), "\n"))

    cats = F.array_distinct(F.transform(items, lambda x: x["cat"]))
    text = F.array_join(F.transform(cats, block), "\n\n")
    return F.regexp_replace(text, r"^(?U)\s+|(?U)\s+$", "")


def _subject(items: Column, prefix: Column) -> Column:
    names = F.array_sort(F.array_distinct(F.transform(items, lambda x: x["cat"])))
    return F.concat(
        prefix,
        F.lit(" alert: "),
        F.array_join(names, ", "),
        F.lit(" ("),
        F.size(items).cast("string"),
        F.lit(" total)"),
    )


def digest_body(alerts: DataFrame, rule_order: Sequence[str] = DAILY_RULE_ORDER) -> DataFrame:
    """Readable text of each household's alerts of a day, grouped by cat."""
    return _sorted_alerts(alerts, rule_order).select(*DIGEST_KEYS, _body(F.col("_items")).alias("body"))


def _with_household(sorted_alerts: DataFrame, households: DataFrame) -> DataFrame:
    return dimension_join(
        sorted_alerts, households.select("household_id", "digest_prefix", "recipient"), ["household_id"], "left"
    )


def digest_subject(
    alerts: DataFrame, households: DataFrame, default_prefix: str = "Pet", rule_order=DAILY_RULE_ORDER
) -> DataFrame:
    """'{prefix} alert: {names} ({n} total)' per household and date."""
    rows = _with_household(_sorted_alerts(alerts, rule_order), households)
    prefix = F.coalesce(F.col("digest_prefix"), F.lit(default_prefix))
    return rows.select(*DIGEST_KEYS, _subject(F.col("_items"), prefix).alias("subject"))


def digest_outbox(
    alerts: DataFrame,
    households: DataFrame,
    default_prefix: str = "Pet",
    rule_order: Sequence[str] = DAILY_RULE_ORDER,
    keys: Sequence[str] = DIGEST_KEYS,
) -> DataFrame:
    """One digest per household and date (or other `keys`) with alerts: recipient, subject and body."""
    rows = _with_household(_sorted_alerts(alerts, rule_order, keys), households)
    prefix = F.coalesce(F.col("digest_prefix"), F.lit(default_prefix))
    return rows.select(
        *keys,
        F.col("recipient"),
        _subject(F.col("_items"), prefix).alias("subject"),
        _body(F.col("_items")).alias("body"),
    )
