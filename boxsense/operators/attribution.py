"""Naming the cat behind a weight by the household's weight bands.

A profile's band is avg_weight +/- weight_range, both ends inclusive. Where bands
overlap the highest priority wins (ties: larger profile_id). The bands of each
household are folded into one small sorted array, the events are equi-joined to
it on household_id, and the winner is the first band that holds the value, so
no range join or per-event window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import PET_WEIGHT_RECORDED
from .joins import dimension_join


def household_bands(profiles: DataFrame) -> DataFrame:
    """One row per household: its usable bands, best priority first."""
    usable = profiles.filter(F.col("avg_weight").isNotNull() & F.col("weight_range").isNotNull())
    band = F.struct(
        (-F.col("priority")).alias("rank_priority"),
        (-F.col("profile_id")).alias("rank_profile"),
        (F.col("avg_weight") - F.col("weight_range")).alias("lo"),
        (F.col("avg_weight") + F.col("weight_range")).alias("hi"),
        F.col("cat_name"),
        F.col("profile_id"),
    )
    return usable.groupBy("household_id").agg(F.array_sort(F.collect_list(band)).alias("_bands"))


def band_winner(value_col: str = "value"):
    """Winning band struct of the value against the joined `_bands` array, or NULL."""
    holding = F.filter(F.col("_bands"), lambda b: (F.col(value_col) >= b["lo"]) & (F.col(value_col) <= b["hi"]))
    return F.try_element_at(holding, F.lit(1))


def attribute_values(df: DataFrame, profiles: DataFrame, value_col: str = "value", how: str = "inner") -> DataFrame:
    """Rows of `df` with `cat_name` (and `profile_id`) of the band holding `value_col`.

    With how="inner", rows matching no band are dropped; with how="left" they stay
    with NULL names.
    """
    bands = household_bands(profiles)
    joined = dimension_join(df, bands, ["household_id"], "left" if how == "left" else "inner")
    out = joined.withColumn("_win", band_winner(value_col))
    if how != "left":
        out = out.filter(F.col("_win").isNotNull())
    return out.withColumns({"cat_name": F.col("_win.cat_name"), "profile_id": F.col("_win.profile_id")}).drop(
        "_bands", "_win"
    )


def weight_events(events: DataFrame) -> DataFrame:
    return events.filter((F.col("event_type") == PET_WEIGHT_RECORDED) & F.col("value").isNotNull())


def attribute_visits(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Weight events named with their cat; readings in no band are dropped.

    Extra columns of `events` (such as logged_at) are carried along.
    """
    cols = [c for c in events.columns if c not in ("event_type", "raw")]
    visits = attribute_values(weight_events(events).select(*cols), profiles)
    return visits.drop("profile_id")


def attribute_sessions(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sessions named by their first weight; sessions without weight or band are dropped."""
    return attribute_values(sessions.filter(F.col("value").isNotNull()), profiles).drop("profile_id")
