"""Raw activity rows to the typed event table, with one projection and no UDF.

A status row becomes its vocabulary label; a text row starting with
"Pet Weight Recorded" becomes a weight event and one starting with
"Clean Cycles" a counter event. Everything else is rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import counter_value, weight_value
from ..model import CLEAN_CYCLES, EVENT_COLUMNS, PET_WEIGHT_RECORDED

REJECT_REASONS = ("null_ts", "null_action", "unknown_status", "unrecognised_text", "unknown_kind")


def _label_lookup(status_labels: DataFrame) -> DataFrame:
    # The status vocabulary is a fixed list of 26 rows, so broadcasting it is bounded.
    return F.broadcast(
        status_labels.select(F.col("status").alias("_status"), F.col("label").alias("_label"))
    )


def classify(raw: DataFrame, status_labels: DataFrame) -> DataFrame:
    """Every raw row with its parsed columns and `reject_reason` (NULL when kept)."""
    labels = _label_lookup(status_labels)
    is_status = F.col("action_kind") == "status"
    joined = raw.join(labels, is_status & (F.col("action") == F.col("_status")), "left")
    action = F.col("action")
    is_text = F.col("action_kind") == "text"
    is_weight = is_text & action.startswith(PET_WEIGHT_RECORDED)
    is_counter = is_text & ~action.startswith(PET_WEIGHT_RECORDED) & action.startswith(CLEAN_CYCLES)
    event_type = (
        F.when(is_status, F.col("_label"))
        .when(is_weight, F.lit(PET_WEIGHT_RECORDED))
        .when(is_counter, F.lit(CLEAN_CYCLES))
    )
    value = F.when(is_weight, weight_value(action)).when(is_counter, counter_value(action))
    reason = (
        F.when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(action.isNull(), F.lit("null_action"))
        .when(is_status & F.col("_label").isNull(), F.lit("unknown_status"))
        .when(is_text & ~(is_weight | is_counter), F.lit("unrecognised_text"))
        .when(~(is_status | is_text) | F.col("action_kind").isNull(), F.lit("unknown_kind"))
    )
    return joined.withColumns(
        {"event_type": event_type, "value": value.cast("double"), "raw": action, "reject_reason": reason}
    ).drop("_status", "_label")


def parse_events(raw: DataFrame, status_labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed events of the recognised rows; one output row per kept input row.

    `keep` names extra raw columns (such as `logged_at`) to carry along.
    """
    return (
        classify(raw, status_labels)
        .filter(F.col("reject_reason").isNull())
        .select(*EVENT_COLUMNS, *keep)
    )


def _kind(raw: DataFrame, condition: Column) -> DataFrame:
    return raw.filter(F.col("ts").isNotNull() & F.col("action").isNotNull() & condition)


def status_normalize(raw: DataFrame, status_labels: DataFrame) -> DataFrame:
    """Labelled events of status rows; statuses the vocabulary lacks are dropped."""
    return parse_events(_kind(raw, F.col("action_kind") == "status"), status_labels)


def weight_extract(raw: DataFrame, status_labels: DataFrame) -> DataFrame:
    """Weight events of weight texts, the value in pounds or NULL without a pound figure."""
    cond = (F.col("action_kind") == "text") & F.col("action").startswith(PET_WEIGHT_RECORDED)
    return parse_events(_kind(raw, cond), status_labels)


def cycle_count_extract(raw: DataFrame, status_labels: DataFrame) -> DataFrame:
    """Counter events of clean-cycle texts carrying the device's running cycle count."""
    cond = (
        (F.col("action_kind") == "text")
        & F.col("action").startswith(CLEAN_CYCLES)
        & ~F.col("action").startswith(PET_WEIGHT_RECORDED)
    )
    return parse_events(_kind(raw, cond), status_labels)
