"""Join helpers that keep dimension-side broadcasts behind a checked size bound."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (profiles, fetches, households) at or below this many rows are
# broadcast; above it the join falls back to a shuffle (salted where keys are hot).
BROADCAST_MAX_ROWS = 2_000_000


# Recent bound checks by plan, so one report does not recount the same dimension.
_CHECKED: dict[tuple[int, int], tuple[float, bool]] = {}
CHECK_TTL_SECONDS = 300.0


def row_bound(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when `df` has at most `max_rows` rows; reads at most max_rows + 1 rows.

    The answer for the same plan is reused for a few minutes.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    key = (df.semanticHash(), max_rows)
    now = time.monotonic()
    hit = _CHECKED.get(key)
    if hit is not None and now - hit[0] < CHECK_TTL_SECONDS:
        return hit[1]
    ok = df.limit(max_rows + 1).count() <= max_rows
    _CHECKED[key] = (now, ok)
    return ok


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """`df` marked for broadcast when its row count is within `max_rows`."""
    if row_bound(df, max_rows):
        return F.broadcast(df), True
    return df, False


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    salts: int = 64,
    salt_source: list[str] | None = None,
) -> DataFrame:
    """Equi-join that spreads each key of `big` over `salts` tasks.

    `small` is copied once per salt value, so one household holding a large share
    of `big` no longer lands in a single task. Only inner and left joins (with
    `big` on the left) are meaningful here.
    """
    source = salt_source or [c for c in big.columns if c not in keys][:2] or keys
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*source), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def dimension_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a fact table to a dimension: broadcast when bounded, else salted shuffle."""
    side, small_enough = broadcast_if_small(small, max_rows)
    if small_enough:
        return big.join(side, keys, how)
    return salted_join(big, small, keys, how)
