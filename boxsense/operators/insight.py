"""Reports that explain the rules and look ahead: threshold sweeps, causes of
absence alerts, weight change points, drawer forecasts and suggested cat profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_DAY, utc_date
from ..model import CLEAN_CYCLES, RULE_DURATION, RULE_SPIKE, RULE_TREND, RULE_WEIGHT
from . import rules, series
from .attribution import household_bands, weight_events
from .joins import dimension_join
from .sessions import duration_baseline, score_durations

# --- alert counts for candidate thresholds -----------------------------------------

SWEEP = {
    RULE_WEIGHT: (0.25, 0.5, 0.75, 1.0),
    RULE_SPIKE: (2.0, 3.0, 4.0, 5.0),
    RULE_TREND: (0.25, 0.5, 0.75, 1.0),
    RULE_DURATION: (1.5, 2.0, 2.5, 3.0),
}


def threshold_sweep(inputs: rules.RuleInputs, thresholds: dict[str, tuple[float, ...]] = SWEEP) -> DataFrame:
    """How many alerts, households and cats each rule would have for each threshold.

    What a rule compares with its threshold is worked out once for all run dates;
    every candidate then only counts how many values lie above it.
    """
    visits, cfg = inputs.visits(), inputs.cfg
    trimmed = series.trim_outliers(visits, series.weight_stats(visits, cfg), cfg)
    sessions = inputs.sessions()
    measured = {
        RULE_WEIGHT: (series.compare_periods(trimmed, cfg), lambda t: F.col("difference_h") > F.lit(round(t * 100, 6))),
        RULE_SPIKE: (series.window_counts(visits, cfg), lambda t: F.col("visit_count") > t),
        RULE_TREND: (series.usage_slope(series.daily_counts(visits, cfg)), series.slope_exceeds),
        RULE_DURATION: (score_durations(sessions, duration_baseline(sessions)), lambda t: F.col("z_score") > t),
    }
    over = None
    for rule, candidates in thresholds.items():
        rows, exceeds = measured[rule]
        passed = F.array_compact(F.array(*(F.when(exceeds(t), F.lit(float(t))) for t in candidates)))
        hits = rows.select("household_id", "cat_name", F.lit(rule).alias("rule_triggered"), F.explode(passed).alias("threshold"))
        over = hits if over is None else over.unionByName(hits)
    keys = ["rule_triggered", "threshold"]
    per_cat = over.groupBy(*keys, "household_id", "cat_name").agg(F.count(F.lit(1)).alias("alerts"))
    per_household = per_cat.groupBy(*keys, "household_id").agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("cats"))
    counted = per_household.groupBy(*keys).agg(
        F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("households"), F.sum("cats").alias("cats")
    )
    pairs = [(rule, float(t)) for rule, candidates in thresholds.items() for t in candidates]
    wanted = inputs.events.sparkSession.createDataFrame(pairs, "rule_triggered string, threshold double")
    return wanted.join(counted, keys, "left").na.fill(0, ["alerts", "households", "cats"]).select(*keys, "alerts", "households", "cats")


# --- why a cat was reported absent ---------------------------------------------------


def absence_causes(inputs: rules.RuleInputs) -> DataFrame:
    """Every absence alert of the run dates with what the household's boxes recorded that day.

    The first that applies: no_band (no profile of the cat has a usable band),
    no_data (no event that day), other_cat (a reading inside the cat's band went to
    a profile of higher rank), out_of_band (readings in no band), not_seen.
    """
    day = ["household_id", "date"]
    alerts = rules.detect_absence(inputs).select(*day, "cat_name")
    dates = inputs.dates
    dated = inputs.events.withColumn("date", utc_date(F.col("ts"))).filter(F.col("date").between(F.lit(dates.first), F.lit(dates.last)))
    events = dated.groupBy(*day).agg(F.count(F.lit(1)).alias("household_events"))

    readings = dimension_join(weight_events(dated).select(*day, "value"), household_bands(inputs.profiles), ["household_id"], "left")
    holding = F.filter("_bands", lambda b: F.col("value").between(b["lo"], b["hi"]))
    cats = F.coalesce(F.array_distinct(F.transform(holding, lambda b: b["cat_name"])), F.array().cast("array<string>"))
    # A reading in no band counts under a NULL name.
    inside = readings.select(*day, F.explode_outer(cats).alias("cat_name")).groupBy(*day, "cat_name").agg(F.count(F.lit(1)).alias("n"))
    own = inside.filter(F.col("cat_name").isNotNull()).withColumnRenamed("n", "own_band_readings")
    unmatched = inside.filter(F.col("cat_name").isNull()).select(*day, F.col("n").alias("unmatched_readings"))
    usable = F.col("avg_weight").isNotNull() & F.col("weight_range").isNotNull()
    banded = inputs.profiles.groupBy("household_id", "cat_name").agg(F.max(usable).alias("_banded"))

    joined = (
        alerts.join(events, day, "left")
        .join(own, [*day, "cat_name"], "left")
        .join(unmatched, day, "left")
        .join(banded, ["household_id", "cat_name"], "left")
        .na.fill(0, ["household_events", "own_band_readings", "unmatched_readings"])
    )
    cause = (
        F.when(~F.col("_banded"), F.lit("no_band"))
        .when(F.col("household_events") == 0, F.lit("no_data"))
        .when(F.col("own_band_readings") > 0, F.lit("other_cat"))
        .when(F.col("unmatched_readings") > 0, F.lit("out_of_band"))
        .otherwise(F.lit("not_seen"))
    )
    return joined.select(*day, "cat_name", "household_events", "own_band_readings", "unmatched_readings", cause.alias("cause"))


# --- when a drawer fills --------------------------------------------------------------

LAST_DATE = 2_932_896  # 9999-12-31 in days since 1970


def drawer_forecast(events: DataFrame, resets: DataFrame) -> DataFrame:
    """The date on which each box's waste drawer fills, at the pace since its last reset.

    The counter at the reset is its last reading up to then, or else its first one.
    One aggregation per device; no reading is compared with another.
    """
    device = ["household_id", "device_id"]
    latest = resets.groupBy(*device).agg(F.max(F.struct("reset_at", "reset_id", "capacity_cycles")).alias("_r"))
    latest = latest.select(*device, "_r.reset_at", "_r.capacity_cycles")
    readings = events.filter((F.col("event_type") == CLEAN_CYCLES) & F.col("value").isNotNull()).select(*device, "ts", "value")
    reading = F.struct("ts", "value")
    found = (
        readings.join(latest.select(*device, "reset_at"), device)
        .groupBy(*device)
        .agg(
            F.max(F.when(F.col("ts") <= F.col("reset_at"), reading)).alias("_before"),
            F.min(reading).alias("_first"),
            F.max(reading).alias("_last"),
        )
    )
    used = F.col("_last.value") - F.coalesce(F.col("_before.value"), F.col("_first.value"))
    out = latest.join(found, device, "left").withColumn("cycles_used", used)

    def whole(column: Column, digits: int) -> Column:
        return column.cast(f"decimal({digits},0)")

    # Time from the reset to a full drawer, in exact integers; counters are whole numbers.
    reset, last = F.unix_micros("reset_at"), F.unix_micros("_last.ts")
    room = whole(last - reset, 18) * whole(F.col("capacity_cycles"), 10)
    pace = whole(F.least(F.col("cycles_used"), F.lit(1e18)), 19)
    days = F.call_function("div", room, pace * F.lit(MICROS_PER_DAY).cast("decimal(11,0)"))
    full = F.floor((reset + F.call_function("div", room, pace)) / F.lit(MICROS_PER_DAY))
    soon = (F.col("capacity_cycles") > 0) & (F.col("cycles_used") > 0) & (days <= LAST_DATE)
    full = F.when(soon, F.when(full <= LAST_DATE, F.date_from_unix_date(full.cast("int"))))
    return out.select(*device, "reset_at", "capacity_cycles", "cycles_used", full.alias("full_date"))


# --- when a cat's weight began to shift -------------------------------------------------

LEVEL_DAYS = 6
SLACK = 0.25
LIMIT = 1.0


def change_points(days: list[int], weights: list[float]) -> Iterator[tuple[str, int, int, float, float]]:
    """Shifts in a series of day weights: direction, first and last day, level before and after.

    Two sums add up how far the weights stay below and above the level, less a slack;
    the one that passes the limit first gives the change and the level from there on.
    """
    if len(weights) <= LEVEL_DAYS:
        return
    level = sum(weights[:LEVEL_DAYS]) / LEVEL_DAYS
    sums, starts = {"loss": 0.0, "gain": 0.0}, {"loss": LEVEL_DAYS, "gain": LEVEL_DAYS}
    for i in range(LEVEL_DAYS, len(weights)):
        for direction, off in (("loss", level - weights[i]), ("gain", weights[i] - level)):
            sums[direction] = max(0.0, sums[direction] + off - SLACK)
            if not sums[direction]:
                starts[direction] = i + 1
        for direction in sums:
            if sums[direction] > LIMIT:
                since = weights[starts[direction] : i + 1]
                after = sum(since) / len(since)
                yield direction, days[starts[direction]], days[i], level, after
                level = after
                sums, starts = dict.fromkeys(sums, 0.0), dict.fromkeys(sums, i + 1)
                break


def weight_change_points(visits: DataFrame) -> DataFrame:
    """The dates on which each cat's weight began to shift and was found to have shifted.

    Visits are averaged per UTC day first, so a cat is a short series however often it
    is weighed.
    """
    cat = ["household_id", "cat_name"]
    daily = visits.groupBy(*cat, utc_date(F.col("ts")).alias("day")).agg(F.avg("value").alias("weight"))
    series_ = daily.groupBy(*cat).agg(F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "weight"))).alias("s"))
    found = pa.list_(
        pa.struct([("direction", pa.string()), ("started_on", pa.int32()), ("found_on", pa.int32()), ("level_before", pa.float64()), ("level_after", pa.float64())])
    )

    @F.arrow_udf("array<struct<direction string, started_on int, found_on int, level_before double, level_after double>>")
    def search(days: pa.Array, weights: pa.Array) -> pa.Array:
        names = [f.name for f in found.value_type]
        return pa.array([[dict(zip(names, c)) for c in change_points(d, w)] for d, w in zip(days.to_pylist(), weights.to_pylist())], found)

    changes = series_.select(*cat, F.inline(search("s.day", "s.weight")))
    return changes.withColumns({c: F.date_from_unix_date(c) for c in ("started_on", "found_on")})


# --- cat profiles from weights alone -------------------------------------------------------

GROUP_COST = 0.1
SMALLEST_SHARE = 0.05
SMALLEST_RANGE = 0.5


def weight_groups(values: np.ndarray, counts: np.ndarray) -> list[tuple[int, int]]:
    """The best cut of sorted distinct values into groups of neighbours, as index ranges.

    Best is the smallest mean squared distance to the group's mean plus GROUP_COST a
    group. The best cut of every beginning is kept; a group's start is given up once
    a cut at the present value does at least as well, since it then always will.
    """
    centred = values - np.average(values, weights=counts)
    n, total, squares = (np.append(0.0, np.cumsum(counts * centred**k)) for k in range(3))
    best, start_of, starts = np.zeros(len(n)), np.zeros(len(n), int), np.array([0])
    for end in range(1, len(n)):
        spread = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (n[end] - n[starts])
        cost = best[starts] + spread / n[-1]
        first = cost.argmin()
        best[end], start_of[end] = cost[first] + GROUP_COST, starts[first]
        starts = np.append(starts[cost <= best[end]], end)
    cuts = [len(values)]
    while cuts[-1]:
        cuts.append(int(start_of[cuts[-1]]))
    return list(zip(cuts[:0:-1], cuts[-2::-1]))


def profile_suggestions(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """How many cats use each household's boxes, with a weight and a tolerance for each.

    Groups with under a twentieth of the household's readings are misreadings. `known`
    tells whether a configured band holds the suggested weight. Readings are counted per
    household and value first: scales report hundredths of a pound, so even a shelter is
    a few thousand values.
    """
    counted = weight_events(events).groupBy("household_id", "value").agg(F.count(F.lit(1)).alias("n"))
    weights = counted.groupBy("household_id").agg(F.sort_array(F.collect_list(F.struct("value", "n"))).alias("w"))
    found = pa.list_(pa.struct([("cat_no", pa.int32()), ("avg_weight", pa.float64()), ("weight_range", pa.float64()), ("readings", pa.int64())]))

    @F.arrow_udf("array<struct<cat_no int, avg_weight double, weight_range double, readings long>>")
    def suggest(values: pa.Array, counts: pa.Array) -> pa.Array:
        rows = []
        for v, c in zip(values.to_pylist(), counts.to_pylist()):
            v, c, cats = np.array(v), np.array(c), []
            for a, b in weight_groups(v, c):
                readings = int(c[a:b].sum())
                if readings >= SMALLEST_SHARE * c.sum():
                    mean = float(np.average(v[a:b], weights=c[a:b]))
                    deviation = (c[a:b] @ (v[a:b] - mean) ** 2 / max(readings - 1, 1)) ** 0.5
                    cats.append({"cat_no": len(cats) + 1, "avg_weight": mean, "weight_range": max(2 * float(deviation), SMALLEST_RANGE), "readings": readings})
            rows.append(cats)
        return pa.array(rows, found)

    suggested = weights.select("household_id", F.inline(suggest("w.value", "w.n")))
    banded = dimension_join(suggested, household_bands(profiles), ["household_id"], "left")
    known = F.exists("_bands", lambda b: F.col("avg_weight").between(b["lo"], b["hi"]))
    return banded.select(*suggested.columns, F.coalesce(known, F.lit(False)).alias("known"))
