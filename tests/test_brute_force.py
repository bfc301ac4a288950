"""Randomised inputs (made up for the tests) checked against plain-Python
versions of the same rules: number extraction and session roll-up."""

from __future__ import annotations

import datetime as dt
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxsense.functions.text import counter_value, weight_value
from boxsense.model import DEFAULT_SETTINGS
from boxsense.operators import parse, sessions

from . import fixtures as fx

WEIGHT_RE = re.compile(r"([0-9]+\.?[0-9]*)[ \t\n\x0b\f\r]*lbs")
COUNTER_RE = re.compile(r"([0-9]+)\n?\Z")

pieces = st.sampled_from(["1", "23", ".", " ", "lbs", "kg", ",", "-", "\n", "x", "7.5", "١", "\t"])
texts = st.lists(pieces, max_size=8).map("".join)


def _expected(pattern, text):
    m = pattern.search(text)
    return float(m.group(1)) if m else None


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_number_extraction_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = df.select(weight_value(F.col("a")).alias("w"), counter_value(F.col("a")).alias("c")).collect()
    for v, r in zip(values, got):
        assert r["w"] == _expected(WEIGHT_RE, v), v
        assert r["c"] == _expected(COUNTER_RE, v), v


def _python_sessions(rows):
    """Sessions per device: a detection opens one; ties share a number."""
    out = {}
    by_device = {}
    for r in rows:
        by_device.setdefault(r[1], []).append(r)
    for device, evs in by_device.items():
        evs.sort(key=lambda r: (r[3], r[2]))
        for r in evs:
            sid = sum(1 for e in evs if e[5] == "CAT_DETECTED" and e[3] <= r[3])
            if sid == 0:
                continue
            s = out.setdefault((device, sid), {"start": None, "end": None, "w": None})
            if r[5] == "CAT_DETECTED":
                s["start"] = r[3] if s["start"] is None else min(s["start"], r[3])
            if r[5] == "CLEAN_CYCLE_COMPLETE":
                s["end"] = r[3] if s["end"] is None else max(s["end"], r[3])
            if r[5].startswith("Pet Weight Recorded") and (s["w"] is None or (r[3], r[2]) < s["w"][0]):
                s["w"] = ((r[3], r[2]), float(r[5].split(": ")[1].split(" ")[0]))
    result = []
    for (device, sid), s in out.items():
        if s["start"] is None or s["end"] is None:
            continue
        dur = int(s["end"].timestamp()) - int(s["start"].timestamp()) - 480
        result.append((device, sid, s["start"], s["end"], s["w"][1] if s["w"] else None, dur))
    return sorted(result, key=str)


def _naive(rows):
    return [tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in rows]


def test_sessions_match_python_on_random_streams(spark):
    rng = random.Random(11)
    rows = []
    base = fx.at(10)
    for device in (1, 2, 3):
        t = base
        for _ in range(120):
            t += dt.timedelta(minutes=rng.choice([0, 0, 1, 7, 30, 55, 61, 180]))
            kind = rng.choice(["CAT_DETECTED", "CLEAN_CYCLE_COMPLETE", "weight", "READY"])
            if kind == "weight":
                rows.append(fx.weight(t, round(rng.uniform(3, 15), 2), device=device))
            else:
                rows.append(fx.status(t, kind, device=device))
    raw = [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows]
    events = parse.parse_events(fx.activity(spark, rows), fx.labels(spark))
    got = sessions.session_history(events, DEFAULT_SETTINGS).collect()
    got = sorted(
        ((r["device_id"], r["session_id"], r["start_time"], r["end_time"], r["value"], r["session_duration"]) for r in got),
        key=str,
    )
    expected = _python_sessions(
        [(h, d, e, ts, k, a if k == "status" else a) for (h, d, e, ts, k, a) in raw]
    )
    assert _naive(got) == _naive(expected)
    assert len(got) > 20
