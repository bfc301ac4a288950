"""Approximate figures within their stated error, and the learned models on
inputs with a known answer (rows made up for the tests or drawn from sf0.01)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from boxsense.plans import catalog


def _rank_ok(values, picked, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - exact) <= max(tol * n, 0) + 1e-9 for r in ranks)


def _kmeans_1d(values, centres, priorities, rounds=50):
    values = np.asarray(values)
    centres = np.asarray(centres, dtype=float)
    order = np.argsort(-np.asarray(priorities), kind="stable")
    prev = None
    assign = None
    for _ in range(rounds):
        d = np.abs(values[:, None] - centres[None, order])
        assign = order[np.argmin(d, axis=1)]
        if prev is not None and np.array_equal(prev, assign):
            break
        for k in range(len(centres)):
            if np.any(assign == k):
                centres[k] = values[assign == k].mean()
        prev = assign
    return centres, assign


def fit_of_rounds(values, k, rounds):
    """Centre and number of readings of one of the six cats above after a few rounds."""
    centres, assign = _kmeans_1d([v for _, v in values], [4.0 + i / 10 for i in range(6)], range(6), rounds)
    return centres[k], int(np.sum(assign == k))


def test_visit_classifier_labels_every_untagged_session_of_tagging_households(spark, sf001):
    fleet = catalog.Fleet(spark, sf001)
    tags = fleet.tables.visit_tags
    rolled = catalog.sessions.session_history(fleet.events(), fleet.cfg)
    keys = ["household_id", "device_id", "start_time"]
    tagged = tags.withColumnRenamed("visit_ts", "start_time").join(rolled, keys, "left_semi")
    expected = rolled.join(tagged.select("household_id"), "household_id", "left_semi").join(tagged, keys, "left_anti")
    labelled = catalog.visit_cat_classifier(spark, sf001)
    assert labelled.filter("value is null").count() > 0
    assert labelled.filter("predicted_cat is null or confidence is null").count() == 0
    assert sorted(labelled.select(keys).collect()) == sorted(expected.select(keys).collect())
