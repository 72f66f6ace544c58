"""The model jobs on real tables with a small classifier, and the importance of features on planted rows."""

from __future__ import annotations

import math
import random

import pytest
from chronofeat.operators import features, importance


def _probabilities(rows):
    return {(r[0], r[1]): r[2] for r in rows.collect()}


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows for the test: the label is 1 exactly when a is above 0.5; b is noise and c constant.
    rng = random.Random(3)
    rows = [(int(a > 0.5), a, rng.random(), 1.0) for a in (rng.random() for _ in range(500))]
    return spark.createDataFrame(rows, "purchased long, a double, b double, c double").repartition(7)


def test_every_value_is_given_away_once(planted):
    found = importance.shuffled_features(planted, ["a", "b"], 3).toPandas()
    before = planted.toPandas()
    assert len(found) == 2 * 3 * len(before)
    orders = set()
    for (feature, _), part in found.groupby(["feature", "shuffle"]):
        other = "b" if feature == "a" else "a"
        assert sorted(part[feature]) == sorted(before[feature])
        pairs = set(zip(before["a"], before["b"], strict=True))
        kept = sum(p in pairs for p in zip(part["a"], part["b"], strict=True))
        assert kept < 20  # a random order leaves about one row in place
        assert sorted(zip(part["purchased"], part[other], strict=True)) == sorted(zip(before["purchased"], before[other], strict=True))
        orders.add(tuple(part.sort_values(other)[feature]))
    assert len(orders) == 6
