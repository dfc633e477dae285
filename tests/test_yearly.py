"""Trends and return levels of yearly flows against plain Python, with ties and missing months made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import mean, median, stdev

import pytest

from riverflow.operators import yearly


@pytest.fixture(scope="module")
def histories():
    r = random.Random(4)
    reaches = {1: [[1.0] * 12, [2.0] * 12, [4.0] * 12], 2: [[5.0] * 12], 3: [[0.1] * 12] * 5, 4: [[3.0] * 11 + [None]] * 3}
    for river in range(5, 40):
        reaches[river] = [[None if r.random() < 0.01 else round(r.choice([1, 2, 3]) + year * (river % 5 - 2) / 9, 1)] * 12
                          if r.random() < 0.7 else [r.uniform(0, 9) for _ in range(12)] for year in range(r.randrange(1, 30))]
    return reaches


@pytest.fixture(scope="module")
def monthly(spark, histories):
    return spark.createDataFrame(
        [(river, dt.date(1990 + y, m + 1, 1), q) for river, years in histories.items() for y, year in enumerate(years)
         for m, q in enumerate(year)], "river_id long, month date, q double")


def whole(years):
    return {y: year for y, year in enumerate(years) if None not in year}


def test_trends(monthly, histories):
    got = {r.river_id: r for r in yearly.flow_trends(monthly).collect()}
    assert got.keys() == histories.keys()
    assert got[1].slope == 1.5
    for river, years in histories.items():
        flows = {y: round(sum(q), 6) / 12 for y, q in whole(years).items()}
        n, row = len(flows), got[river]
        assert row.years == n
        if n < 2:
            assert (row.slope, row.z, row.trend) == (None, None, None)
            continue
        pairs = [(flows[j] - flows[i], j - i) for i, j in combinations(sorted(flows), 2)]
        s = sum((d > 0) - (d < 0) for d, _ in pairs)
        groups = [list(flows.values()).count(f) for f in set(flows.values())]
        v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in groups)) / 18
        z = (s - 1) / math.sqrt(v) if s > 0 else (s + 1) / math.sqrt(v) if s < 0 else 0
        assert row.slope == pytest.approx(median(d / years for d, years in pairs))
        assert row.z == pytest.approx(z) and row.trend == ("up" if z >= 1.96 else "down" if z <= -1.96 else "none")
    assert {row.trend for row in got.values()} == {"up", "down", "none", None}


def test_return_levels(monthly, histories):
    for row in yearly.return_levels(monthly).collect():
        peaks = [max(q) for q in whole(histories[row.river_id]).values()]
        levels = list(row)[2:]
        assert row.years == len(peaks)
        if len(peaks) < 2:
            assert levels == [None] * 6
            continue
        b = stdev(peaks) * math.sqrt(6) / math.pi
        assert levels == pytest.approx([mean(peaks) - b * (0.5772156649 + math.log(-math.log(1 - 1 / t))) for t in (2, 5, 10, 25, 50, 100)])
        assert levels == sorted(levels)
        if len(set(peaks)) == 1:
            assert levels == [peaks[0]] * 6
