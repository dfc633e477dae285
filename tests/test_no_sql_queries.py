"""Queries without reference SQL, checked against brute-force versions and end-to-end laws."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from compare import diff
from riverflow.plans import archive_jobs, routing_jobs
from riverflow.sources import tables


def _order_stat(values, p):
    values = sorted(values)
    return values[math.floor(p * (len(values) - 1) + 0.5)]


def _rank_ok(values, v, p, tol):
    """v is a value of the data whose rank range [#less, #leq − 1] comes within tol of p·(n−1)."""
    n = len(values)
    less = sum(1 for x in values if x < v)
    leq = sum(1 for x in values if x <= v)
    target = p * (n - 1)
    return v in values and less - tol <= target <= leq - 1 + tol


def test_flow_duration_curve_brute_force(spark, sf001):
    got = archive_jobs.flow_duration_curve(spark, sf001).toPandas().set_index("river_id")
    monthly = tables.scan_discharge(spark, sf001, "monthly").toPandas().dropna(subset=["q"])
    groups = monthly.groupby("river_id").q.apply(list)
    assert set(got.index) == set(groups.index)
    for rid, values in groups.items():
        row = got.loc[rid]
        assert row.n == len(values)
        for col, p in (("q05", 0.95), ("q50", 0.5), ("q95", 0.05)):
            assert row[col] == _order_stat(values, p)
            assert _rank_ok(values, row[col], p, 0.01 * len(values) + 1e-9)


def test_reach_climatology_brute_force(spark, sf001):
    got = archive_jobs.approx_reach_climatology(spark, sf001).toPandas().set_index(["river_id", "month_of_year"])
    daily = tables.scan_discharge(spark, sf001, "daily").toPandas().dropna(subset=["q"])
    daily["month_of_year"] = pd.to_datetime(daily.time).dt.month
    groups = daily.groupby(["river_id", "month_of_year"]).q.apply(list)
    assert set(got.index) == set(groups.index)
    for key, values in groups.items():
        row = got.loc[key]
        assert row.n == len(values)
        for col, p in (("q10", 0.1), ("q25", 0.25), ("q75", 0.75), ("q90", 0.9)):
            assert row[col] == _order_stat(values, p)


@pytest.mark.parametrize("max_reaches", [3, 5000])
def test_partition_network_on_test_network(spark, sf001, max_reaches):
    units = routing_jobs.partition_network(spark, sf001, max_reaches).toPandas()
    assert len(units) == tables.scan_network(spark, sf001).count()
    assert (units.groupby("unit").size() <= max_reaches).all()


def test_later_runs_read_only_the_end_of_the_archive(spark, sf0001, tmp_dir):
    archive_jobs.append_discharge(spark, sf0001, tmp_dir)
    whole = tables.scan_discharge(spark, sf0001, "hourly").unionByName(archive_jobs.appended_series(spark, tmp_dir, "hourly"))
    tail = archive_jobs.archive_tail(spark, sf0001, tmp_dir)
    assert routing_jobs.latest_epoch(tail) == routing_jobs.latest_epoch(whole)
    assert tail.select("river_id").distinct().count() == whole.select("river_id").distinct().count()
    days = {os.path.basename(os.path.dirname(f)) for f in tail.inputFiles() if f.startswith(f"file://{tmp_dir}")}
    assert tail.select("time").distinct().count() == 24 and days
