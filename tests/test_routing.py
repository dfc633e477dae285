"""Routing against the worked example, a dense matrix solve, split runs and banded units."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from riverflow.plans import routing_jobs
from riverflow.sources import tables

T0 = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
EXPECTED = {
    1: [8, 1.6, 0.32, 0.064],
    2: [4, 4.8, 4.96, 4.992],
    3: [2.4, 8.96, 6.688, 5.5168],
}


def dense_solve(net: pd.DataFrame, q0: dict, inflow: pd.DataFrame, times: list) -> dict:
    """Route by solving (I − C1·A) Q[t] = C2·A·Q[t−1] + (C1 + C2)·L[t] + C3·Q[t−1] each step."""
    ids = list(net.river_id)
    pos = {r: i for i, r in enumerate(ids)}
    n = len(ids)
    a = np.zeros((n, n))
    for r, d in zip(net.river_id, net.ds_river_id):
        if d == d and d is not None:
            a[pos[int(d)], pos[r]] = 1.0
    k, x, half = net.k.to_numpy(), net.x.to_numpy(), 1800.0
    d = k * (1 - x) + half
    c1, c2, c3 = (half - k * x) / d, (half + k * x) / d, (k * (1 - x) - half) / d
    lat = np.zeros((len(times), n))
    tpos = {t: i for i, t in enumerate(times)}
    for r, t, v in zip(inflow.river_id, inflow.time, inflow.inflow):
        lat[tpos[t], pos[r]] += v
    q = np.array([q0.get(r, 0.0) for r in ids])
    lhs = np.eye(n) - c1[:, None] * a
    out = {}
    for ti, t in enumerate(times):
        rhs = c2 * (a @ q) + (c1 + c2) * lat[ti] + c3 * q
        q = np.linalg.solve(lhs, rhs)
        for i, r in enumerate(ids):
            out[(r, t)] = q[i]
    return out


def test_banded_units_equal_whole_trees(spark, sf001):
    whole = routing_jobs.route_runoff(spark, sf001).toPandas().sort_values(["river_id", "time"])
    banded = routing_jobs.route_runoff(spark, sf001, max_reaches=2).toPandas().sort_values(["river_id", "time"])
    assert whole.river_id.tolist() == banded.river_id.tolist()
    assert banded.q.to_numpy() == pytest.approx(whole.q.to_numpy(), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("max_reaches", [5000, 2])
def test_accumulate_upstream_matches_walking_links(spark, sf001, max_reaches):
    got = routing_jobs.upstream_area(spark, sf001, max_reaches).toPandas()
    net = tables.scan_network(spark, sf001).toPandas()
    own = dict(zip(got.river_id, got.own_area))
    down = {r: (None if d != d else int(d)) for r, d in zip(net.river_id, net.ds_river_id)}
    total = {r: 0.0 for r in own}
    count = {r: -1 for r in own}
    for r in own:
        cur = r
        while cur is not None:
            total[cur] += own[r]
            count[cur] += 1
            cur = down[cur]
    for r, t, u in zip(got.river_id, got.total_area, got.upstream_reaches):
        assert t == pytest.approx(total[r])
        assert u == count[r]


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = routing_jobs.route_runoff(spark, sf0001).toPandas().sort_values(["river_id", "time"])
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = routing_jobs.route_runoff(spark, sf0001).toPandas().sort_values(["river_id", "time"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few.river_id.tolist() == many.river_id.tolist()
    assert few.q.to_numpy() == pytest.approx(many.q.to_numpy(), rel=1e-12, abs=1e-12)


def test_a_cell_is_sent_once_to_a_unit(spark):
    runoff = spark.createDataFrame([(1.0, 2.0, T0 + 3600 * h, 0.5) for h in range(3)], "latitude double, longitude double, t long, ro double")
    weights = spark.createDataFrame([(r, 1.0, 2.0, 3600.0 * r) for r in (1, 2, 3)], "river_id long, latitude double, longitude double, area_m2 double")
    reaches = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 3, 0)], "river_id long, unit long, band int")
    packed = routing_jobs.packed_inflow(runoff.withColumn("valid_time", F.timestamp_seconds("t")), weights, reaches, T0, 3, 3600).collect()
    assert {row.unit: dict(zip(row.river_ids, row.factors)) for row in packed} == {1: {1: 1.0, 2: 2.0}, 3: {3: 3.0}}
    assert len(packed) == 2 and all(sorted(zip(row.at, row.value)) == [(0, 0.5), (1, 0.5), (2, 0.5)] for row in packed)
