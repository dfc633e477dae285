"""The state found from runoff alone repeats itself; small rivers and runoff are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from riverflow.errors import ValidationError
from riverflow.plans import routing_jobs, spin_up
from riverflow.sources import tables


def rivers(spark, depths, hours=30):
    """Three reaches that drain into each other, each with a cell of its own."""
    net = spark.createDataFrame([(1, 7, 0, 2, 9000.0, 0.2), (2, 7, 1, 3, 4000.0, 0.3), (3, 7, 2, None, 20000.0, 0.1)],
                                "river_id long, vpu int, river_pos int, ds_river_id long, k double, x double")
    weights = spark.createDataFrame([(7, r, float(r), 0.0, 3.6e6) for r in (1, 2, 3)],
                                    "vpu int, river_id long, latitude double, longitude double, area_m2 double")
    runoff = spark.createDataFrame([("made-up", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), float(r), 0.0, depths(r, h))
                                    for r in (1, 2, 3) for h in range(hours)],
                                   "batch string, valid_time timestamp, latitude double, longitude double, ro double")
    return runoff, weights, net


def found(frames):
    return {r.river_id: r.q for r in spin_up.repeating_state(*frames).collect()}


def test_constant_runoff_gives_the_upstream_sum(spark):
    assert found(rivers(spark, lambda r, h: r / 1000)) == pytest.approx({1: 1.0, 2: 3.0, 3: 6.0}, rel=1e-5)


def test_state_grows_with_the_runoff(spark):
    once, twice = (found(rivers(spark, lambda r, h: f * (h % 7) * r / 1000)) for f in (1, 2))
    assert twice == pytest.approx({r: 2 * q for r, q in once.items()}, rel=1e-5)


def test_no_runoff_leaves_rivers_dry(spark):
    assert found(rivers(spark, lambda r, h: 0.0)) == {1: 0.0, 2: 0.0, 3: 0.0}


def test_region_without_weights_fails(spark):
    runoff, weights, net = rivers(spark, lambda r, h: 0.0)
    with pytest.raises(ValidationError):
        spin_up.repeating_state(runoff, weights.limit(0), net)


def test_routing_from_the_written_state_ends_in_it(spark, sf0001, tmp_dir):
    state = spin_up.spin_up_states(spark, sf0001, tmp_dir).cache()
    net, runoff = tables.scan_network(spark, sf0001), routing_jobs.ingest_runoff(spark, sf0001)
    start = {r.river_id: r.q for r in state.collect()}
    assert len(start) == state.count() == net.count()
    resume = int(state.first().state_time.replace(tzinfo=dt.timezone.utc).timestamp())
    flows = routing_jobs.route_runoff_frames(spark, runoff, tables.scan_weights(spark, sf0001), net, state, resume)
    last = routing_jobs.latest_epoch(flows)
    ends = {r.river_id: r.q for r in flows.filter(f"unix_seconds(time) = {last}").collect()}
    assert all(abs(ends[r] - q) <= 1e-6 * max(abs(q), 0.001) for r, q in start.items())
