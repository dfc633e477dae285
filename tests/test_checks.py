"""Each check finds its injected fault and passes clean input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverflow.errors import ValidationError
from riverflow.operators import checks, planning
from riverflow.plans import archive_jobs, routing_jobs
from riverflow.sources import tables

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def _times(spark, hours):
    return spark.createDataFrame([(T0 + h * H,) for h in hours], "time timestamp")


def _runoff(spark, batches):
    rows = []
    for name, hours in batches.items():
        rows += [(name, T0 + h * H, 0.0, 0.0, 1.0) for h in hours]
    return spark.createDataFrame(rows, "batch string, valid_time timestamp, latitude double, longitude double, ro double")


def test_continuity_clean_gap_late_start_and_repeat(spark):
    archive = _times(spark, range(0, 24))
    clean = _runoff(spark, {"a": range(24, 48)})
    assert checks.check_time_continuity(archive, clean).count() == 0
    gap = _runoff(spark, {"a": [h for h in range(24, 48) if h != 30]})
    assert [r.gap for r in checks.check_time_continuity(archive, gap).collect()] == [7200]
    late = _runoff(spark, {"a": range(25, 49)})
    assert [r.gap for r in checks.check_time_continuity(archive, late).collect()] == [7200]
    repeat = _runoff(spark, {"a": range(23, 47)})
    assert [r.gap for r in checks.check_time_continuity(archive, repeat).collect()] == [0]


def test_uniform_step_reports_missing_hour(spark):
    series = spark.createDataFrame([(1, T0 + h * H, 1.0) for h in range(10) if h != 4], "river_id long, time timestamp, q double")
    rows = checks.check_uniform_step(series, "hourly").collect()
    assert [(r.prev_time, r.time, r.gap) for r in rows] == [(T0 + 3 * H, T0 + 5 * H, 7200)]


def test_runoff_missing_counts_nan_and_null(spark):
    df = spark.createDataFrame([
        ("a", T0, 0.0, 0.0, float("nan")), ("a", T0, 0.0, 0.25, None), ("a", T0, 0.25, 0.0, 1.0), ("a", T0 + H, 0.0, 0.0, 1.0),
    ], "batch string, valid_time timestamp, latitude double, longitude double, ro double")
    rows = checks.check_runoff_missing(df).collect()
    assert [(r.valid_time, r.missing_cells, r.cells) for r in rows] == [(T0, 2, 3)]


def test_discharge_missing_counts_nan_null_and_absent(spark):
    rows = [(1, T0 + h * H, 1.0) for h in range(4)]
    rows += [(2, T0, None), (2, T0 + H, float("nan")), (2, T0 + 2 * H, 1.0)]  # reach 2 lacks its last hour
    df = spark.createDataFrame(rows, "river_id long, time timestamp, q double").withColumn(
        "q", F.nanvl("q", F.lit(None).cast("double")))
    out = checks.check_discharge_missing(df, T0).collect()
    assert [(r.river_id, r.present, r.expected) for r in out] == [(2, 1, 4)]


def test_vpu_outputs_finds_region_missing_from_a_batch(spark):
    net = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "river_id long, vpu int")
    routed = spark.createDataFrame([("b1", 1), ("b1", 2), ("b1", 3), ("b2", 1)], "batch string, river_id long")
    rows = sorted((r.batch, r.vpu, r.missing_reaches) for r in checks.check_vpu_outputs(routed, net).collect())
    assert rows == [("b2", 10, 1), ("b2", 20, 1)]


def test_state_coverage_and_routing_inputs(spark):
    net = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "river_id long, vpu int")
    states = spark.createDataFrame([(10, T0, 1, None)], "vpu int, state_time timestamp, river_id long, q double")
    weights = spark.createDataFrame([(10,)], "vpu int")
    cov = sorted((r.vpu, r.missing_reaches) for r in checks.check_state_coverage(net, states, F.lit(T0)).collect())
    assert cov == [(10, 1), (20, 1)]
    inputs = sorted((r.vpu, r.missing) for r in checks.check_routing_inputs(net, weights, states, F.lit(T0)).collect())
    assert inputs == [(20, "state"), (20, "weights")]


def test_duplicate_summary(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (1, 2.0), (2, float("nan")), (2, float("nan"))], "k long, v double")
    row = checks.duplicate_summary(df, "t", ["k"]).first()
    assert (row.rows, row.distinct_rows, row.duplicate_keys) == (5, 3, 1)


def test_append_guard_rejects_missing_region_and_conflict(spark, sf001):
    routed = tables.scan_routed(spark, sf001)
    hourly = tables.scan_discharge(spark, sf001, "hourly")
    net = tables.scan_network(spark, sf001)
    assert archive_jobs.append_plan(routed, hourly, net).count() == 57120
    some_vpu = net.select("vpu").first().vpu
    with pytest.raises(ValidationError):
        archive_jobs.append_plan(routed.filter(F.col("vpu") != some_vpu), hourly, net).count()
    clash = routed.filter(F.col("time") == F.lit(dt.datetime(2026, 2, 10, 5))).limit(1).withColumn("q", F.col("q") + 1)
    with pytest.raises(ValidationError):
        archive_jobs.append_plan(routed.unionByName(clash), hourly, net).count()


def test_ingest_fails_on_overlap_and_missing_values(spark, sf001):
    runoff = tables.read_raw(spark, sf001, "runoff")
    archive = routing_jobs.archived_times(spark, sf001)
    assert routing_jobs.ingest(runoff, archive).count() > 0
    first = planning.latest_value(archive)
    overlap = runoff.limit(1).withColumns({"valid_time": F.lit(first), "batch": F.lit("era5_20260301-20260331.nc")})
    with pytest.raises(ValidationError):
        routing_jobs.ingest(runoff.unionByName(overlap), archive)
    broken = runoff.withColumn("ro", F.when(F.col("valid_time") == F.lit(dt.datetime(2026, 3, 3, 3)), F.lit(float("nan"))).otherwise(F.col("ro")))
    with pytest.raises(ValidationError):
        routing_jobs.ingest(broken, archive)


def test_replica_check_passes_identical_copy_and_fails_altered(spark, sf0001, tmp_dir):
    from riverflow.plans import planning_jobs
    for name in ("hourly", "daily", "monthly", "final_states", "network"):
        tables.read_raw(spark, sf0001, name).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert planning_jobs.prepare_run(spark, sf0001, replica_root=tmp_dir).count() > 0
    altered = f"{tmp_dir}/altered"
    for name in ("daily", "monthly"):
        tables.read_raw(spark, sf0001, name).write.parquet(f"{altered}/{name}.parquet")
    hourly = tables.read_raw(spark, sf0001, "hourly")
    hourly.filter(F.col("time") < planning.latest(hourly)).write.parquet(f"{altered}/hourly.parquet")
    with pytest.raises(ValidationError):
        planning_jobs.prepare_run(spark, sf0001, replica_root=altered)


def test_append_gathers_only_reach_days_with_copies(spark, monkeypatch):
    times = [dt.datetime(2026, 2, 1, h) for h in range(24)]
    hourly = spark.createDataFrame([(r, dt.datetime(2026, 1, 31, 23), 1.0) for r in (1, 2)], "river_id long, time timestamp, q double")
    routed = spark.createDataFrame(
        [("b", 1, r, t, float(t.hour)) for r in (1, 2) for t in times] + [("b", 1, 2, times[3], 3.0)],
        "batch string, vpu int, river_id long, time timestamp, q double")
    net = spark.createDataFrame([(1,)], "vpu int")
    gathered = {}
    def kept(df, name):
        gathered[name] = df.localCheckpoint()
        return gathered[name]
    monkeypatch.setattr(archive_jobs, "materialize", kept)
    new = archive_jobs.append_plan(routed, hourly, net)
    assert sorted((r.river_id, r.time.hour, r.q) for r in new.collect()) == [(r, h, float(h)) for r in (1, 2) for h in range(24)]
    assert [r.river_id for r in gathered["append-keyed-rows"].select("river_id").distinct().collect()] == [2]
    with pytest.raises(ValidationError, match="reach set"):
        archive_jobs.append_plan(routed.filter("river_id = 1 or hour(time) != 5"), hourly, net)
