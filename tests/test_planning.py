"""Planning operators on the worked calendar examples."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from riverflow.errors import ValidationError
from riverflow.operators import planning, rollups
from riverflow.plans import planning_jobs
from riverflow.sources import tables

END = dt.datetime(2024, 1, 28, 23)


def test_pending_days_and_month_files(spark):
    days = planning.pending_days(spark, END, dt.datetime(2024, 2, 10, 6))
    assert days.count() == 8
    files = sorted(r.file for r in planning.month_batches(days).collect())
    assert files == ["era5_20240129-20240131.nc", "era5_20240201-20240205.nc"]
    one = planning.pending_days(spark, END, dt.datetime(2024, 2, 3))
    assert [r.day for r in one.collect()] == [dt.date(2024, 1, 29)]


@pytest.mark.parametrize("now", [dt.datetime(2024, 2, 2, 23, 30), dt.datetime(2024, 2, 2, 12)])
def test_pending_days_errors(spark, now):
    with pytest.raises(ValidationError):
        planning.pending_days(spark, END, now)


def test_missing_batches_skips_landed_files(spark):
    days = planning.pending_days(spark, END, dt.datetime(2024, 2, 10, 6))
    landed = spark.createDataFrame([("era5_20240129-20240131.nc",)], "batch string")
    rest = planning.missing_batches(planning.month_batches(days), landed).collect()
    assert [r.file for r in rest] == ["era5_20240201-20240205.nc"]
    assert rest[0].days == [1, 2, 3, 4, 5] and rest[0].hours == list(range(24))


def _hours(spark, batch, n):
    start = dt.datetime(2024, 3, 1)
    rows = [(batch, start + dt.timedelta(hours=h), 0.0, 0.0, 1.0) for h in range(n)]
    return spark.createDataFrame(rows, "batch string, valid_time timestamp, latitude double, longitude double, ro double")


@pytest.mark.parametrize("steps, kept", [(48, 48), (31, 24), (7, 0)])
def test_trim_partial_days(spark, steps, kept):
    assert planning.trim_partial_days(_hours(spark, "b", steps)).count() == kept


def test_trim_error_when_nothing_remains(spark):
    with pytest.raises(ValidationError):
        planning.require_rows(planning.trim_partial_days(_hours(spark, "b", 7)), "empty")


@pytest.mark.parametrize("last_day, keeps_feb", [(28, False), (29, True)])
def test_complete_months_needs_the_last_day(spark, last_day, keeps_feb):
    days = [dt.datetime(2024, 1, 15) + dt.timedelta(days=i) for i in range((dt.datetime(2024, 2, last_day) - dt.datetime(2024, 1, 15)).days + 1)]
    daily = spark.createDataFrame([(1, d, 1.0) for d in days], "river_id long, time timestamp, q double")
    months = {r.month for r in planning.complete_months(daily).collect()}
    assert dt.date(2024, 1, 1) in months
    assert (dt.date(2024, 2, 1) in months) is keeps_feb


def test_monthly_mean_emits_only_requested_months(spark):
    daily = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1), 1.0), (1, dt.datetime(2024, 1, 2), float("nan")),
        (1, dt.datetime(2024, 2, 1), 5.0), (1, dt.datetime(2024, 3, 1), 3.0),
    ], "river_id long, time timestamp, q double")
    daily = daily.withColumn("q", F.nanvl("q", F.lit(None).cast("double")))
    wanted = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 3, 1),)], "month date")
    rows = sorted((r.month, r.q) for r in rollups.monthly_mean(daily, wanted).collect())
    assert rows == [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 3, 1), 3.0)]


def test_river_axis_is_dense_and_ordered(spark):
    rows = [(100 + i, 7 - i % 3, 1000 - i) for i in range(40)]
    net = spark.createDataFrame(rows, "river_id long, vpu int, river_pos int")
    out = sorted((r.axis_index, r.vpu, r.river_pos) for r in
                 planning.river_axis(net.withColumns({"ds_river_id": F.lit(None).cast("long")})).join(net, ["river_id", "vpu"]).collect())
    assert [o[0] for o in out] == list(range(40))
    assert [(o[1], o[2]) for o in out] == sorted((o[1], o[2]) for o in out)


def test_times_do_not_depend_on_the_machines_zone(spark, sf0001, monkeypatch):
    last = dt.datetime(2026, 1, 31, 23)
    expected = planning_jobs.state_snapshot(spark, sf0001).count()
    assert expected
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert planning_jobs.state_snapshot(spark, sf0001, last).count() == expected
        assert planning.latest_value(tables.scan_discharge(spark, sf0001)) == last
    finally:
        monkeypatch.undo()
        time.tzset()


def test_trimming_leaves_the_rows_of_a_batch_spread(spark):
    hours = spark.range(0, 480, 1, 8).select(F.lit("one").alias("batch"), F.timestamp_seconds(F.col("id") * 3600).alias("valid_time"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large
    try:
        kept = planning.trim_partial_days(hours).withColumn("task", F.spark_partition_id())
        assert kept.count() == 480 and kept.select("task").distinct().count() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
