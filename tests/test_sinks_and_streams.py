"""Writers are idempotent and round-trip; streams equal batch and replays add nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import diff
from riverflow import schemas
from riverflow.plans import archive_jobs, raster_jobs, routing_jobs, status_jobs
from riverflow.sources import sinks, tables
from riverflow.streaming import jobs as stream_jobs


def test_monthly_layouts_round_trip(spark, sf0001, tmp_dir):
    source = tables.scan_discharge(spark, sf0001, "monthly").collect()
    assert diff(archive_jobs.rebuild_monthly_layouts(spark, sf0001, tmp_dir).collect(), source) is None
    for layout in ("by_reach", "by_month"):
        assert diff(archive_jobs.read_layout(spark, tmp_dir, layout).collect(), source) is None
    archive_jobs.rebuild_monthly_layouts(spark, sf0001, tmp_dir)
    for layout in ("by_reach", "by_month"):
        assert archive_jobs.read_layout(spark, tmp_dir, layout).count() == len(source)
    blocks = spark.read.parquet(os.path.join(tmp_dir, "monthly_by_reach")).groupBy("river_id").agg(F.count_distinct("block").alias("n"))
    assert blocks.where("n > 1").isEmpty()


def test_new_months_rewrite_only_their_span(spark, tmp_dir):
    def rows(start, end, q):
        return spark.sql(f"select id as river_id, month, {q}D as q from range(900000, 1100000, 50000), "
                         f"(select explode(sequence(date'{start}', date'{end}', interval 1 month)) as month)")

    def files(span):
        return {os.path.join(folder, f) for folder, _dirs, names in os.walk(path) for f in names
                if f"span={span}" in folder and f.endswith(".parquet")}

    path = os.path.join(tmp_dir, "series")
    sinks.write_series_layout(rows("1995-01-01", "2012-06-01", 1), path, os.path.join(tmp_dir, "first"))
    old, last = files(1990) | files(2000), files(2010)
    sinks.write_series_layout(rows("2012-06-01", "2012-07-01", 2), path, os.path.join(tmp_dir, "second"))
    assert old and files(1990) | files(2000) == old and not files(2010) & last
    want = rows("1995-01-01", "2012-05-01", 1).unionByName(rows("2012-06-01", "2012-07-01", 2)).collect()
    assert diff(spark.read.parquet(path).select("river_id", "month", "q").collect(), want) is None


def test_monthly_update_writes_each_layout_once(spark, sf0001, tmp_dir):
    first = archive_jobs.update_monthly_archive(spark, sf0001, tmp_dir).collect()
    again = archive_jobs.update_monthly_archive(spark, sf0001, tmp_dir).collect()
    assert len(first) > 0 and diff(first, again) is None
    by_reach = archive_jobs.read_layout(spark, tmp_dir, "by_reach").collect()
    assert diff(by_reach, first) is None


def test_append_job_twice_adds_nothing(spark, sf0001, tmp_dir):
    first = archive_jobs.append_discharge(spark, sf0001, tmp_dir).collect()
    again = archive_jobs.append_discharge(spark, sf0001, tmp_dir).collect()
    assert len(first) > 0 and diff(first, again) is None
    assert spark.read.parquet(os.path.join(tmp_dir, "daily")).count() == len(first) // 24


def test_append_twice_adds_nothing(spark, sf0001, tmp_dir):
    new = archive_jobs.append_discharge(spark, sf0001)
    archive_jobs.append_to_archives(spark, new, tmp_dir, tables.scan_discharge(spark, sf0001, "hourly"))
    first = spark.read.parquet(os.path.join(tmp_dir, "hourly")).count(), spark.read.parquet(os.path.join(tmp_dir, "daily")).count()
    archive_jobs.append_to_archives(spark, new, tmp_dir, tables.scan_discharge(spark, sf0001, "hourly"))
    second = spark.read.parquet(os.path.join(tmp_dir, "hourly")).count(), spark.read.parquet(os.path.join(tmp_dir, "daily")).count()
    assert first == second == (new.count(), new.count() // 24)


def test_tiles_rerun_replaces_month(spark, sf0001, tmp_dir):
    tiles = raster_jobs.render_status_tiles(spark, sf0001)
    raster_jobs.write_tiles(tiles, tmp_dir)
    raster_jobs.write_tiles(tiles, tmp_dir)
    assert spark.read.parquet(tmp_dir).count() == tiles.count()
    assert {r.raster for r in spark.read.parquet(tmp_dir).select("raster").distinct().collect()} == \
        {m.strftime("%Y-%m") for m in [r.month for r in tiles.select("month").distinct().collect()]}


def test_forecast_inits_write_per_label_and_region(spark, sf0001, tmp_dir):
    inits = routing_jobs.export_forecast_inits(spark, sf0001)
    routing_jobs.write_forecast_inits(inits, tmp_dir)
    back = spark.read.parquet(tmp_dir)
    assert back.count() == tables.scan_network(spark, sf0001).count()
    assert back.schema["qout"].metadata.get("units") == "m3 s-1"
    assert back.filter("qout < 0").count() == 0


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, sf0001, tmp_dir):
    batch = routing_jobs.ingest_runoff(spark, sf0001).collect()
    first = stream_jobs.stream_runoff_ingest(spark, sf0001, tmp_dir).collect()
    again = stream_jobs.stream_runoff_ingest(spark, sf0001, tmp_dir).collect()
    assert diff(first, batch) is None
    assert diff(again, batch) is None


def test_stream_routing_equals_batch(spark, sf0001, tmp_dir):
    batch = routing_jobs.route_runoff(spark, sf0001).collect()
    streamed = stream_jobs.stream_route_batches(spark, sf0001, tmp_dir).collect()
    assert diff(streamed, batch) is None


def test_stream_append_and_status_equal_batch(spark, sf0001, tmp_dir):
    appended = stream_jobs.stream_append_discharge(spark, sf0001, os.path.join(tmp_dir, "a")).collect()
    assert diff(appended, archive_jobs.append_discharge(spark, sf0001).collect()) is None
    replay = stream_jobs.stream_append_discharge(spark, sf0001, os.path.join(tmp_dir, "a")).collect()
    assert diff(replay, appended) is None
    statuses = stream_jobs.stream_basin_status(spark, sf0001, os.path.join(tmp_dir, "s")).collect()
    assert diff(statuses, status_jobs.basin_status(spark, sf0001).collect()) is None
    assert sinks.exists(spark, os.path.join(tmp_dir, "s", "tiles"))


def test_stream_stops_on_a_failing_batch(spark, data_dir, tmp_dir):
    from riverflow.errors import ValidationError
    import pytest
    # The odd tables hold missing runoff inside finished days, so ingest must refuse the batch.
    with pytest.raises(ValidationError):
        stream_jobs.stream_runoff_ingest(spark, os.path.join(data_dir, "odd"), tmp_dir)
    assert not sinks.exists(spark, os.path.join(tmp_dir, "released"))


def _copy_tables(spark, root, folder, **changed):
    """The tables of ``root`` linked into ``folder``, with some of them replaced by frames."""
    for name in os.listdir(root):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    for name, df in changed.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_day_appended_in_two_parts_equals_one_append(spark, sf0001, tmp_dir):
    routed = tables.read_raw(spark, sf0001, "routed")
    parts = [F.hour("time") < 12, F.hour("time") >= 12]
    day = routed.filter(F.to_date("time") == "2026-02-01")
    net, hourly = tables.scan_network(spark, sf0001), tables.scan_discharge(spark, sf0001, "hourly")
    for part in parts:
        new = archive_jobs.append_plan(tables.normalize_flow(day.filter(part)), hourly, net)
        archive_jobs.append_to_archives(spark, new, os.path.join(tmp_dir, "parts"), hourly)
    new = archive_jobs.append_plan(tables.normalize_flow(day), hourly, net)
    archive_jobs.append_to_archives(spark, new, os.path.join(tmp_dir, "whole"), hourly)
    for name in ("hourly", "daily"):
        one, two = (archive_jobs.appended_series(spark, os.path.join(tmp_dir, kind), name) for kind in ("parts", "whole"))
        assert one.count() > 0 and diff(one.collect(), two.collect()) is None


def test_retry_leaves_the_late_rows_unchanged(spark, sf0001, tmp_dir):
    counts = []
    for _ in range(2):
        archive_jobs.append_discharge(spark, sf0001, tmp_dir)
        counts.append(spark.read.parquet(os.path.join(tmp_dir, "late")).count())
    assert counts[0] == counts[1]


def test_stream_sees_a_file_added_to_a_folder_and_days_in_parts(spark, sf0001, tmp_dir):
    routed = tables.read_raw(spark, sf0001, "routed").filter(F.to_date("time").between("2026-02-01", "2026-02-02"))
    first = F.pmod("vpu", F.lit(2)) == 0
    root = os.path.join(tmp_dir, "tables")
    os.mkdir(root)
    _copy_tables(spark, sf0001, root, routed=routed.filter(first))
    sink = os.path.join(tmp_dir, "sink")
    assert stream_jobs.stream_daily_rollup(spark, root, sink).count() == 0
    routed.filter(~first).write.mode("append").parquet(os.path.join(root, "routed.parquet"))
    got = stream_jobs.stream_daily_rollup(spark, root, sink)
    assert got.count() == 2 * tables.scan_network(spark, sf0001).count()


def test_merged_rows_replace_the_files_they_were_read_from(spark, tmp_dir):
    schema = schemas.with_field(schemas.SERIES, "day", T.DateType())
    rows = spark.range(0, 96, 1, 4).select(F.lit(1).cast("long").alias("river_id"), F.timestamp_seconds(F.col("id") * 3600).alias("time"),
                                           F.col("id").cast("double").alias("q")).withColumn("day", F.to_date("time"))
    path = os.path.join(tmp_dir, "series")
    for part in (rows.filter("q < 30"), rows.filter("q >= 20"), rows.filter("q < 50")):
        sinks.merge_partitions(part, path, schema, ["day"], ["river_id", "time"])
    assert diff(sinks.read_or_empty(spark, path, schema).select(*schema.fieldNames()).collect(), rows.select(*schema.fieldNames()).collect()) is None


def test_a_day_needs_each_of_its_24_hours(spark, sf0001, tmp_dir):
    def hours(day, skipped=None):
        return spark.range(24).filter(F.col("id") != F.lit(-1 if skipped is None else skipped)).select(
            F.lit(5).cast("long").alias("river_id"), F.timestamp_seconds(F.unix_seconds(F.lit(day).cast("timestamp")) + F.col("id") * 3600).alias("time"),
            F.col("id").cast("double").alias("q"))

    half = hours("2026-02-02", 7).unionByName(hours("2026-02-02").filter("q = 6").withColumn("time", F.col("time") + F.expr("interval 30 minutes")))
    routed = hours("2026-02-01").unionByName(half).select(F.lit(1).alias("vpu"), F.lit("b").alias("batch"), "river_id", "time", "q")
    root = os.path.join(tmp_dir, "tables")
    os.mkdir(root)
    _copy_tables(spark, sf0001, root, hourly=hours("2026-01-31"), routed=routed)
    got = stream_jobs.stream_daily_rollup(spark, root, os.path.join(tmp_dir, "sink")).collect()
    assert [(str(r.time.date()), r.q) for r in got] == [("2026-02-01", 11.5)]


def test_append_counts_its_rows_while_it_finds_their_days(spark, tmp_dir):
    hours = "river_id long, time timestamp, q double"
    archive = spark.createDataFrame([(1, dt.datetime(2026, 1, 31, 23), 1.0)], hours)
    new = spark.createDataFrame([(1, dt.datetime(2026, 2, day, h), 2.0) for day in (1, 2) for h in range(24)], hours)
    assert archive_jobs.append_to_archives(spark, new, tmp_dir, archive) == 48
    assert archive_jobs.append_to_archives(spark, new.limit(0), tmp_dir, archive) == 0
    assert archive_jobs.appended_series(spark, tmp_dir, "daily").count() == 2
