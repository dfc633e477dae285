"""Structured Streaming versions of the incremental jobs.

Each job reads one table as a file stream (``trigger(availableNow=True)``: every landed file, then
stop) and handles each micro-batch in ``foreachBatch`` with the batch operators. Output is written
below a sink folder with dynamic partition overwrite and a progress mark per completed item, so a
replayed micro-batch (``foreachBatch`` is at-least-once) rewrites the same partitions and adds
nothing. Rows that must wait for the rest of their group (a routing batch waiting for all regions,
a day waiting for its 24 hours) are staged below the sink and joined with later micro-batches.

The stream's own checkpoint and the sink live below the session's checkpoint folder unless a sink
folder is given, so a restarted job with the same sink resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow import schemas
from riverflow.errors import ValidationError
from riverflow.operators import planning, raster, rollups, status
from riverflow.plans import archive_jobs, routing_jobs
from riverflow.session import materialize, prepare, scratch_path
from riverflow.sources import sinks, tables


def file_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table's landed files as a stream with the declared schema.

    The table may be a single file or a folder that gains files. A stream lists either only through a
    pattern, so the last letter of the name is given as one.
    """
    return spark.readStream.schema(schemas.TABLES[table]).parquet(os.path.join(root, f"{table}.parque[t]"))


def run_available(stream: DataFrame, handler, sink: str) -> None:
    """Process every landed file once through ``handler(batch_df, sink)`` and stop."""
    query = (
        stream.writeStream
        .foreachBatch(lambda df, _epoch: handler(df, sink))
        .option("checkpointLocation", os.path.join(sink, "_stream_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        raise ValidationError(f"the stream stopped: {err}") from err
    error = query.exception()
    if error is not None:
        raise ValidationError(f"the stream stopped: {error}")


def _sink(spark: SparkSession, name: str, sink: str | None) -> str:
    return sink or scratch_path(spark, f"stream-{name}")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return sinks.read_or_empty(spark, path, schema)


def _done(spark: SparkSession, sink: str, name: str) -> list[str]:
    """Items already completed for one sink. Their number is bounded by the batches, days or
    months the stream has seen; staged partitions of these items are skipped when reading, so each
    micro-batch reads only the groups still open."""
    return [r.item for r in sinks.completed(spark, sink, name).collect()]


# -- runoff ingest ---------------------------------------------------------------------------------

RELEASED = schemas.RUNOFF


def _release_batches(spark: SparkSession, root: str):
    def handle(df: DataFrame, sink: str) -> None:
        released_path = os.path.join(sink, "released")
        landed = df.distinct()
        order = landed.groupBy("batch").agg(F.min("valid_time").alias("first")).orderBy("first", "batch").collect()
        done = {r.item for r in sinks.completed(spark, sink, "released").collect()}
        for row in order:
            if row.batch in done:
                continue
            if planning.trim_partial_days(landed.filter(F.col("batch") == row.batch)).isEmpty():
                continue  # nothing but an unfinished day, which is delivered again when it is whole
            released = _read(spark, released_path, RELEASED)
            archive = routing_jobs.archived_times(spark, root).unionByName(released.select(F.col("valid_time").alias("time")))
            rows = routing_jobs.ingest(landed.filter(F.col("batch") == row.batch), archive)
            sinks.write_partitions(rows, released_path, ["batch"], ["valid_time"])
            sinks.record_progress(spark, sink, "released", rows.select("batch").limit(1), "batch")
    return handle


def stream_runoff_ingest(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Ingest landed runoff batch by batch, in order of first time; a failing batch stops the stream."""
    prepare(spark)
    target = _sink(spark, "runoff-ingest", sink)
    run_available(file_stream(spark, root, "runoff"), _release_batches(spark, root), target)
    return _read(spark, os.path.join(target, "released"), RELEASED).select(
        "batch", "valid_time", "latitude", "longitude", "ro")


# -- routing ---------------------------------------------------------------------------------------

def _route_batches(spark: SparkSession, root: str):
    net = tables.scan_network(spark, root)
    weights = tables.scan_weights(spark, root)

    def handle(df: DataFrame, sink: str) -> None:
        landed = df.distinct()
        order = landed.groupBy("batch").agg(F.min("valid_time").alias("first")).orderBy("first", "batch").collect()
        done = {r.item for r in sinks.completed(spark, sink, "routed").collect()}
        for row in order:
            if row.batch in done:
                continue
            if planning.trim_partial_days(landed.filter(F.col("batch") == row.batch)).isEmpty():
                continue
            routed = _read(spark, os.path.join(sink, "routed"), schemas.ROUTED)
            archive = routing_jobs.archived_times(spark, root).unionByName(routed.select("time"))
            runoff = routing_jobs.ingest(landed.filter(F.col("batch") == row.batch), archive)
            written_states = _read(spark, os.path.join(sink, "final_states"), schemas.STATE)
            states = tables.scan_states(spark, root).unionByName(written_states.select(*schemas.STATE.fieldNames()))
            resume = routing_jobs.latest_epoch(archive)
            routing_jobs.route_and_write(spark, runoff, weights, net, states, resume, sink)
            sinks.record_progress(spark, sink, "routed", runoff.select("batch").limit(1), "batch")
    return handle


def stream_route_batches(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Route each landed runoff batch in turn from the state the previous batch wrote."""
    prepare(spark)
    target = _sink(spark, "route-batches", sink)
    run_available(file_stream(spark, root, "runoff"), _route_batches(spark, root), target)
    return _read(spark, os.path.join(target, "routed"), schemas.ROUTED).select("river_id", "time", "q")


# -- append ----------------------------------------------------------------------------------------

def complete_batches(waiting: DataFrame, regions: DataFrame) -> DataFrame:
    """Batches of which every region has arrived."""
    n_regions = regions.agg(F.count(F.lit(1))).scalar()
    return (
        waiting.select("batch", "vpu").distinct().join(regions, "vpu")
        .groupBy("batch").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == n_regions)
        .select("batch")
    )


def rows_of(series: DataFrame, groups: DataFrame, col: str) -> DataFrame:
    """The rows of ``series`` in the given batches or days.

    These are few, and each has rows for all reaches, so the groups go to the rows: by ``col``, all rows of a group
    would come to one task.
    """
    return series.join(F.broadcast(groups), col, "left_semi")


def _append_complete_batches(spark: SparkSession, root: str):
    net = tables.scan_network(spark, root)
    hourly = tables.scan_discharge(spark, root, "hourly")
    regions = net.select("vpu").distinct()

    def handle(df: DataFrame, sink: str) -> None:
        staged_path = os.path.join(sink, "staged")
        sinks.merge_partitions(tables.normalize_flow(df), staged_path, schemas.ROUTED, ["batch", "vpu"], ["river_id", "time"])
        # A batch that was appended is looked at again when more of it arrives.
        arrived = {r.batch for r in df.select("batch").distinct().collect()}
        done = [batch for batch in _done(spark, sink, "appended") if batch not in arrived]
        appended = _read(spark, os.path.join(sink, "hourly"), schemas.with_field(schemas.SERIES, "day", T.DateType())).select("river_id", "time", "q")
        waiting = _read(spark, staged_path, schemas.ROUTED).filter(~F.col("batch").isin(done)).join(
            appended.select("river_id", "time"), ["river_id", "time"], "left_anti")
        complete = materialize(complete_batches(waiting, regions), "complete-batches")
        if complete.isEmpty():
            return
        ready = materialize(rows_of(waiting, complete, "batch"), "ready-batches")
        archive = hourly.unionByName(appended)
        end = planning.latest(archive)
        new = archive_jobs.append_plan(ready, archive, net)
        late = ready.filter(~F.coalesce(F.col("time") > end, F.lit(False)))
        sinks.write_partitions(late, os.path.join(sink, "late"), ["batch"])
        archive_jobs.append_to_archives(spark, new, sink, hourly)
        sinks.record_progress(spark, sink, "appended", complete, "batch")
    return handle


def stream_append_discharge(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Append whole routed batches to the hourly and daily archives, exactly once."""
    prepare(spark)
    target = _sink(spark, "append", sink)
    run_available(file_stream(spark, root, "routed"), _append_complete_batches(spark, root), target)
    return _read(spark, os.path.join(target, "hourly"), schemas.with_field(schemas.SERIES, "day", T.DateType())).select("river_id", "time", "q")


# -- daily rollup ----------------------------------------------------------------------------------

def _close_days(spark: SparkSession, root: str):
    hourly = tables.read_raw(spark, root, "hourly")
    end = planning.latest(hourly)
    reaches = materialize(hourly.select("river_id").distinct(), "archived-reaches")
    n_reaches = reaches.count()
    series = schemas.with_field(schemas.SERIES, "day", T.DateType())

    def handle(df: DataFrame, sink: str) -> None:
        staged_path = os.path.join(sink, "staged")
        fresh = tables.normalize_flow(df).filter(F.col("time") > end).select("river_id", "time", "q")
        fresh = fresh.join(reaches, "river_id", "left_semi")
        sinks.merge_partitions(fresh.withColumn("day", F.to_date("time")), staged_path, series, ["day"], ["river_id", "time"])
        done = _done(spark, sink, "days")
        staged = (
            _read(spark, staged_path, series)
            .filter(~F.col("day").cast("string").isin(done))
            .select("river_id", "time", "q", "day")
        )
        # One bit for each hour, so that the rows of a reach and day are counted before they are moved.
        hours = F.bit_or(F.when(F.col("time") == F.date_trunc("hour", "time"), F.expr("shiftleft(1, hour(time))")))
        whole = staged.groupBy("day", "river_id").agg(hours.alias("_h")).filter(F.col("_h") == 2**24 - 1)
        full = whole.groupBy("day").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == n_reaches).select("day")
        full = materialize(full, "full-days")
        if full.isEmpty():
            return
        closing = rows_of(staged, full, "day")
        means = rollups.daily_mean(closing.drop("day"))
        sinks.write_partitions(means.withColumn("day", F.to_date("time")), os.path.join(sink, "daily"), ["day"], ["river_id"])
        sinks.record_progress(spark, sink, "days", full, "day")
    return handle


def stream_daily_rollup(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Daily means of routed hours, each day emitted once when all its 24 hours have arrived."""
    prepare(spark)
    target = _sink(spark, "daily-rollup", sink)
    run_available(file_stream(spark, root, "routed"), _close_days(spark, root), target)
    return _read(spark, os.path.join(target, "daily"), schemas.with_field(schemas.SERIES, "day", T.DateType())).select("river_id", "time", "q")


# -- monthly close and basin status -----------------------------------------------------------------

def _close_months(spark: SparkSession, root: str, with_status: bool):
    monthly = tables.read_raw(spark, root, "monthly")
    pairs = tables.read_raw(spark, root, "basin_pairs")
    archived = monthly.select("month").distinct()

    def handle(df: DataFrame, sink: str) -> None:
        staged_path = os.path.join(sink, "staged")
        fresh = tables.normalize_flow(df).select("river_id", "time", "q").distinct()
        sinks.merge_partitions(fresh.withColumn("month_label", sinks.month_label("time")), staged_path,
                               schemas.with_field(schemas.SERIES, "month_label", T.StringType()),
                               ["month_label"], ["river_id", "time"])
        finished = set(m[:7] for m in _done(spark, sink, "by_reach"))
        if with_status:
            finished &= set(m[:7] for m in _done(spark, sink, "status"))
        staged = (
            _read(spark, staged_path, schemas.with_field(schemas.SERIES, "month_label", T.StringType()))
            .filter(~F.col("month_label").isin(sorted(finished)))
            .select("river_id", "time", "q")
        )
        months = staged.select(F.trunc("time", "month").alias("month"), F.to_date("time").alias("day")).distinct()
        closed = (
            months.filter(F.col("day") == F.last_day("month")).select("month").distinct()
            .join(archived, "month", "left_anti")
        )
        archive_jobs.write_month_layouts(spark, rollups.monthly_mean(staged, closed), closed, sink)
        if with_status:
            done = sinks.completed(spark, sink, "status").select(F.col("item").cast("date").alias("month"))
            todo = closed.join(done, "month", "left_anti")
            if todo.isEmpty():
                return
            means = spark.read.parquet(os.path.join(sink, "monthly_by_month")).drop("month_label").join(todo, "month", "left_semi")
            flow = status.basin_flow(means, pairs, month_axis=todo)
            result = status.basin_status(flow, status.thresholds(tables.scan_discharge(spark, root, "monthly"), pairs))
            result = materialize(result, "stream-basin-status")
            sinks.write_partitions(result.withColumn("month_label", sinks.month_label("month")),
                                   os.path.join(sink, "basin_status"), ["month_label"], ["hybas_id"])
            cells = raster.polygon_cells(tables.read_raw(spark, root, "basins"))
            tiles = raster.raster_tiles(raster.status_raster(cells, result))
            sinks.write_partitions(tiles.withColumn("raster", F.date_format("month", "yyyy-MM")),
                                   os.path.join(sink, "tiles"), ["raster"])
            sinks.record_progress(spark, sink, "status", todo, "month")
    return handle


def stream_monthly_close(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Monthly means of each month of the daily stream once its last day arrives."""
    prepare(spark)
    target = _sink(spark, "monthly-close", sink)
    run_available(file_stream(spark, root, "daily"), _close_months(spark, root, False), target)
    path = os.path.join(target, "monthly_by_month")
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], schemas.MONTHLY)
    return spark.read.parquet(path).select("river_id", "month", "q")


def stream_basin_status(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Basin status classes and colours of each month as it closes, with its raster tiles."""
    prepare(spark)
    target = _sink(spark, "basin-status", sink)
    run_available(file_stream(spark, root, "daily"), _close_months(spark, root, True), target)
    path = os.path.join(target, "basin_status")
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], "hybas_id long, month date, q double, class int, r smallint, g smallint, b smallint")
    return spark.read.parquet(path).select("hybas_id", "month", "q", "class", "r", "g", "b")
