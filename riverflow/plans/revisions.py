"""Corrections after runoff that was already routed and archived is delivered again with other values.

A revision at one hour changes every later flow of the regions it falls on, as each hour is routed from the one before.
So everything that was derived from those hours is out of date: the hourly and daily archives, routing states and
forecast initial conditions, the means of their months, and these months' basin status and tiles. ``reroute_revised``
finds the first hour that differs, routes on from the archived flow of the hour before it, and replaces exactly that.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow import schemas
from riverflow.errors import ValidationError
from riverflow.operators import rollups
from riverflow.plans import archive_jobs, routing_jobs, weekly
from riverflow.session import materialize, prepare, scratch_path
from riverflow.sources import sinks, tables

RUNOFF = schemas.TABLES["runoff"]
STATE_BY_LABEL = schemas.with_field(schemas.STATE, "state_label", T.StringType())
CHANGES = "river_id long, time timestamp, old_q double, q double"
HOUR = 3600


def current_runoff(spark: SparkSession, root: str, warehouse: str, landed: DataFrame | None = None) -> DataFrame:
    """The runoff that the archives below ``warehouse`` stand for: as it landed, or as it was last revised."""
    landed = landed if landed is not None else tables.read_raw(spark, root, "runoff")
    revised = sinks.read_or_empty(spark, os.path.join(warehouse, "revised_runoff"), RUNOFF).select(*RUNOFF.fieldNames())
    return replace_batches(landed.select(*RUNOFF.fieldNames()), revised)


def replace_batches(runoff: DataFrame, revised: DataFrame) -> DataFrame:
    """``runoff`` with the batches of ``revised`` in place of its own; there is one name per landed file."""
    return runoff.join(F.broadcast(revised.select("batch").distinct()), "batch", "left_anti").unionByName(revised)


def changed_cells(before: DataFrame, delivery: DataFrame) -> DataFrame:
    """Cell-hours of ``delivery`` that ``before`` lacks or holds with another value."""
    cell = ["valid_time", "latitude", "longitude"]
    old = tables.normalize_flow(before, "ro").select(*cell, F.struct("ro").alias("_old")).distinct()
    new = tables.normalize_flow(delivery, "ro").select(*cell, F.struct("ro").alias("_new")).distinct()
    return new.join(old, cell, "left").filter(~F.col("_new").eqNullSafe(F.col("_old"))).select(*cell)


def reroute_revised(spark: SparkSession, root: str, warehouse: str, delivery: DataFrame,
                    landed: DataFrame | None = None) -> DataFrame:
    """Correct everything below ``warehouse`` that rests on runoff which ``delivery`` revises.

    ``delivery`` has whole batches (batch, valid_time, latitude, longitude, ro) that were archived before; ``landed``
    is the runoff as it was first delivered, by default the runoff table. Regions whose cells did not change are not
    routed again. The delivery is recorded last: a run that stopped is done again from the start, and a delivery that
    was processed finds no difference and changes nothing.

    Returns, for each reach and day from the first change on, the daily mean before and after. Fails if the revision
    reaches into the archives that were given, or if later runoff is missing.
    """
    prepare(spark)
    before = current_runoff(spark, root, warehouse, landed)
    delivery = materialize(delivery.select(*RUNOFF.fieldNames()), "revised-delivery")
    hourly_path, daily_path = os.path.join(warehouse, "hourly"), os.path.join(warehouse, "daily")
    last_day = sinks.latest_partition(spark, hourly_path, "day")
    if last_day is None:
        raise ValidationError("nothing was archived yet, so there is nothing to correct")
    end = routing_jobs.latest_epoch(archive_jobs.appended_series(spark, warehouse, "hourly", last_day))
    until = F.timestamp_seconds(F.lit(end))
    old_batches = before.join(F.broadcast(delivery.select("batch").distinct()), "batch", "left_semi")
    changed = materialize(changed_cells(old_batches, delivery).filter(F.col("valid_time") <= until), "changed-cells")
    first = changed.agg(F.min(F.unix_seconds("valid_time"))).first()[0]
    if first is None:
        return spark.createDataFrame([], CHANGES)
    given = tables.scan_discharge(spark, root, "hourly")
    if first <= routing_jobs.latest_epoch(given):
        raise ValidationError(f"the revision begins at epoch {first}, within the given archive")
    since, start = F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(first - HOUR))

    # Route the regions concerned on from the archived flow of the hour before the first change.
    net, weights = tables.scan_network(spark, root), tables.scan_weights(spark, root)
    regions = changed.join(weights, ["latitude", "longitude"]).select("vpu").distinct()
    regions = materialize(regions, "revised-regions")
    todo = net.join(regions, "vpu", "left_semi")
    archived = sinks.read_or_empty(spark, hourly_path, archive_jobs.SERIES_BY_DAY).filter(F.col("day") >= F.to_date(start))
    today = F.col("time").between(F.date_trunc("day", start), start)
    # At most a day of hours; written, as the files they are read from will be replaced.
    recent = materialize(archived.select("river_id", "time", "q").unionByName(given).filter(today), "hours-before-revision")
    state = recent.filter(F.col("time") == start).join(todo.select("river_id", "vpu"), "river_id").select(
        "vpu", F.col("time").alias("state_time"), "river_id", "q")
    later = replace_batches(before, delivery).filter(F.col("valid_time").between(since, until))
    runoff = routing_jobs.ingest(later, recent.select("time"))
    if routing_jobs.latest_epoch(runoff, "valid_time") != end:
        raise ValidationError("runoff of later archived hours is missing, so they cannot be routed again")
    flows = routing_jobs.route_runoff_frames(
        spark, runoff, weights.join(regions, "vpu", "left_semi"), todo, state, first - HOUR)

    # Replace what was derived from those hours, each table by whole partitions.
    def days() -> DataFrame:
        return sinks.read_or_empty(spark, daily_path, archive_jobs.SERIES_BY_DAY).filter(F.col("day") >= F.to_date(since))

    old_days = materialize(days().select("river_id", "time", F.col("q").alias("old_q")), "days-before-revision")
    def stays(stored: DataFrame) -> DataFrame:
        """Every hour from the first change on was routed again, for all reaches of the regions concerned."""
        later = stored.filter(F.col("time") >= since).join(todo.select("river_id"), "river_id", "left_anti")
        return stored.filter(F.col("time") < since).unionByName(later)

    sinks.replace_rows(flows.withColumn("day", F.to_date("time")), hourly_path, archive_jobs.SERIES_BY_DAY, ["day"],
                       ["river_id", "time"], stays)
    hours = recent.unionByName(flows.drop("vpu")).filter(F.col("time") >= F.date_trunc("day", since))
    means = rollups.daily_mean(hours.join(todo.select("river_id"), "river_id", "left_semi"))
    sinks.replace_rows(means.withColumn("day", F.to_date("time")), daily_path, archive_jobs.SERIES_BY_DAY, ["day"], ["river_id", "time"])
    _replace_routing(spark, root, warehouse, flows, runoff, since)
    _replace_months(spark, root, warehouse, since)
    sinks.write_partitions(delivery, os.path.join(warehouse, "revised_runoff"), ["batch"])
    return days().select("river_id", "time", "q").join(old_days, ["river_id", "time"]).select("river_id", "time", "old_q", "q")


def _replace_routing(spark: SparkSession, root: str, warehouse: str, flows: DataFrame, runoff: DataFrame,
                     since: Column) -> None:
    """Replace routed output, and the routing states and forecast initial conditions from ``since`` on."""
    sinks.replace_rows(routing_jobs.with_batch(flows, runoff), os.path.join(warehouse, "routed"), schemas.ROUTED, ["batch", "vpu"],
                       ["river_id", "time"], lambda stored: stored.filter(F.col("time") < since))
    state_path = os.path.join(warehouse, "final_states")
    stored = sinks.read_or_empty(spark, state_path, STATE_BY_LABEL).filter(F.col("state_time") >= since)
    times = [row.t for row in stored.select(F.unix_seconds("state_time").alias("t")).distinct().collect()]  # one per run since
    states = stored.drop("q").join(flows.drop("vpu").withColumnRenamed("time", "state_time"), ["river_id", "state_time"])
    sinks.replace_rows(states, state_path, STATE_BY_LABEL, ["state_label", "vpu"], ["river_id", "state_time"])
    every = weekly.routing_states(spark, root, warehouse)
    for time in times:
        inits = routing_jobs.forecast_inits(tables.scan_network(spark, root), every, F.timestamp_seconds(F.lit(time)))
        routing_jobs.write_forecast_inits(inits, os.path.join(warehouse, "forecast_inits"))


def _replace_months(spark: SparkSession, root: str, warehouse: str, since: Column) -> None:
    """Average the archived months from ``since`` on again, and publish their basin status and tiles."""
    written = sinks.completed(spark, warehouse, "by_month").select(F.col("item").cast("date").alias("month"))
    months = materialize(written.filter(F.col("month") >= F.trunc(since, "month")), "revised-months")
    if months.isEmpty():
        return
    daily = tables.scan_discharge(spark, root, "daily").unionByName(archive_jobs.appended_series(spark, warehouse, "daily"))
    means = materialize(rollups.monthly_mean(daily, months), "revised-means")
    sinks.write_snapshot_layout(means, os.path.join(warehouse, "monthly_by_month"))
    sinks.write_series_layout(means, os.path.join(warehouse, "monthly_by_reach"), scratch_path(spark, "monthly-by-reach"))
    weekly.publish_months(spark, root, warehouse, months)
