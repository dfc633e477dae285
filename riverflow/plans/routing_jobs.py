"""Network, ingest and routing jobs: from landed runoff to hourly discharge and the next state."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.errors import ValidationError
from riverflow.functions.times import instant
from riverflow.operators import balance, checks, network, planning, routing
from riverflow import schemas
from riverflow.session import materialize, prepare, scratch_path
from riverflow.sources import sinks, tables

DEFAULT_MAX_REACHES = 5000


def label_network(spark: SparkSession, root: str) -> DataFrame:
    """Each reach's outlet, hops to the outlet and tree size; fails on cycles and dangling links."""
    prepare(spark)
    return network.label_network(tables.scan_network(spark, root))


def partition_network(spark: SparkSession, root: str, max_reaches: int = DEFAULT_MAX_REACHES) -> DataFrame:
    """Routing units of bounded size with their bands."""
    prepare(spark)
    return network.partition_network(label_network(spark, root), max_reaches)


def routing_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Muskingum coefficients of each reach for a one-hour step."""
    prepare(spark)
    return network.routing_coefficients(tables.scan_network(spark, root))


def network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region: reaches, outlets, depth, largest tree, weight cells and state times."""
    prepare(spark)
    net = tables.scan_network(spark, root)
    labels = network.label_network(net)
    per_vpu = net.groupBy("vpu").agg(
        F.count(F.lit(1)).alias("reaches"),
        F.count(F.when(F.col("ds_river_id").isNull(), 1)).alias("outlets"))
    depth = labels.groupBy("vpu").agg(F.max("depth").alias("max_depth"), F.max("tree_size").alias("largest_tree"))
    cells = tables.scan_weights(spark, root).groupBy("vpu").agg(
        F.count_distinct("latitude", "longitude").alias("cells"))
    states = tables.read_raw(spark, root, "final_states").groupBy("vpu").agg(
        F.count_distinct("state_time").alias("state_times"))
    return (
        per_vpu.join(depth, "vpu", "left").join(cells, "vpu", "left").join(states, "vpu", "left")
        .select("vpu", "reaches", "outlets", "max_depth", "largest_tree",
                F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
                F.coalesce("state_times", F.lit(0)).cast("bigint").alias("state_times"))
    )


def ingest(runoff_raw: DataFrame, archive_times: DataFrame) -> DataFrame:
    """Trimmed, validated runoff: one row per (valid_time, latitude, longitude), with batch and ro.

    Each batch's unfinished last day is dropped first (a filter against the per-batch maxima, one
    row per landed file). A single aggregation per cell-hour then collapses exact copies and finds
    both missing values and cell-hours landed in two batches; its result is written to the
    checkpoint folder, so the checks and later stages read it instead of the raw files. The job
    fails, with no output, on any NaN or NULL runoff left, on a cell-hour delivered in two batches or
    with two values,
    on an uneven step from the archive into the new times (gap, repeat or overlap) and when no row
    remains.
    """
    trimmed = planning.trim_partial_days(runoff_raw)
    missing = F.col("ro").isNull() | F.isnan("ro")
    cells = materialize(
        trimmed.groupBy("valid_time", "latitude", "longitude").agg(
            F.min("batch").alias("batch"), F.max("batch").alias("_last_batch"),
            F.min(F.when(~missing, F.col("ro"))).alias("ro"), F.max(F.when(~missing, F.col("ro"))).alias("_high"),
            F.max(missing.cast("int")).alias("_missing"),
        ),
        "ingest-cells",
    )
    differs = F.col("ro") != F.col("_high")
    problems = cells.filter((F.col("_missing") > 0) | (F.col("batch") != F.col("_last_batch")) | differs).limit(10).collect()
    if not problems:
        planning.require_rows(cells, "no runoff row remains after trimming unfinished days")
    gaps_missing = [r.valid_time for r in problems if r._missing]
    if gaps_missing:
        raise ValidationError(f"missing runoff values after trimming at {gaps_missing}")
    if problems:
        raise ValidationError(f"cell-hours delivered in two batches or with two values: {[(r.valid_time, r.latitude, r.longitude) for r in problems]}")
    gaps = checks.check_time_continuity(archive_times, cells).limit(10).collect()
    if gaps:
        raise ValidationError(f"runoff does not continue the archive evenly: {[(r.prev_time, r.time, r.gap) for r in gaps]}")
    return cells.select("batch", "valid_time", "latitude", "longitude", "ro")


def archived_times(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_raw(spark, root, "hourly").select("time").unionByName(
        tables.read_raw(spark, root, "routed").select("time"))


def ingest_runoff(spark: SparkSession, root: str) -> DataFrame:
    """Landed runoff trimmed of unfinished days and validated against the archive."""
    prepare(spark)
    return ingest(tables.read_raw(spark, root, "runoff"), archived_times(spark, root))


def lateral_inflow(spark: SparkSession, root: str) -> DataFrame:
    """Inflow per reach and hour from the ingested runoff and the grid weights."""
    prepare(spark)
    return network.lateral_inflow(ingest_runoff(spark, root), tables.scan_weights(spark, root))


def upstream_area(spark: SparkSession, root: str, max_reaches: int = DEFAULT_MAX_REACHES) -> DataFrame:
    """Own and total contributing grid area of each reach, and its number of upstream reaches."""
    prepare(spark)
    net = tables.scan_network(spark, root)
    own = tables.scan_weights(spark, root).groupBy("river_id").agg(
        F.sum(F.coalesce("area_m2", F.lit(0.0))).alias("own"))
    acc = routing.accumulate_upstream(_units(net, max_reaches), own)
    return acc.select("river_id", F.col("own").alias("own_area"), F.col("total").alias("total_area"),
                      "upstream_reaches")


def upstream_inflow_total(spark: SparkSession, root: str) -> DataFrame:
    """Lateral inflow volume over the ingested period of each reach and of everything upstream."""
    prepare(spark)
    net = tables.scan_network(spark, root)
    inflow = network.lateral_inflow(ingest_runoff(spark, root), tables.scan_weights(spark, root))
    own = inflow.groupBy("river_id").agg((F.sum("inflow") * F.lit(network.DT_SECONDS)).alias("own"))
    acc = routing.accumulate_upstream(_units(net), own)
    return acc.select("river_id", F.col("own").alias("own_volume"), F.col("total").alias("upstream_volume"))


def _units(net: DataFrame, max_reaches: int = DEFAULT_MAX_REACHES) -> DataFrame:
    """Network reaches with depth, unit and band, ready for unit-wise processing."""
    labels = materialize(network.label_network(net), "network-labels")
    units = network.partition_network(labels, max_reaches)
    return (
        net.select("river_id", "ds_river_id", "k", "x", "vpu")
        .join(labels.select("river_id", "depth"), "river_id")
        .join(units, "river_id")
    )


def routing_reaches(net: DataFrame, states: DataFrame, start: F.Column, max_reaches: int = DEFAULT_MAX_REACHES) -> DataFrame:
    """Reaches with unit, band, depth, coefficients and the state at ``start`` (NULL or absent: 0)."""
    state = tables.state_at(states, start).select("river_id", F.col("q").alias("q0"))
    return (
        _units(net, max_reaches)
        .join(network.routing_coefficients(net), "river_id")
        .join(state, "river_id", "left")
        .withColumn("q0", F.coalesce("q0", F.lit(0.0)))
    )


def route_runoff_frames(spark: SparkSession, runoff: DataFrame, weights: DataFrame, net: DataFrame, states: DataFrame,
                        resume: int | None, max_reaches: int = DEFAULT_MAX_REACHES) -> DataFrame:
    """Route validated ``runoff`` from the state one step before its first hour.

    ``resume`` is the last archived or routed hour in epoch seconds; the runoff must start one
    step after it, and every region needs network, weights and a state at that hour.
    """
    step = int(network.DT_SECONDS)
    bounds = runoff.agg(F.min(F.unix_seconds("valid_time")).alias("a"),
                        F.max(F.unix_seconds("valid_time")).alias("b")).first()
    first, last = bounds["a"], bounds["b"]
    start = first - step
    if resume is None or start != resume:
        raise ValidationError(f"runoff starts at epoch {first}, but the archive and routing end at {resume}")
    start_ts = F.timestamp_seconds(F.lit(start))
    problems = checks.check_routing_inputs(net, weights, states, start_ts).limit(10).collect()
    if problems:
        raise ValidationError(f"regions lack routing inputs: {[(r.vpu, r.missing) for r in problems]}")
    steps = (last - first) // step + 1
    reaches = materialize(routing_reaches(net, states, start_ts, max_reaches), "routing-reaches")
    return routing.route(reaches, packed_inflow(runoff, weights, reaches, first, steps, step), first, steps, step, reaches_written=True)


def packed_inflow(runoff: DataFrame, weights: DataFrame, reaches: DataFrame, first: int, steps: int, step: int) -> DataFrame:
    """Runoff of each cell as arrays, once for every unit with reaches that it feeds, and these reaches with their factors."""
    cells = routing.pack_series(runoff, ["latitude", "longitude"], "ro", first, steps, step, time="valid_time")
    fed = F.collect_list(F.struct("river_id", (F.coalesce("area_m2", F.lit(0.0)) / step).alias("factor")))
    return (
        weights.join(reaches.select("river_id", "unit", "band"), "river_id")
        .groupBy("unit", "band", "latitude", "longitude").agg(fed.alias("_fed"))
        .join(cells, ["latitude", "longitude"])
        .select("unit", "band", "slice", F.col("_fed.river_id").alias("river_ids"), F.col("_fed.factor").alias("factors"), "at", "value")
    )


def latest_epoch(df: DataFrame, col: str = "time") -> int | None:
    """Latest value of a timestamp column in epoch seconds."""
    return df.agg(F.max(F.unix_seconds(col))).first()[0]


def route_runoff(spark: SparkSession, root: str, max_reaches: int = DEFAULT_MAX_REACHES,
                 warehouse: str | None = None) -> DataFrame:
    """Hourly discharge of every reach over the ingested runoff hours, from the saved state.

    Output is written per batch and region, and the state at the last hour per region, below
    ``warehouse`` (default: a new folder in the checkpoint area); regions whose final snapshot is
    already there are skipped. Returns the routed rows as written.
    """
    prepare(spark)
    wh = warehouse or scratch_path(spark, "route")
    runoff = ingest_runoff(spark, root)
    resume = latest_epoch(archived_times(spark, root))
    routed = route_and_write(spark, runoff, tables.scan_weights(spark, root), tables.scan_network(spark, root),
                             tables.scan_states(spark, root), resume, wh, max_reaches)
    return routed.select("river_id", "time", "q")


def routing_mass_balance(spark: SparkSession, root: str, max_reaches: int = DEFAULT_MAX_REACHES) -> DataFrame:
    """Route the ingested runoff and check, per drainage tree and batch, that no water is lost or made."""
    prepare(spark)
    net, weights = tables.scan_network(spark, root), tables.scan_weights(spark, root)
    states, runoff = tables.scan_states(spark, root), ingest_runoff(spark, root)
    resume = latest_epoch(archived_times(spark, root))
    routed = route_and_write(spark, runoff, weights, net, states, resume, scratch_path(spark, "balance"), max_reaches)
    start = tables.state_at(states, F.timestamp_seconds(F.lit(resume))).select("river_id", F.col("state_time").alias("time"), "q")
    labels = materialize(network.label_network(net), "network-labels")
    return balance.mass_balance(routed, start, runoff, weights, net, labels)


def final_state_of(routed: DataFrame) -> DataFrame:
    """Flow of each reach at the latest routed time, unclamped (the next routing state)."""
    end = planning.latest(routed)
    return routed.filter(F.col("time") == end).select(
        "vpu", F.col("time").alias("state_time"), "river_id", "q").distinct()


def final_state(spark: SparkSession, root: str) -> DataFrame:
    """Next routing state from the routed output awaiting append."""
    prepare(spark)
    return final_state_of(tables.scan_routed(spark, root))


def forecast_inits(net: DataFrame, states: DataFrame, time) -> DataFrame:
    """One row per reach: the state at ``time`` with negative flow set to 0, labelled by date.

    The label always ends in hour 00, though the state is from the last hour of that day.
    """
    t = time if isinstance(time, F.Column) else instant(time)
    state = states.filter(F.col("state_time") == t).select("river_id", "q")
    qout = F.when(F.col("q") < 0, F.lit(0.0)).otherwise(F.col("q"))
    return net.select("river_id", "vpu").join(state, "river_id", "left").select(
        F.concat(F.lit("Qinit_"), F.date_format(t, "yyyyMMdd"), F.lit("00")).alias("init_label"),
        "vpu",
        F.col("river_id").cast("int").alias("rivid"),
        t.alias("time"),
        qout.alias("qout").alias("qout", metadata={"units": "m3 s-1"}),
        F.lit(0.0).alias("lat"),
        F.lit(0.0).alias("lon"),
    )


def export_forecast_inits(spark: SparkSession, root: str, time: dt.datetime | None = None,
                          target: str | None = None) -> DataFrame:
    """Forecast initial conditions from the routing state at ``time`` (default: the latest state).

    Written with one output per label and region below ``target`` (default: a new folder in the
    checkpoint area), the flow unit kept in the column metadata. Returns the rows as written.
    """
    prepare(spark)
    path = target or scratch_path(spark, "forecast-inits")
    states = tables.scan_states(spark, root)
    t = instant(time) if time is not None else planning.latest(states, "state_time")
    write_forecast_inits(forecast_inits(tables.scan_network(spark, root), states, t), path)
    return spark.read.parquet(path).select("init_label", "vpu", "rivid", "time", "qout", "lat", "lon")


def write_forecast_inits(inits: DataFrame, target: str) -> None:
    """One output per label and region, replacing only those partitions."""
    sinks.write_partitions(inits, target, ["init_label", "vpu"], ["rivid"])


def with_batch(routed: DataFrame, runoff: DataFrame) -> DataFrame:
    """``routed`` with the runoff batch of each hour; there is one row per hour to look it up in."""
    hours = runoff.select("batch", F.col("valid_time").alias("time")).distinct()
    return routed.join(F.broadcast(hours), "time")


def write_routed(routed: DataFrame, runoff: DataFrame, target: str) -> None:
    """Store routed flow per batch and region."""
    out = with_batch(routed, runoff)
    sinks.write_partitions(out.select("vpu", "batch", "river_id", "time", "q"), target, ["batch", "vpu"], ["river_id", "time"])


def write_state(state: DataFrame, target: str) -> None:
    """Store a routing state snapshot per state time and region."""
    labelled = state.withColumn("state_label", F.date_format("state_time", "yyyyMMddHHmm"))
    sinks.write_partitions(labelled, target, ["state_label", "vpu"], ["river_id"])


def route_and_write(spark: SparkSession, runoff: DataFrame, weights: DataFrame, net: DataFrame, states: DataFrame,
                    resume_time, warehouse: str, max_reaches: int = DEFAULT_MAX_REACHES) -> DataFrame:
    """Route the regions that have no final snapshot yet, then write their output and new state.

    Regions whose snapshot at the last runoff hour already exists below ``warehouse`` are skipped,
    so a rerun after a stop only routes what is missing. Returns the written routed rows.
    """
    state_path = os.path.join(warehouse, "final_states")
    last = F.timestamp_seconds(F.lit(latest_epoch(runoff, "valid_time")))
    written = sinks.read_or_empty(spark, state_path, schemas.STATE)
    done = written.filter(F.col("state_time") == last).select("vpu").distinct()
    todo_net = net.join(done, "vpu", "left_anti")
    if todo_net.isEmpty():
        return spark.read.parquet(os.path.join(warehouse, "routed")) if sinks.exists(spark, os.path.join(warehouse, "routed")) \
            else spark.createDataFrame([], schemas.ROUTED)
    todo = todo_net.select("vpu").distinct()
    flows = route_runoff_frames(spark, runoff, weights.join(todo, "vpu", "left_semi"), todo_net,
                                states.join(todo, "vpu", "left_semi"), resume_time, max_reaches)
    write_routed(flows, runoff, os.path.join(warehouse, "routed"))
    end_state = flows.filter(F.col("time") == last).select("vpu", F.col("time").alias("state_time"), "river_id", "q")
    write_state(end_state, state_path)
    return spark.read.parquet(os.path.join(warehouse, "routed"))
