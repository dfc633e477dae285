"""Starting states for regions that have none, found from the runoff alone.

Routing forgets its initial state: each pass over the runoff damps the error of the state it began with. Routing the same
hours again from the flows that the last pass ended in therefore leads to the one state that repeats itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.errors import ValidationError
from riverflow.operators import checks, network, routing
from riverflow.plans import routing_jobs
from riverflow.session import materialize, prepare, scratch_path
from riverflow.sources import tables

#: A state repeats itself if each flow comes back within this share of it, or of SMALL_FLOW where it is smaller.
TOLERANCE, SMALL_FLOW = 1e-6, 0.001


def repeating_state(runoff: DataFrame, weights: DataFrame, net: DataFrame, max_reaches: int = routing_jobs.DEFAULT_MAX_REACHES,
                    max_passes: int = 100) -> DataFrame:
    """vpu, state_time, river_id and q at the hour before ``runoff``, from which routing it ends in the same flows.

    Rivers much longer than the water travels within the runoff hours need more passes. The network is labelled and the
    runoff packed once for all of them. Fails if a region lacks network or weights, or if links are broken.
    """
    step = int(network.DT_SECONDS)
    first, last = runoff.agg(F.min(F.unix_seconds("valid_time")), F.max(F.unix_seconds("valid_time"))).first()
    if first is None:
        raise ValidationError("there is no runoff to find a state from")
    start, steps = F.timestamp_seconds(F.lit(first - step)), (last - first) // step + 1
    cold = net.select("vpu", start.alias("state_time"), "river_id", F.lit(0.0).alias("q"))
    problems = checks.check_routing_inputs(net, weights, cold, start).limit(10).collect()
    if problems:
        raise ValidationError(f"regions lack routing inputs: {[(r.vpu, r.missing) for r in problems]}")
    reaches = materialize(routing_jobs.routing_reaches(net, cold, start, max_reaches), "spin-up-reaches")
    inflow = materialize(routing_jobs.packed_inflow(runoff, weights, reaches, first, steps, step), "spin-up-inflow")
    for _ in range(max_passes):
        ends = routing.last_flows(reaches, inflow, first, steps, step).withColumnRenamed("q", "end")
        after = materialize(reaches.join(ends, "river_id"), "spin-up-pass")
        off = F.abs(F.col("end") - F.col("q0")) > TOLERANCE * F.greatest(F.abs("q0"), F.lit(SMALL_FLOW))
        if after.filter(off).isEmpty():
            return after.select("vpu", start.alias("state_time"), "river_id", F.col("q0").alias("q"))
        reaches = after.drop("q0").withColumnRenamed("end", "q0")
    raise ValidationError(f"no repeating state in {max_passes} passes")


def spin_up_states(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The repeating state of the ingested runoff, written per region below ``target`` (default: a new folder in the
    checkpoint area), so that routing can begin there without a cold start."""
    prepare(spark)
    path = target or scratch_path(spark, "spin-up-states")
    runoff = materialize(routing_jobs.ingest_runoff(spark, root), "spin-up-runoff")
    routing_jobs.write_state(repeating_state(runoff, tables.scan_weights(spark, root), tables.scan_network(spark, root)), path)
    return spark.read.parquet(path).select("vpu", "state_time", "river_id", "q")
