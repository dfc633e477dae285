"""Run-time checks over the tables below one root folder; each returns its violations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.operators import checks
from riverflow.operators.planning import latest, trim_partial_days
from riverflow.session import prepare
from riverflow.sources import tables


def archive_end(spark: SparkSession, root: str):
    """Latest time of the hourly archive, as a scalar subquery."""
    return latest(tables.read_raw(spark, root, "hourly"))


def routed_end(spark: SparkSession, root: str):
    """Latest time over the hourly archive and the routed output awaiting append."""
    times = tables.read_raw(spark, root, "hourly").select("time").unionByName(
        tables.read_raw(spark, root, "routed").select("time"))
    return latest(times)


def compare_replicas(local: DataFrame, replica: DataFrame) -> DataFrame:
    """Differences of axes and shape between an archive and its replica (values ignored)."""
    return checks.compare_replicas(local, replica)


def check_state_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Regions lacking a complete routing state at the hourly archive's last hour."""
    prepare(spark)
    return checks.check_state_coverage(tables.scan_network(spark, root), tables.scan_states(spark, root),
                                       archive_end(spark, root))


def check_routing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Regions missing network, weights or a state at the start of routing."""
    prepare(spark)
    return checks.check_routing_inputs(tables.scan_network(spark, root), tables.scan_weights(spark, root),
                                       tables.scan_states(spark, root), routed_end(spark, root))


def check_time_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, uneven steps and repeats from the archived times into the landed runoff batches."""
    prepare(spark)
    archived = tables.read_raw(spark, root, "hourly").select("time").unionByName(
        tables.read_raw(spark, root, "routed").select("time"))
    return checks.check_time_continuity(archived, trim_partial_days(tables.read_raw(spark, root, "runoff")))


def check_runoff_missing(spark: SparkSession, root: str) -> DataFrame:
    """Times with missing runoff values after trimming unfinished days."""
    prepare(spark)
    trimmed = trim_partial_days(tables.read_raw(spark, root, "runoff").distinct())
    return checks.check_runoff_missing(trimmed)


def check_handoff(spark: SparkSession, root: str) -> DataFrame:
    """Whether the first runoff hour directly follows the last archived or routed hour."""
    prepare(spark)
    first = tables.read_raw(spark, root, "runoff").agg(F.min("valid_time")).scalar()
    return checks.check_handoff(routed_end(spark, root), first, spark)


def check_vpu_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Routed batches missing output for some region's reaches."""
    prepare(spark)
    return checks.check_vpu_outputs(tables.read_raw(spark, root, "routed"), tables.scan_network(spark, root))


def check_append_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Problems that forbid appending the routed output to the hourly archive."""
    prepare(spark)
    return checks.check_append_overlap(tables.scan_routed(spark, root), tables.scan_discharge(spark, root, "hourly"))


def check_discharge_missing(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 1, 25)) -> DataFrame:
    """Reaches with NaN, NULL or absent hourly values at or after ``since``."""
    prepare(spark)
    return checks.check_discharge_missing(tables.scan_discharge(spark, root, "hourly"), since)


def check_uniform_step(spark: SparkSession, root: str) -> DataFrame:
    """Steps of the hourly and daily time axes that differ from their first step."""
    prepare(spark)
    return checks.check_uniform_step(tables.read_raw(spark, root, "hourly"), "hourly").unionByName(
        checks.check_uniform_step(tables.read_raw(spark, root, "daily"), "daily"))


# Key columns of each raw input; rows equal in these should be exact copies.
DUPLICATE_KEYS = {
    "runoff": ["batch", "valid_time", "latitude", "longitude"],
    "routed": ["river_id", "time"],
    "final_states": ["state_time", "river_id"],
    "basin_pairs": ["river_id", "hybas_id"],
    "network": ["river_id"],
}


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per raw input: rows, distinct rows and keys held by more than one distinct row."""
    prepare(spark)
    parts = [checks.duplicate_summary(tables.read_raw(spark, root, name), name, keys)
             for name, keys in DUPLICATE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def basin_link_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Broken links between reaches, basin membership and basin polygons."""
    prepare(spark)
    pairs, basins = tables.scan_basin_tables(spark, root)
    return checks.basin_link_gaps(tables.scan_network(spark, root), pairs, basins)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Routed rows at or before the archive's end: rejected, never merged."""
    prepare(spark)
    return checks.late_rows(tables.scan_routed(spark, root), tables.scan_discharge(spark, root, "hourly"))
