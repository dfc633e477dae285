"""Planning jobs: resume points, pending work and routing-state bookkeeping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.errors import ValidationError
from riverflow.functions.times import instant
from riverflow.operators import checks, planning
from riverflow.plans.check_jobs import archive_end
from riverflow.session import prepare
from riverflow.sources import tables

DEFAULT_NOW = dt.datetime(2026, 4, 20)
DATA_LAG_DAYS = 5


def scan_discharge(spark: SparkSession, root: str, name: str = "hourly") -> DataFrame:
    """A discharge archive with its declared schema, NaN flows as NULL, every row kept."""
    prepare(spark)
    return tables.scan_discharge(spark, root, name)


def scan_runoff(spark: SparkSession, root: str) -> DataFrame:
    """All landed runoff batches as one series, NaN as NULL, exact copies once."""
    prepare(spark)
    return tables.scan_runoff(spark, root)


def state_snapshot(spark: SparkSession, root: str, time: dt.datetime | None = None) -> DataFrame:
    """The routing state at exactly ``time`` (default: the hourly archive's end)."""
    prepare(spark)
    t = instant(time) if time is not None else archive_end(spark, root)
    return tables.state_at(tables.scan_states(spark, root), t).select("vpu", "river_id", "q")


def archive_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last time and step count of the hourly, daily, monthly and routed archives."""
    prepare(spark)
    return planning.archive_time_bounds({
        "hourly": (tables.read_raw(spark, root, "hourly"), "time"),
        "daily": (tables.read_raw(spark, root, "daily"), "time"),
        "monthly": (tables.read_raw(spark, root, "monthly"), "month"),
        "routed": (tables.read_raw(spark, root, "routed"), "time"),
    })


def pending_days(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                 lag_days: int = DATA_LAG_DAYS) -> DataFrame:
    """Calendar days still to fetch, from the hour after the archive's end to today less the lag."""
    prepare(spark)
    last = planning.latest_value(tables.read_raw(spark, root, "hourly"))
    return planning.pending_days(spark, last, now, lag_days)


def plan_runoff_download(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                         lag_days: int = DATA_LAG_DAYS) -> DataFrame:
    """Month files of runoff to request next, skipping files already landed or routed."""
    days = pending_days(spark, root, now, lag_days)
    plan = planning.month_batches(days)
    return planning.missing_batches(plan, tables.read_raw(spark, root, "runoff"), tables.read_raw(spark, root, "routed"))


def complete_months(spark: SparkSession, root: str) -> DataFrame:
    """Months of the daily archive that count as complete."""
    prepare(spark)
    return planning.complete_months(tables.read_raw(spark, root, "daily"))


def months_to_compute(spark: SparkSession, root: str) -> DataFrame:
    """Complete months of the daily archive that the monthly archive does not hold yet."""
    prepare(spark)
    return planning.months_to_compute(tables.read_raw(spark, root, "daily"), tables.read_raw(spark, root, "monthly"))


def stale_states(spark: SparkSession, root: str) -> DataFrame:
    """Routing snapshots split into the one to keep and stale older or newer ones."""
    prepare(spark)
    return planning.stale_states(tables.read_raw(spark, root, "final_states"), archive_end(spark, root))


def prepare_run(spark: SparkSession, root: str, replica_root: str | None = None) -> DataFrame:
    """Per region: the snapshot to keep at the archive's end, stale snapshots, or 'missing'.

    With ``replica_root``, each discharge archive is first compared with its replica there (time
    axis, reach axis and shape) and the run fails on any difference.
    """
    prepare(spark)
    if replica_root is not None:
        require_replicas_match(spark, root, replica_root)
    return planning.prepare_run(tables.read_raw(spark, root, "final_states"), tables.scan_network(spark, root),
                                archive_end(spark, root))


def require_replicas_match(spark: SparkSession, root: str, replica_root: str) -> None:
    """Fail if an archive's axes or shape differ from its replica's."""
    for name, col in (("hourly", "time"), ("daily", "time"), ("monthly", "month")):
        local = tables.read_raw(spark, root, name).withColumnRenamed(col, "time")
        replica = tables.read_raw(spark, replica_root, name).withColumnRenamed(col, "time")
        problems = checks.compare_replicas(local, replica).limit(10).collect()
        if problems:
            raise ValidationError(f"{name} differs from its replica: {[tuple(r) for r in problems]}")


def require_states(report: DataFrame) -> None:
    """Stop the run if a region lacks its routing state at the archive's end."""
    missing = report.filter(F.col("action") == "missing").limit(10).collect()
    if missing:
        raise ValidationError(f"regions without a routing state: {[r.vpu for r in missing]}")


def pending_vpus(spark: SparkSession, root: str, time: dt.datetime = dt.datetime(2026, 3, 31, 23)) -> DataFrame:
    """Regions with no state snapshot at ``time``, which still need routing."""
    prepare(spark)
    return planning.pending_vpus(tables.scan_network(spark, root), tables.read_raw(spark, root, "final_states"),
                                 instant(time))


def river_axis(spark: SparkSession, root: str) -> DataFrame:
    """Reach order of the archives: regions ascending, then row position within the region."""
    prepare(spark)
    return planning.river_axis(tables.scan_network(spark, root))


def trim_partial_days(spark: SparkSession, root: str) -> DataFrame:
    """Landed runoff without each batch's unfinished last day; error if nothing remains."""
    prepare(spark)
    out = planning.trim_partial_days(tables.read_raw(spark, root, "runoff"))
    planning.require_rows(out, "no runoff row remains after trimming unfinished days")
    return out


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Where each stage resumes and how much work it has left, taken from what each sink holds."""
    prepare(spark)
    hourly = tables.read_raw(spark, root, "hourly")
    routed = tables.read_raw(spark, root, "routed")
    end = archive_end(spark, root)
    append = routed.filter(F.col("time") > end).agg(
        F.lit("append").alias("stage"), (end + F.expr("INTERVAL 1 HOUR")).alias("resume_from"),
        F.count_distinct("time").alias("pending"))
    r_end = planning.latest(hourly.select("time").unionByName(routed.select("time")))
    kept = planning.trim_partial_days(tables.read_raw(spark, root, "runoff"))
    route = kept.filter(F.col("valid_time") > r_end).agg(
        F.lit("route").alias("stage"), (r_end + F.expr("INTERVAL 1 HOUR")).alias("resume_from"),
        F.count_distinct("valid_time").alias("pending"))
    todo = planning.months_to_compute(tables.read_raw(spark, root, "daily"), tables.read_raw(spark, root, "monthly"))
    monthly = todo.agg(F.lit("monthly").alias("stage"), F.min("month").cast("timestamp").alias("resume_from"),
                       F.count(F.lit(1)).alias("pending"))
    return append.unionByName(route).unionByName(monthly)
