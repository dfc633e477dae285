"""Incremental planning: where each archive ends, what is still to fetch, route or average.

The archives only grow along time, so every run starts from their bounds. Bounds are single-row
aggregates used as scalar subqueries (``DataFrame.scalar()``): Spark evaluates them once and the main
plan filters against a constant, keeping the scans column-pruned and the filters pushed down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.errors import ValidationError
from riverflow.functions.indexing import dense_index
from riverflow.functions.times import instant


def latest(df: DataFrame, col: str = "time") -> Column:
    """The maximum of ``col`` as a scalar subquery column."""
    return df.select(F.max(col)).scalar()


def latest_value(df: DataFrame, col: str = "time"):
    """The maximum of ``col`` in UTC, fetched to the driver (one value)."""
    last = df.select(F.max(col).cast("timestamp").cast("string").alias("m")).first()["m"]
    return None if last is None else dt.datetime.fromisoformat(last)


def time_bounds(series: DataFrame, archive: str, col: str = "time") -> DataFrame:
    """First and last time and the number of distinct times of one archive."""
    t = F.col(col).cast("timestamp")
    return series.select(t.alias("_t")).agg(
        F.lit(archive).alias("archive"),
        F.min("_t").alias("first"),
        F.max("_t").alias("last"),
        F.count_distinct("_t").alias("steps"),
    )


def archive_time_bounds(archives: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``time_bounds`` of several archives, one row each; the last time is the resume point."""
    parts = [time_bounds(df, name, col) for name, (df, col) in archives.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lag_guard(last, now: dt.datetime, lag_days: int) -> None:
    if last is None:
        raise ValidationError("the hourly archive is empty: no resume point")
    if last + dt.timedelta(days=lag_days) > now:
        raise ValidationError(f"archive end {last} plus {lag_days} days of lag is after {now}")


def pending_days(spark: SparkSession, last, now: dt.datetime, lag_days: int = 5) -> DataFrame:
    """Calendar days still to fetch: dates of ``last + 1 h + n days`` up to midnight of
    ``date(now) − lag_days``. Errors if ``last + lag_days > now`` or if no day remains."""
    _lag_guard(last, now, lag_days)
    start = last + dt.timedelta(hours=1)
    limit = dt.datetime.combine(now.date() - dt.timedelta(days=lag_days), dt.time())
    if start > limit:
        raise ValidationError(f"no whole day to fetch between {start} and {limit}")
    return (
        spark.range(1)
        .select(F.explode(F.sequence(instant(start), instant(limit),
                                     F.expr("INTERVAL 1 DAY"))).alias("instant"))
        .select(F.to_date("instant").alias("day"))
    )


def month_batches(days: DataFrame) -> DataFrame:
    """One request per year and month: sorted day numbers, hours 0..23 and the batch file name."""
    return (
        days.groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.sort_array(F.collect_list(F.dayofmonth("day"))).alias("days"),
             F.min("day").alias("_first"), F.max("day").alias("_last"))
        .withColumn("hours", F.sequence(F.lit(0), F.lit(23)))
        .withColumn("file", F.format_string("era5_%s-%s.nc", F.date_format("_first", "yyyyMMdd"),
                                            F.date_format("_last", "yyyyMMdd")))
        .select("year", "month", "days", "hours", "file")
    )


def missing_batches(plan: DataFrame, *landed: DataFrame) -> DataFrame:
    """Planned batches whose file name is not a ``batch`` value of any landed table."""
    out = plan
    for df in landed:
        out = out.join(df.select(F.col("batch").alias("file")).distinct(), "file", "left_anti")
    return out.select(*plan.columns)


def complete_months(daily: DataFrame) -> DataFrame:
    """Distinct months of ``daily``, less the latest unless ``daily`` holds that month's last day.

    Earlier months are not checked for absent days.
    """
    last = latest(daily)
    months = daily.select(F.trunc("time", "month").alias("month")).distinct()
    latest_incomplete = F.to_date(last) != F.last_day(last)
    return months.filter(~(latest_incomplete & (F.col("month") == F.trunc(last, "month"))))


def months_to_compute(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Complete months of ``daily`` with no row at all in ``monthly``."""
    done = monthly.select("month").distinct()
    return complete_months(daily).join(done, "month", "left_anti")


def stale_states(states: DataFrame, end: Column) -> DataFrame:
    """Each distinct snapshot ``(vpu, state_time)``: keep it if it is at ``end``, else stale."""
    snaps = states.select("vpu", "state_time").distinct()
    relation = (F.when(F.col("state_time") == end, "current")
                .when(F.col("state_time") < end, "older").otherwise("newer"))
    return snaps.select("vpu", "state_time", (F.col("state_time") == end).alias("keep"), relation.alias("relation"))


def prepare_run(states: DataFrame, network: DataFrame, end: Column) -> DataFrame:
    """Snapshots to keep or discard, and regions lacking a snapshot at ``end`` (action 'missing')."""
    snaps = (
        states.groupBy("vpu", "state_time")
        .agg(F.count_distinct("river_id").alias("reaches"))
        .select("vpu", "state_time",
                F.when(F.col("state_time") == end, "keep").otherwise("stale").alias("action"),
                "reaches")
    )
    has_current = states.filter(F.col("state_time") == end).select("vpu").distinct()
    missing = (
        network.select("vpu").distinct().join(has_current, "vpu", "left_anti")
        .select("vpu", end.alias("state_time"), F.lit("missing").alias("action"),
                F.lit(0).cast("bigint").alias("reaches"))
    )
    return snaps.unionByName(missing)


def pending_vpus(network: DataFrame, states: DataFrame, time: Column) -> DataFrame:
    """Regions of the network with no snapshot at ``time``; NULL flows still count as a snapshot."""
    done = states.filter(F.col("state_time") == time).select("vpu").distinct()
    return network.select("vpu").distinct().join(done, "vpu", "left_anti")


def select_series(monthly: DataFrame, rivers: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= month <= end`` of the given reaches. An unknown reach is an error."""
    wanted = rivers.select("river_id").distinct()
    unknown = wanted.join(monthly.select("river_id"), "river_id", "left_anti")
    sample = unknown.limit(10).collect()
    if sample:
        raise ValidationError(f"reaches not in the archive: {[r.river_id for r in sample]}")
    return (
        monthly.filter(F.col("month").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .join(wanted, "river_id", "left_semi")
    )


def river_axis(network: DataFrame) -> DataFrame:
    """Reach order of the archives: regions ascending, then row position within the region."""
    return dense_index(network.select("river_id", "vpu", "river_pos"), ["vpu", "river_pos"], "axis_index").select(
        "river_id", "vpu", "axis_index")


def trim_partial_days(runoff: DataFrame) -> DataFrame:
    """Per batch, drop the rows of its last day unless the batch ends at 23:00.

    The per-batch maxima are one row per landed file, a table bounded by the number of files, so
    it is broadcast back to the rows.
    """
    ends = runoff.groupBy("batch").agg(F.max("valid_time").alias("_m"))
    keep = (F.hour("_m") == 23) | (F.col("valid_time") < F.date_trunc("day", F.col("_m")))
    return runoff.join(F.broadcast(ends), "batch").filter(keep).drop("_m").select(*runoff.columns)


def require_rows(df: DataFrame, message: str) -> None:
    """Raise unless ``df`` has at least one row."""
    if df.isEmpty():
        raise ValidationError(message)

