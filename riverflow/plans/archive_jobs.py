"""Jobs that roll up, audit, append to and re-lay-out the discharge archives.

Appends are guarded: every check runs before anything is written, and writes replace whole
partitions, so a retried run adds nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow.errors import ValidationError
from riverflow.functions.times import instant
from riverflow.operators import checks, planning, rollups
from riverflow import schemas
from riverflow.session import materialize, prepare, scratch_path
from riverflow.sources import sinks, tables

#: So many reach-days, of 12 bytes each, are sent to every task rather than moving the rows that they are compared with.
FEW_DAYS = 1_000_000

SERIES_BY_DAY = schemas.with_field(schemas.SERIES, "day", T.DateType())


def daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean discharge per reach and day from the hourly archive, labelled at midnight."""
    prepare(spark)
    return rollups.daily_mean(tables.scan_discharge(spark, root, "hourly"))


def monthly_mean(spark: SparkSession, root: str, months: list | None = None) -> DataFrame:
    """Mean of daily means per reach for the given month starts (default: every month present)."""
    prepare(spark)
    daily = tables.scan_discharge(spark, root, "daily")
    wanted = None
    if months is not None:
        wanted = spark.createDataFrame([(m,) for m in months], "month date")
    return rollups.monthly_mean(daily, wanted)


def update_monthly_archive(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly means for complete months of the daily archive that are not archived yet.

    The means are appended to both monthly layouts below ``warehouse`` (default: a new folder in
    the checkpoint area), each layout recording its own progress; months a layout already holds
    are not rewritten. Returns the means as stored in the by-month layout.
    """
    prepare(spark)
    wh = warehouse or scratch_path(spark, "monthly-update")
    daily = tables.scan_discharge(spark, root, "daily")
    monthly = tables.read_raw(spark, root, "monthly")
    todo = planning.months_to_compute(daily, monthly)
    write_month_layouts(spark, rollups.monthly_mean(daily, todo), todo, wh)
    return read_layout(spark, wh, "by_month").join(todo, "month", "left_semi").select("river_id", "month", "q")


def write_month_layouts(spark: SparkSession, means: DataFrame, months: DataFrame, warehouse: str) -> None:
    """Append monthly means to the by-month and by-reach layouts, skipping months a layout holds."""
    means = materialize(means, "monthly-means")
    for layout in ("by_month", "by_reach"):
        done = sinks.completed(spark, warehouse, layout).select(F.col("item").cast("date").alias("month"))
        todo = months.join(done, "month", "left_anti")
        if todo.isEmpty():
            continue
        rows = means.join(todo, "month", "left_semi")
        path = os.path.join(warehouse, f"monthly_{layout}")
        if layout == "by_month":
            sinks.write_snapshot_layout(rows, path)
        else:
            sinks.write_series_layout(rows, path, scratch_path(spark, "monthly-by-reach"))
        sinks.record_progress(spark, warehouse, layout, todo, "month")


def daily_vs_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Archived daily values that disagree with the mean of their 24 archived hours."""
    prepare(spark)
    return rollups.daily_vs_hourly(tables.scan_discharge(spark, root, "daily"), tables.scan_discharge(spark, root, "hourly"))


def monthly_vs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Archived monthly values that disagree with the mean of the month's archived days."""
    prepare(spark)
    return rollups.monthly_vs_daily(tables.scan_discharge(spark, root, "monthly"),
                                    tables.scan_discharge(spark, root, "daily"))


def flow_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Flows exceeded 5, 50 and 95 percent of the time per reach over the monthly archive."""
    prepare(spark)
    return rollups.flow_duration_curve(tables.scan_discharge(spark, root, "monthly"))


def approx_reach_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Per-reach, per-calendar-month daily flow quantiles 0.1, 0.25, 0.75 and 0.9."""
    prepare(spark)
    return rollups.reach_climatology(tables.scan_discharge(spark, root, "daily"))


def rebuild_monthly_layouts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the monthly archive (NaN as NULL) in both layouts below ``target`` (default: a new
    folder in the checkpoint area) and return the rows read back from the by-reach layout.

    Each layout replaces only the months it is given.
    """
    prepare(spark)
    wh = target or scratch_path(spark, "monthly-layouts")
    monthly = tables.scan_discharge(spark, root, "monthly").select("river_id", "month", "q")
    sinks.write_snapshot_layout(monthly, os.path.join(wh, "monthly_by_month"))
    sinks.write_series_layout(read_layout(spark, wh, "by_month"), os.path.join(wh, "monthly_by_reach"),
                              scratch_path(spark, "monthly-by-reach"))
    return read_layout(spark, wh, "by_reach")


def read_layout(spark: SparkSession, target: str, layout: str) -> DataFrame:
    """Read one monthly layout back as ``(river_id, month, q)``."""
    return sinks.read_or_empty(spark, os.path.join(target, f"monthly_{layout}"), schemas.MONTHLY).select("river_id", "month", "q")


def append_plan(routed: DataFrame, hourly: DataFrame, network: DataFrame) -> DataFrame:
    """Rows of ``routed`` to append to ``hourly``, after the checks that guard the append.

    ``routed`` has NaN as NULL. Rows at or before the archive's end are late: they are never merged
    (see ``late_rows``). The new rows have one row per ``(river_id, time)``: exact copies collapse. Each task first
    sums up its rows by reach and day, with the hours as bits. Only where a reach-day has more rows than
    hours are the rows themselves gathered by key; all others stay where they are. ``routed`` is read several times,
    so it should be stored. Fails if a batch lacks a region of the
    network, if a new key has two different values (NaN and NULL alike), or if the reach set of a new
    hour differs from the archive's.
    """
    end = planning.latest_value(hourly)  # a value, as the archive may grow before the rows are read
    regions = network.select("vpu").distinct().agg(F.collect_list("vpu")).scalar()
    delivered = materialize(routed.select("batch", "vpu").distinct(), "routed-regions")
    missing_regions = (
        delivered.select("batch").distinct()
        .select("batch", F.explode(regions).alias("vpu"))
        .join(delivered, ["batch", "vpu"], "left_anti")
        .limit(10).collect()
    )
    if missing_regions:
        raise ValidationError(f"routed batches lack regions: {[(r.batch, r.vpu) for r in missing_regions]}")
    fresh = routed.filter(F.col("time") > instant(end)) if end else routed.filter(F.lit(False))
    fresh = fresh.select("river_id", "time", "q", F.to_date("time").alias("day"))
    whole_hour = F.col("time") == F.date_trunc("hour", "time")
    days = materialize(fresh.groupBy("river_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(F.when(whole_hour, F.expr("shiftleft(1, hour(time))"))).alias("hours")), "append-days")
    single = F.col("rows") == F.coalesce(F.bit_count("hours"), F.lit(0))
    repeated = materialize(days.filter(~single).select("river_id", "day"), "append-repeated")
    if repeated.count() <= FEW_DAYS:
        repeated = F.broadcast(repeated)
    keyed = (
        fresh.join(repeated, ["river_id", "day"], "left_semi")
        .groupBy("river_id", "time")
        .agg(F.min("q").alias("q"), F.max("q").alias("_hi"), F.count("q").alias("_values"),
             F.sum(F.col("q").isNull().cast("int")).alias("_nulls"))
    )
    conflict = (F.col("q") != F.col("_hi")) | ((F.col("_values") > 0) & (F.col("_nulls") > 0))
    keyed = materialize(keyed.select("river_id", "time", "q", conflict.alias("_conflict")), "append-keyed-rows")
    conflicts = keyed.filter("_conflict").limit(10).collect()
    if conflicts:
        raise ValidationError(f"conflicting routed values: {[(r.river_id, r.time) for r in conflicts]}")
    archive_ids = materialize(hourly.select("river_id").distinct(), "archive-reaches")
    n_reaches = archive_ids.count()
    hour = F.explode(F.expr("filter(sequence(0, 23), h -> getbit(hours, h) = 1)"))
    by_hour = days.filter(single).groupBy("day", "hours").agg(F.count(F.lit(1)).alias("_n")).select("day", hour.alias("hour"), "_n").select(
        F.timestamp_seconds(F.unix_seconds(F.col("day").cast("timestamp")) + F.col("hour") * 3600).alias("time"), "_n")
    uneven = by_hour.unionByName(keyed.groupBy("time").agg(F.count(F.lit(1)).alias("_n"))).groupBy("time").agg(
        F.sum("_n").alias("_n")).filter(F.col("_n") != n_reaches).limit(10).collect()
    unknown = days.select("river_id").distinct().join(archive_ids, "river_id", "left_anti").limit(10).collect()
    if uneven or unknown:
        raise ValidationError(
            f"reach set of new hours differs from the archive: hours {[r.time for r in uneven]}, "
            f"reaches {[r.river_id for r in unknown]}")
    return fresh.join(repeated, ["river_id", "day"], "left_anti").select("river_id", "time", "q").unionByName(
        keyed.select("river_id", "time", "q"))


def append_discharge(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append the routed output to the hourly archive and its daily means to the daily archive.

    Late rows (at or before the archive's end) are quarantined below ``warehouse`` and never
    merged; the checks of ``append_plan`` run before anything is written; after writing, the
    archive must have no missing value among the new hours and one constant step. Appends go to
    ``warehouse`` (default: a new folder in the checkpoint area); repeating the call with the same
    warehouse adds nothing. Returns the appended hourly rows.
    """
    prepare(spark)
    wh = warehouse or scratch_path(spark, "append")
    # Copies need no separate distinct: the append aggregation collapses them per key.
    append_routed(spark, root, tables.normalize_flow(tables.read_raw(spark, root, "routed")), wh)
    return appended_series(spark, wh, "hourly")


def appended_series(spark: SparkSession, warehouse: str, name: str, since: str | None = None) -> DataFrame:
    """The rows that earlier appends added to the hourly or daily archive below ``warehouse``, from the day ``since`` on."""
    series = sinks.read_or_empty(spark, os.path.join(warehouse, name), SERIES_BY_DAY)
    if since is not None:
        series = series.filter(F.col("day") >= F.lit(since).cast("date"))
    return series.select("river_id", "time", "q")


def series_since(spark: SparkSession, root: str, warehouse: str, name: str, since: str) -> DataFrame:
    """The hourly or daily archive of ``root``, as continued below ``warehouse``, from the day ``since`` on."""
    given = tables.scan_discharge(spark, root, name).filter(F.col("time") >= F.lit(since).cast("timestamp"))
    return given.unionByName(appended_series(spark, warehouse, name, since))


def archive_tail(spark: SparkSession, root: str, warehouse: str, name: str = "hourly") -> DataFrame:
    """The archive's last day. Every hour has all reaches, so it holds the archive's end and its reach set.

    Once something was appended, the day is found by its folder, and neither the given archive nor older days are read.
    """
    last = sinks.latest_partition(spark, os.path.join(warehouse, name), "day")
    if last is None:
        end = planning.latest_value(tables.read_raw(spark, root, name))
        last = (end.date() if end else dt.date.min).isoformat()
    return series_since(spark, root, warehouse, name, last)


def append_routed(spark: SparkSession, root: str, routed: DataFrame, warehouse: str) -> int:
    """Append ``routed`` to the archives of ``root`` as continued below ``warehouse``, with all checks;
    returns the number of hourly rows added."""
    tails = {name: archive_tail(spark, root, warehouse, name) for name in ("hourly", "daily")}
    ends = {name: planning.latest_value(tail) for name, tail in tails.items()}
    new = append_plan(routed, tails["hourly"], tables.scan_network(spark, root))
    _quarantine_late(spark, routed.filter(F.col("time") <= instant(ends["hourly"])), warehouse)
    added = append_to_archives(spark, new, warehouse, tables.scan_discharge(spark, root, "hourly"))
    for name, end in ends.items():  # what came before the append was checked then
        if end is not None:
            verify_archive(series_since(spark, root, warehouse, name, end.date().isoformat()), end, name,
                           os.path.join(warehouse, "_verify", f"{name}_missing"))
    return added


def _quarantine_late(spark: SparkSession, late: DataFrame, warehouse: str) -> None:
    """Keep late rows apart. Rows that an earlier call appended are not late, though the archive now ends after them."""
    first = late.agg(F.min("time").cast("date").cast("string")).first()[0]
    if first is not None:
        appended = appended_series(spark, warehouse, "hourly", first).select("river_id", "time")
        sinks.merge_partitions(late.join(appended, ["river_id", "time"], "left_anti"), os.path.join(warehouse, "late"),
                               schemas.ROUTED, ["batch"], ["river_id", "time"])


def verify_archive(series: DataFrame, since, name: str, report_dir: str | None = None) -> int:
    """Check the archive after an append: one constant time step, no missing value since ``since``.

    An uneven step means the archive's time axis is broken and raises. Missing values are flows
    the routing produced as NaN or NULL: they stay in the archive, are written as a report to
    ``report_dir`` (when given) and raise a warning. Returns the number of reaches with gaps.
    """
    steps = checks.check_uniform_step(series, name).limit(10).collect()
    if steps:
        raise ValidationError(f"{name} archive after append has uneven steps: {steps}")
    gaps = checks.check_discharge_missing(series, since)
    n = gaps.count()
    if n:
        if report_dir is not None:
            gaps.write.mode("overwrite").parquet(report_dir)
        warnings.warn(f"{name} archive after append: {n} reaches have missing values", stacklevel=2)
    return n


def append_to_archives(spark: SparkSession, new_hourly: DataFrame, warehouse: str, archive: DataFrame) -> int:
    """Append hourly rows and the means of their days to the archives in ``warehouse``; returns the number of hourly rows.

    Both archives are partitioned by day, and only the days being appended are written again, so
    repeating the call after a success leaves them unchanged. A day may arrive in parts: its hours are
    merged with those stored before, and its mean is taken over all hours that ``archive`` and
    ``warehouse`` now hold. ``new_hourly`` has one row per reach and hour, as ``append_plan`` returns them.
    """
    hourly_path = os.path.join(warehouse, "hourly")
    daily_path = os.path.join(warehouse, "daily")
    rows = new_hourly.select("river_id", "time", "q").withColumn("day", F.to_date("time"))
    n_rows = {row.day: row.n for row in rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}  # there is a folder for each
    if not n_rows:
        return 0
    days = sorted(n_rows)
    stored = sinks.read_or_empty(spark, hourly_path, SERIES_BY_DAY).filter(F.col("day").isin(days)).select(*SERIES_BY_DAY.fieldNames())
    if stored.isEmpty():
        sinks.write_partitions(rows, hourly_path, ["day"], ["river_id", "time"])
    else:
        sinks.write_partitions(rows.unionByName(stored), hourly_path, ["day"], ["river_id", "time"], once=True)
    # ``rows`` may rest on files that were just replaced, so from here on they are read from the archive.
    before = archive.filter(F.col("time") >= F.lit(days[0].isoformat()).cast("timestamp")).withColumn("day", F.to_date("time"))
    hours = sinks.read_or_empty(spark, hourly_path, SERIES_BY_DAY).unionByName(before.select(*SERIES_BY_DAY.fieldNames()))
    daily = rollups.daily_mean(hours.filter(F.col("day").isin(days)))
    sinks.write_partitions(daily.withColumn("day", F.to_date("time")), daily_path, ["day"], ["river_id"])
    return sum(n_rows.values())
