"""Data-quality checks. Each returns a DataFrame of violations; empty means the check passes.

Checks over a time axis first reduce the rows to the distinct times (a distributed aggregation),
so the ordered windows that follow run over the axis only, whose length is bounded by the time span
and not by the number of reaches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.functions.times import instant
from riverflow.operators.planning import latest


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def compare_replicas(local: DataFrame, replica: DataFrame) -> DataFrame:
    """Differences of the time axis, the reach axis and the shape of two copies of an archive.

    Values are ignored. One row per time or reach present on one side only, plus a 'shape' row if
    the counts of distinct ``(river_id, time)`` differ.
    """
    parts = []
    for axis, col, text in [
        ("time", "time", F.date_format("time", "yyyy-MM-dd HH:mm:ss")),
        ("river_id", "river_id", F.col("river_id").cast("string")),
    ]:
        a = local.select(col).distinct()
        b = replica.select(col).distinct()
        for side, x, y in [("local", a, b), ("replica", b, a)]:
            only = x.join(y, col, "left_anti")
            parts.append(only.select(F.lit(axis).alias("axis"), text.alias("value"), F.lit(side).alias("side")))
    n_local = local.select("river_id", "time").distinct().agg(F.count(F.lit(1))).scalar()
    n_replica = replica.select("river_id", "time").distinct().agg(F.count(F.lit(1))).scalar()
    spark = local.sparkSession
    shape = spark.range(1).filter(n_local != n_replica).select(
        F.lit("shape").alias("axis"), F.lit("rows").alias("value"), F.lit("both").alias("side"))
    return _union_all(parts + [shape])


def check_state_coverage(network: DataFrame, states: DataFrame, end: Column) -> DataFrame:
    """Regions with reaches that lack a snapshot row at ``end``; NULL flows count as present."""
    have = states.filter(F.col("state_time") == end).select("river_id").distinct()
    return (
        network.select("vpu", "river_id").join(have, "river_id", "left_anti")
        .groupBy("vpu").agg(F.count(F.lit(1)).alias("missing_reaches"))
        .select("vpu", end.alias("expected_time"), "missing_reaches")
    )


def check_routing_inputs(network: DataFrame, weights: DataFrame, states: DataFrame, start: Column) -> DataFrame:
    """Regions missing parameters and connectivity, grid weights, or a snapshot at ``start``."""
    regions = _union_all([df.select("vpu").distinct() for df in (network, weights, states)]).distinct()
    inputs = {
        "network": network.select("vpu").distinct(),
        "weights": weights.select("vpu").distinct(),
        "state": states.filter(F.col("state_time") == start).select("vpu").distinct(),
    }
    return _union_all([
        regions.join(present, "vpu", "left_anti").select("vpu", F.lit(kind).alias("missing"))
        for kind, present in inputs.items()
    ])


def check_time_continuity(archive_times: DataFrame, trimmed_runoff: DataFrame) -> DataFrame:
    """Steps of the archive's times followed by each trimmed runoff batch's times, batch by batch.

    ``archive_times`` has a ``time`` column (repeats collapse); each runoff batch (already trimmed
    of unfinished days) contributes its distinct ``valid_time`` values, batches in order of their
    first time, repeats across batches kept. The step is the first difference; any other
    difference (0 for a repeat) is reported.
    """
    arch = archive_times.select("time").distinct().select(F.lit(0).alias("_part"), "time")
    batch_times = trimmed_runoff.select("batch", F.col("valid_time").alias("time")).distinct()
    firsts = batch_times.groupBy("batch").agg(F.min("time").alias("_first"))
    ranked = firsts.withColumn("_part", F.row_number().over(Window.orderBy("_first", "batch")))
    new = batch_times.join(ranked, "batch").select("_part", "time")
    seq = arch.unionByName(new)
    w = Window.orderBy("_part", "time")
    steps = seq.withColumn("prev_time", F.lag("time").over(w)).filter(F.col("prev_time").isNotNull())
    steps = steps.withColumn("gap", F.unix_seconds("time") - F.unix_seconds("prev_time"))
    first_gap = steps.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select("gap").scalar()
    return steps.filter(F.col("gap") != first_gap).select("prev_time", "time", "gap")


def check_uniform_step(series: DataFrame, archive: str) -> DataFrame:
    """Steps of an archive's distinct time axis that differ from its first step."""
    w = Window.orderBy("time")
    axis = series.select("time").distinct().withColumn("prev_time", F.lag("time").over(w))
    steps = axis.filter(F.col("prev_time").isNotNull()).withColumn(
        "gap", F.unix_seconds("time") - F.unix_seconds("prev_time"))
    first_gap = steps.filter(F.col("prev_time") == steps.agg(F.min("prev_time")).scalar()).select("gap").scalar()
    return steps.filter(F.col("gap") != first_gap).select(
        F.lit(archive).alias("archive"), "prev_time", "time", "gap")


def check_runoff_missing(trimmed: DataFrame) -> DataFrame:
    """Times with at least one NaN or NULL runoff cell, with the number of such and of all cells."""
    cell = F.struct("latitude", "longitude")
    missing = F.col("ro").isNull() | F.isnan("ro")
    return (
        trimmed.groupBy("valid_time")
        .agg(F.count_distinct(F.when(missing, cell)).alias("missing_cells"),
             F.count_distinct(cell).alias("cells"))
        .filter(F.col("missing_cells") > 0)
    )


def check_handoff(archive_end: Column, runoff_start: Column, spark) -> DataFrame:
    """One row: the last archived hour, the first runoff hour and whether they are one hour apart."""
    return spark.range(1).select(
        archive_end.alias("last_archived"),
        runoff_start.alias("first_runoff"),
        ((runoff_start - F.expr("INTERVAL 1 HOUR")) == archive_end).alias("ok"),
    )


def check_vpu_outputs(routed: DataFrame, network: DataFrame) -> DataFrame:
    """Per routed batch and network region, the number of the region's reaches with no output.

    Presence is counted per ``(batch, vpu)`` from the distinct routed reaches; regions absent from a
    batch come from the list of regions, which is bounded by the number of regions.
    """
    net = network.select("river_id", "vpu")
    sizes = net.groupBy("vpu").agg(F.count(F.lit(1)).alias("_size"))
    present = (
        routed.select("batch", "river_id").distinct().join(net, "river_id")
        .groupBy("batch", "vpu").agg(F.count(F.lit(1)).alias("_present"))
    )
    regions = sizes.agg(F.collect_list("vpu")).scalar()
    grid = routed.select("batch").distinct().select("batch", F.explode(regions).alias("vpu"))
    return (
        grid.join(sizes, "vpu").join(present, ["batch", "vpu"], "left")
        .select("batch", "vpu", (F.col("_size") - F.coalesce("_present", F.lit(0))).alias("missing_reaches"))
        .filter(F.col("missing_reaches") > 0)
    )


def check_append_overlap(routed: DataFrame, hourly: DataFrame) -> DataFrame:
    """Problems that forbid appending: archived times, conflicting keys, differing reach sets."""
    end = latest(hourly)
    rows = routed.select("river_id", "time", "q").distinct()
    archived = (
        rows.select("time").distinct().filter(F.col("time") <= end)
        .select(F.lit("archived_time").alias("kind"), F.lit(None).cast("bigint").alias("river_id"), "time")
    )
    conflict = (
        rows.groupBy("river_id", "time").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.lit("conflict").alias("kind"), "river_id", "time")
    )
    new_ids = rows.select("river_id").distinct()
    old_ids = hourly.select("river_id").distinct()
    none_time = F.lit(None).cast("timestamp").alias("time")
    extra = new_ids.join(old_ids, "river_id", "left_anti").select(F.lit("extra_reach").alias("kind"), "river_id", none_time)
    missing = old_ids.join(new_ids, "river_id", "left_anti").select(F.lit("missing_reach").alias("kind"), "river_id", none_time)
    return _union_all([archived, conflict, extra, missing])


def check_discharge_missing(hourly: DataFrame, since) -> DataFrame:
    """Reaches with fewer non-missing values than steps at or after ``since``."""
    recent = hourly.filter(F.col("time") >= instant(since))
    steps = recent.select("time").distinct().agg(F.count(F.lit(1))).scalar()
    present = recent.groupBy("river_id").agg(F.count("q").alias("present"))
    return (
        hourly.select("river_id").distinct().join(present, "river_id", "left")
        .select("river_id", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                steps.cast("bigint").alias("expected"))
        .filter(F.col("present") < F.col("expected"))
    )


def duplicate_summary(raw: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows, distinct rows (NaN equals NaN) and keys that occur in more than one distinct row."""
    distinct = raw.distinct()
    rows = raw.agg(F.count(F.lit(1))).scalar()
    per_key = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        rows.alias("rows"),
        F.sum("_n").cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_keys"),
    )


def basin_link_gaps(network: DataFrame, pairs: DataFrame, basins: DataFrame) -> DataFrame:
    """Broken links between reaches, basin membership and basin polygons."""
    paired_basins = pairs.select("hybas_id").distinct()
    polygons = basins.select("hybas_id").distinct()
    paired_reaches = pairs.select("river_id").distinct()
    reaches = network.select("river_id").distinct()
    two = (
        pairs.select("river_id", "hybas_id").distinct().groupBy("river_id")
        .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    )
    return _union_all([
        paired_basins.join(polygons, "hybas_id", "left_anti").select(F.lit("no_polygon").alias("kind"), F.col("hybas_id").alias("id")),
        polygons.join(paired_basins, "hybas_id", "left_anti").select(F.lit("no_members").alias("kind"), F.col("hybas_id").alias("id")),
        paired_reaches.join(reaches, "river_id", "left_anti").select(F.lit("unknown_reach").alias("kind"), F.col("river_id").alias("id")),
        two.select(F.lit("two_basins").alias("kind"), F.col("river_id").alias("id")),
    ])


def late_rows(routed: DataFrame, hourly: DataFrame) -> DataFrame:
    """Routed rows at or before the archive's end, with the archived value and whether they differ."""
    end = latest(hourly)
    late = routed.filter(F.col("time") <= end)
    archived = hourly.filter(F.col("time") <= end).select("river_id", "time", F.col("q").alias("archived_q"))
    same = (F.col("q") == F.col("archived_q")) | (F.col("q").isNull() & F.col("archived_q").isNull())
    return (
        late.join(archived, ["river_id", "time"], "left")
        .select("vpu", "batch", "river_id", "time", "q", "archived_q", (~F.coalesce(same, F.lit(False))).alias("conflict"))
    )
