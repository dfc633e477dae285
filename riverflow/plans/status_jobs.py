"""Jobs over the monthly archive and basin membership: flows, thresholds and status classes.

Each job takes a session and the root folder of the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riverflow.operators import planning, rollups, status
from riverflow import schemas
from riverflow.session import prepare, scratch_path
from riverflow.sources import tables


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_discharge(spark, root, "monthly")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_discharge(spark, root, "daily")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_raw(spark, root, "basin_pairs")


def select_series(spark: SparkSession, root: str, start: dt.date = dt.date(1990, 1, 1),
                  end: dt.date = dt.date(2019, 12, 1)) -> DataFrame:
    """Monthly flow of the reaches that belong to a basin, between two months inclusive."""
    prepare(spark)
    return planning.select_series(_monthly(spark, root), _pairs(spark, root), start, end).select(
        "river_id", "month", "q")


def basin_monthly_flow(spark: SparkSession, root: str) -> DataFrame:
    """Sum of member reaches' monthly discharge per basin and month."""
    prepare(spark)
    return status.basin_flow(_monthly(spark, root), _pairs(spark, root)).select("hybas_id", "month", "q")


def basin_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Unrepaired quantiles of basin flow per basin and calendar month, one row per level."""
    prepare(spark)
    flow = status.basin_flow(status.in_baseline(_monthly(spark, root)), _pairs(spark, root))
    return status.climatology_long(status.climatology(flow)).select("hybas_id", "month_of_year", "level", "q")


def build_thresholds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repaired thresholds per calendar month and basin over the 1990–2019 baseline.

    The threshold table at ``target`` (default: a new folder in the checkpoint area) is replaced;
    thresholds that still do not increase strictly after repair only raise a warning. Returns the
    table as written.
    """
    prepare(spark)
    path = target or scratch_path(spark, "thresholds")
    status.thresholds(_monthly(spark, root), _pairs(spark, root)).write.mode("overwrite").parquet(path)
    written = spark.read.schema(schemas.THRESHOLDS).parquet(path)
    status.warn_unrepaired(written)
    return written


def threshold_ties(spark: SparkSession, root: str) -> DataFrame:
    """Basin-months with quantiles that are not strictly increasing before repair."""
    prepare(spark)
    return status.threshold_ties(_monthly(spark, root), _pairs(spark, root))


def new_month_means(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reach means for complete months of the daily archive not yet in the monthly one."""
    return rollups.update_monthly_archive(_daily(spark, root), _monthly(spark, root))


def basin_status(spark: SparkSession, root: str) -> DataFrame:
    """Status class and colour of each basin in each newly computed month."""
    prepare(spark)
    monthly = _monthly(spark, root)
    pairs = _pairs(spark, root)
    todo = planning.months_to_compute(_daily(spark, root), monthly)
    means = rollups.monthly_mean(_daily(spark, root), todo)
    flow = status.basin_flow(means, pairs, month_axis=todo)
    return status.basin_status(flow, status.thresholds(monthly, pairs))


def basin_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status class of every basin in every archived month."""
    prepare(spark)
    monthly = _monthly(spark, root)
    pairs = _pairs(spark, root)
    return status.classify_flow(status.basin_flow(monthly, pairs), status.thresholds(monthly, pairs))


def status_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Basins per status class and month, with their share of the month's classified basins."""
    return status.status_class_counts(basin_status_history(spark, root))


def reach_status(spark: SparkSession, root: str) -> DataFrame:
    """Status class per reach for the newly computed months, against the reach's own quantiles."""
    prepare(spark)
    return status.reach_status(new_month_means(spark, root), _monthly(spark, root))


def basin_flow_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Basin flow of the newly computed months as a wide table: one column per month."""
    prepare(spark)
    monthly = _monthly(spark, root)
    todo = planning.months_to_compute(_daily(spark, root), monthly)
    means = rollups.monthly_mean(_daily(spark, root), todo)
    flow = status.basin_flow(means, _pairs(spark, root), month_axis=todo)
    return status.pivot_months(flow, "hybas_id", "q", [r.month for r in todo.collect()])


def basin_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Basin-months whose status class changed from the previous archived month."""
    return status.status_transitions(basin_status_history(spark, root))


def reach_flow_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Newly computed monthly flow of each reach as a share of its 1990–2019 same-month flows below it."""
    prepare(spark)
    return status.flow_anomaly(new_month_means(spark, root), _monthly(spark, root))


__all__ = [
    "basin_climatology", "basin_monthly_flow", "basin_status", "basin_status_history", "build_thresholds",
    "basin_flow_by_month", "basin_status_transitions", "reach_flow_anomaly", "reach_status", "select_series", "status_class_counts",
    "threshold_ties",
]
