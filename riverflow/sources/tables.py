"""Scans of the pipeline's tables.

Every table is a Parquet dataset below one root folder, ``<root>/<name>.parquet``. Scans declare the
schema instead of inferring it and turn NaN flows into NULL, so that every later aggregate can use
Spark's NULL-skipping semantics (``avg`` and ``sum`` would otherwise propagate NaN, and ``NaN >= x``
is true in Spark).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow import schemas
from riverflow.functions.times import instant


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table exactly as stored, with its declared schema: NaN stays NaN, copies stay."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def nan_to_null(col: str) -> Column:
    """``col`` with NaN turned into NULL."""
    return F.nanvl(F.col(col), F.lit(None).cast("double")).alias(col)


def scan_discharge(spark: SparkSession, root: str, name: str = "hourly") -> DataFrame:
    """An hourly, daily or monthly archive with NaN flows as NULL; one row per stored row."""
    df = read_raw(spark, root, name)
    return normalize_flow(df)


def normalize_flow(df: DataFrame, col: str = "q") -> DataFrame:
    """Replace NaN by NULL in the flow column, keeping every other column and the row count."""
    return df.select(*[nan_to_null(c) if c == col else F.col(c) for c in df.columns])


def scan_runoff(spark: SparkSession, root: str) -> DataFrame:
    """All landed runoff batches as one series: NaN as NULL, exact re-delivered copies once."""
    return normalize_flow(read_raw(spark, root, "runoff"), "ro").distinct()


def scan_routed(spark: SparkSession, root: str) -> DataFrame:
    """Routing output awaiting append: NaN as NULL, exact copies once."""
    return normalize_flow(read_raw(spark, root, "routed")).distinct()


def scan_network(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "network")


def scan_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "weights")


def scan_states(spark: SparkSession, root: str) -> DataFrame:
    """All routing state snapshots, NaN as NULL."""
    return normalize_flow(read_raw(spark, root, "final_states"))


def state_at(states: DataFrame, time) -> DataFrame:
    """The snapshot whose ``state_time`` equals ``time`` exactly; no nearest-time fallback.

    ``time`` is a datetime in UTC or a Column (for instance a scalar subquery result).
    """
    t = time if isinstance(time, Column) else instant(time)
    return states.filter(F.col("state_time") == t)


def scan_basin_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Basin membership pairs and basin polygons."""
    return read_raw(spark, root, "basin_pairs"), read_raw(spark, root, "basins")
