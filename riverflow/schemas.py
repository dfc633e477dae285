"""Declared schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

NETWORK = T.StructType([
    T.StructField("river_id", T.LongType()),
    T.StructField("vpu", T.IntegerType()),
    T.StructField("river_pos", T.IntegerType()),
    T.StructField("ds_river_id", T.LongType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
])

WEIGHTS = T.StructType([
    T.StructField("vpu", T.IntegerType()),
    T.StructField("river_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("area_m2", T.DoubleType()),
])

RUNOFF = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("valid_time", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ro", T.DoubleType()),
])

STATE = T.StructType([
    T.StructField("vpu", T.IntegerType()),
    T.StructField("state_time", T.TimestampType()),
    T.StructField("river_id", T.LongType()),
    T.StructField("q", T.DoubleType()),
])

SERIES = T.StructType([
    T.StructField("river_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("q", T.DoubleType()),
])

ROUTED = T.StructType([
    T.StructField("vpu", T.IntegerType()),
    T.StructField("batch", T.StringType()),
    T.StructField("river_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("q", T.DoubleType()),
])

MONTHLY = T.StructType([
    T.StructField("river_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("q", T.DoubleType()),
])

BASIN_PAIRS = T.StructType([
    T.StructField("river_id", T.LongType()),
    T.StructField("hybas_id", T.LongType()),
])

BASINS = T.StructType([
    T.StructField("hybas_id", T.LongType()),
    T.StructField("draw_order", T.IntegerType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
])

THRESHOLDS = T.StructType([
    T.StructField("month_of_year", T.IntegerType()),
    T.StructField("hybas_id", T.LongType()),
    T.StructField("p10", T.DoubleType()),
    T.StructField("p25", T.DoubleType()),
    T.StructField("p75", T.DoubleType()),
    T.StructField("p90", T.DoubleType()),
])

def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


TABLES: dict[str, T.StructType] = {
    "network": NETWORK,
    "weights": WEIGHTS,
    "runoff": RUNOFF,
    "runoff_next": RUNOFF,
    "final_states": STATE,
    "hourly": SERIES,
    "daily": SERIES,
    "routed": ROUTED,
    "monthly": MONTHLY,
    "basin_pairs": BASIN_PAIRS,
    "basins": BASINS,
    "thresholds": THRESHOLDS,
}
