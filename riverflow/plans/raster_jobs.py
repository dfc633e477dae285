"""Raster jobs: basin cells once for all months, coloured status grids and 512 × 512 tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.functions.palette import with_colour
from riverflow.operators import raster
from riverflow.plans import status_jobs
from riverflow.session import prepare, scratch_path
from riverflow.sources import sinks, tables

RESOLUTION = 0.05
TILES = ("month date, tile_row int, tile_col int, "
         "cells array<struct<row: int, col: int, r: smallint, g: smallint, b: smallint>>")


def basin_cells(spark: SparkSession, root: str, res: float = RESOLUTION) -> DataFrame:
    """Every grid cell each basin polygon touches, edges included."""
    prepare(spark)
    return raster.polygon_cells(tables.read_raw(spark, root, "basins"), res)


def status_pixels(spark: SparkSession, root: str, res: float = RESOLUTION) -> DataFrame:
    """Colour of each touched cell in each newly computed month: the last drawn basin wins."""
    status = status_jobs.basin_status(spark, root)
    return raster.status_raster(basin_cells(spark, root, res), status)


def status_history_pixels(spark: SparkSession, root: str, res: float = RESOLUTION) -> DataFrame:
    """Coloured grid cells for every archived month of the status history."""
    status = with_colour(status_jobs.basin_status_history(spark, root))
    return raster.status_raster(basin_cells(spark, root, res), status)


def render_status_tiles(spark: SparkSession, root: str, res: float = RESOLUTION, target: str | None = None) -> DataFrame:
    """Status colours of the newly computed months grouped into 512 × 512 tiles.

    Writes one raster per month, named yyyy-MM, below ``target`` (default: a new folder in the
    checkpoint area); a rerun replaces that month's raster. Returns the tiles as written.
    """
    path = target or scratch_path(spark, "status-tiles")
    write_tiles(raster.raster_tiles(status_pixels(spark, root, res)), path)
    return sinks.read_or_empty(spark, path, TILES).select("month", "tile_row", "tile_col", "cells")


def write_tiles(tiles: DataFrame, target: str) -> None:
    """One raster per month, in a partition named yyyy-MM; a rerun replaces that month only."""
    sinks.write_partitions(tiles.withColumn("raster", F.date_format("month", "yyyy-MM")), target, ["raster"])
