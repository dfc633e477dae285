"""Jobs that follow monthly flows along the river network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverflow.operators import monthly_flows
from riverflow.operators.network import label_network
from riverflow.session import prepare
from riverflow.sources import tables


def drought_events(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of droughts in the monthly archive, with their duration, extent and missing water."""
    prepare(spark)
    return monthly_flows.drought_events(tables.scan_discharge(spark, root, "monthly"), tables.scan_network(spark, root))


def fill_monthly_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for missing monthly flows, which otherwise count as zero in basin sums."""
    prepare(spark)
    return monthly_flows.fill_gaps(tables.scan_discharge(spark, root, "monthly"), label_network(tables.scan_network(spark, root)))


def basin_water_budget(spark: SparkSession, root: str) -> DataFrame:
    """What each basin receives from upstream, passes on and yields itself, per month."""
    prepare(spark)
    return monthly_flows.water_budget(tables.scan_discharge(spark, root, "monthly"), tables.scan_network(spark, root),
                                      tables.read_raw(spark, root, "basin_pairs"))
