"""Jobs over the yearly flows of each reach in the monthly archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverflow.operators import yearly
from riverflow.session import prepare
from riverflow.sources import tables


def reach_flow_trends(spark: SparkSession, root: str) -> DataFrame:
    """Long-term trend of yearly flow for every reach, with its significance: where rivers are drying or rising."""
    prepare(spark)
    return yearly.flow_trends(tables.scan_discharge(spark, root, "monthly"))


def wet_month_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Return levels of each reach's wettest month of the year, to judge how rare a high monthly flow is."""
    prepare(spark)
    return yearly.return_levels(tables.scan_discharge(spark, root, "monthly"))
