"""Dense, gap-free row numbers over a global order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single task. Instead the rows
are range-partitioned on the order keys and sorted within each partition; the small table of
per-partition counts gives each partition its starting offset, and each row adds its position
within the partition. This is the DataFrame form of ``zipWithIndex``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverflow.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in its lower 33 bits


def dense_index(df: DataFrame, order_cols: list[str], name: str = "index", partitions: int | None = None) -> DataFrame:
    """``df`` plus a 0-based ``name`` column ordering rows by ``order_cols`` (ties broken arbitrarily)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
    )
    ranged = materialize(ranged, "dense-index")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    mask = (1 << _POSITION_BITS) - 1
    return (
        ranged.join(offsets, "_part")
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)))
        .drop("_mid", "_part", "_off")
    )
