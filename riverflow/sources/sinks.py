"""Idempotent writers for the archives and products.

Parquet has no multi-table commit, so every writer replaces whole partitions (dynamic partition
overwrite): a retried write rewrites the same partitions instead of adding rows. Progress is
recorded per sink in a small ``_progress`` table written after the data, so a run that stopped
between two sinks resumes each of them from what it actually holds.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverflow.session import materialize

#: Reach ids in one block of the by-reach layout.
REACH_BLOCK = 1_000_000
#: Years in one span of the by-reach layout; a span is named by its first year.
SPAN_YEARS = 10

PROGRESS = T.StructType([
    T.StructField("done", T.BooleanType()),
    T.StructField("sink", T.StringType()),
    T.StructField("item", T.StringType()),
])


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str] | None = None,
                     once: bool = False) -> None:
    """Write ``df`` below ``path``, replacing only the partitions it holds rows for; with ``once``, equal rows once.

    ``df`` may read from ``path`` itself: the old files go only when all new ones are written.
    """
    out = df
    if sort_cols:
        # Range partitioning on (partition, sort) keys spreads one large partition value over many
        # tasks, each writing a contiguous sorted slice, instead of one task per value.
        out = out.repartitionByRange(*partition_cols, *sort_cols)
    if once:  # equal rows have met by now, so this takes no other shuffle
        out = out.distinct()
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def merge_partitions(df: DataFrame, path: str, schema: T.StructType, partition_cols: list[str], sort_cols: list[str]) -> None:
    """Add ``df`` to what the partitions hold, exact copies once.

    The rows of a partition may so arrive in parts, and a repeated call changes nothing. Only partitions
    that ``df`` has rows for are read and written again.
    """
    new = df.select(*schema.fieldNames())
    stored = same_partitions(new, path, schema, partition_cols)
    write_partitions(new.unionByName(stored), path, partition_cols, sort_cols, once=True)


def same_partitions(new: DataFrame, path: str, schema: T.StructType, partition_cols: list[str]) -> DataFrame:
    """The rows stored in those partitions of ``path`` that ``new`` has rows for; no other partition is read.

    The values of the partition columns are brought to the driver: there is a folder for each.
    """
    spark = new.sparkSession
    stored = read_or_empty(spark, path, schema).select(*schema.fieldNames())
    if not exists(spark, path):
        return stored
    keys = new.select(*partition_cols).distinct().collect()
    for col in partition_cols:
        stored = stored.filter(F.col(col).isin(list({key[col] for key in keys})))
    if len(partition_cols) == 1:
        return stored
    pairs = spark.createDataFrame(keys, T.StructType([schema[col] for col in partition_cols]))
    return stored.join(F.broadcast(pairs), partition_cols, "left_semi").select(*schema.fieldNames())


def replace_rows(df: DataFrame, path: str, schema: T.StructType, partition_cols: list[str], keys: list[str],
                 stays: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Put the rows of ``df`` in the place of stored ones with the same ``keys``; all others stay as they are.

    Where it is known which stored rows these are, ``stays`` picks them, and no keys are compared.

    Only partitions that ``df`` has rows for are read and written again, so a repeated call changes nothing.
    """
    new = df.select(*schema.fieldNames())
    if stays is None:
        new = materialize(new, "corrected-rows")
    stored = same_partitions(new, path, schema, partition_cols)
    stored = stays(stored) if stays else stored.join(new.select(*keys), keys, "left_anti")
    write_partitions(new.unionByName(stored.select(*schema.fieldNames())), path, partition_cols, keys)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the Hadoop file system of the session)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def latest_partition(spark: SparkSession, path: str, column: str) -> str | None:
    """The largest value among the folders ``column=value`` of a table, without reading it."""
    if not exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [f.getPath().getName() for f in files]
    return max((name.partition("=")[2] for name in names if name.startswith(f"{column}=")), default=None)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).filter(F.lit(False))  # so that plans drop what joins with it


def progress_path(root: str) -> str:
    return os.path.join(root, "_progress")


def record_progress(spark: SparkSession, root: str, sink: str, items: DataFrame, col: str) -> None:
    """Mark ``items`` (values of ``col``) as completed for ``sink``; rewriting a mark is harmless."""
    marks = items.select(F.lit(True).alias("done"), F.lit(sink).alias("sink"),
                         F.col(col).cast("string").alias("item")).distinct()
    write_partitions(marks, progress_path(root), ["sink", "item"])


def completed(spark: SparkSession, root: str, sink: str) -> DataFrame:
    """Items already completed for ``sink`` (one column ``item``)."""
    marks = read_or_empty(spark, progress_path(root), PROGRESS)
    return marks.filter(F.col("sink") == sink).select("item").distinct()


def month_label(col: str = "time") -> F.Column:
    """Partition label ``yyyy-MM`` of a time or date column."""
    return F.date_format(F.col(col), "yyyy-MM")


def write_series_layout(monthly: DataFrame, path: str, scratch: str) -> None:
    """Monthly archive laid out for reading one reach's long history.

    Partitioned by blocks of REACH_BLOCK reach ids and spans of SPAN_YEARS years, and sorted by reach and month, so a
    reach's history lies in a few contiguous pieces and Parquet row-group statistics prune the rest of each block. New
    months rewrite only the spans that they fall in: stored rows of these (less the months being written) are merged with
    the new ones, written to ``scratch`` first (a folder cannot be overwritten while it is read), then replace them.
    """
    spark = monthly.sparkSession
    part = ["block", "span"]
    new = monthly.select("river_id", "month", "q").withColumns({
        "block": F.floor(F.col("river_id") / REACH_BLOCK).cast("int"),
        "span": (F.floor(F.year("month") / SPAN_YEARS) * SPAN_YEARS).cast("int")})
    merged = new
    if exists(spark, path):
        stored = (
            spark.read.parquet(path).select(*new.columns)
            .join(new.select(*part).distinct(), part, "left_semi")
            .join(new.select("block", "month").distinct(), ["block", "month"], "left_anti")
        )
        merged = new.unionByName(stored)
    merged.write.mode("errorifexists").parquet(scratch)
    write_partitions(spark.read.parquet(scratch), path, part, ["river_id", "month"])


def write_snapshot_layout(monthly: DataFrame, path: str) -> None:
    """Monthly archive laid out for reading all reaches at one month: one partition per month,
    sorted by reach; only the months present in ``monthly`` are replaced."""
    write_partitions(monthly.withColumn("month_label", month_label("month")), path, ["month_label"], ["river_id"])
