"""Spark session settings the library relies on.

All times in the archives are UTC, so every job pins the session time zone to UTC before it builds a
plan. Intermediate results that must survive executor loss are written under the session's
``spark.checkpoint.dir``, which on a cluster must name a shared folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "riverflow", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured for the library: UTC, adaptive execution, Arrow transfer, no UI.

    Without ``shuffle_partitions`` the session keeps the number that Spark is configured with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC, make sure a checkpoint folder is known and, in local mode, make the package
    importable by the Python workers; called at the start of every job."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give local-mode Python workers the package, as a zip added with ``addPyFile``.

    Grouped pandas functions are pickled by reference to their module, so workers must be able to
    import ``riverflow``. A local session started from another folder does not put the package on
    the workers' path; on a cluster the package is installed on the executors or passed with
    ``--py-files`` instead.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="riverflow-code-"), "riverflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediates.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session may fall back to a fresh temporary folder, since on a cluster a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="riverflow-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one materialised table."""
    root = checkpoint_root(spark)
    return os.path.join(root, "riverflow-tables", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch area and read it back.

    This cuts lineage (a lost executor recomputes from the written files, not from the whole plan),
    and later scans get column pruning and statistics; with ``partition_by``, filters on those
    columns read only the matching folders.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
