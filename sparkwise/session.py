"""Spark session defaults and shared-storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sparkwise", shared_path: str | None = None
) -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time (all calendar logic is UTC), adaptive execution on, and
    the web UI off. On a cluster, pass the cluster master and a partition
    count sized so shuffle blocks stay near 128-256 MB.

    Jobs that write tables write them under ``shared_path``, a folder that the
    driver and all executors reach. It becomes ``spark.checkpoint.dir``; leave
    it out where the cluster's configuration names that folder already.
    """
    builder = SparkSession.builder if shared_path is None else SparkSession.builder.config("spark.checkpoint.dir", shared_path)
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(shuffle_partitions))
        .config("spark.sql.parquet.summary.metadata.level", "NONE")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A name for a new folder under the cluster's shared location, ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set: pass build_session a shared_path that all executors can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Pandas and Arrow kernels are pickled by reference to their module, so the
    workers must import ``sparkwise``. The package is zipped on the driver and
    registered with ``addPyFile``, which distributes it to every executor.
    Done once per SparkContext.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="sparkwise-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "sparkwise"), "zip", os.path.dirname(pkg_dir), "sparkwise")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
