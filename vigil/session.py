"""Session construction and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on: UTC calendar fields, adaptive
# execution (partition coalescing and skew-join splitting), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "vigil", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session may
    fall back to a fresh private folder; on a cluster the setting is required
    because executors cannot see a machine-local path.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="vigil-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one output of one run."""
    return f"{shared_dir(spark)}/vigil/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


#: Applications that have the package. All their sessions share it, also those that a stream opens for its batches.
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs and mapInPandas).

    In local mode the package is zipped once per application and added with
    ``addPyFile``. On a cluster, deploy it with ``--py-files`` or install it
    on the executors; set ``spark.vigil.shipPackage=true`` to zip and add it
    from the driver anyway.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped_to:
        return
    forced = spark.conf.get("spark.vigil.shipPackage", "false") == "true"
    if not spark.sparkContext.master.startswith("local") and not forced:
        return
    import os
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="vigil-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "vigil"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _shipped_to.add(application)
