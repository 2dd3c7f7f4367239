"""Session construction and the shared working folder for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the reports are designed for: adaptive execution re-plans joins
# (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` overrides the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized to the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``, which every executor
    must reach; unset, it is an error in local mode too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write intermediate tables")
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, never-used path under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), purpose, uuid.uuid4().hex)
