"""Session settings and the shared work folder that jobs write through."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution
# (runtime broadcast of small join sides, partition coalescing, skew-join
# splitting of hot keys).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "quire", **conf: str) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session someone else built."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep stream progress here, so it must be storage every
    executor sees (HDFS, object store), never a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/quire-{purpose}-{uuid.uuid4().hex}"
