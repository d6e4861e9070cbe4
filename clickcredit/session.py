"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the package relies on. Time zone: the report's day
# columns are computed in UTC. AQE coalesces small shuffles at runtime and
# splits skewed shuffle partitions of joins.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


LISTING_TASKS = 64


def build_session(master: str | None = None, app_name: str = "clickcredit", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``master`` is only for local runs; on a cluster leave it unset so that
    ``spark-submit`` decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_SETTINGS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on in an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in at most ``LISTING_TASKS`` tasks.

    Spark starts a task for every folder, up to 10,000, which takes much longer
    than to list it.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, LISTING_TASKS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their default outputs below it. When
    the setting is absent in a session of one machine, a fresh local folder is set
    so that checkpoints still work; on a cluster the setting must be given.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="clickcredit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the shared one and read it back.

    What is read is fixed and survives the loss of any executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
