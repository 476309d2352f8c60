"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join partitions, switch a join
    # to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Month layouts are rewritten one month at a time.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs are designed for (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def dealt(rows: DataFrame, *columns: str, times: int = 1) -> DataFrame:
    """Rows dealt by ``columns`` over as many tasks as ``spark.sql.shuffle.partitions`` says, or ``times`` as many for large rows.

    For groups by these columns and others that have few rows each: grouping in the scan would keep nearly every
    row in memory, and adaptive execution would join the shuffled parts until each core has one large part.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * times, *columns)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and streaming progress.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir`` or the one set on the
    SparkContext). Every executor and the driver can reach it, unlike a machine-local temp
    folder, so written tables and checkpoints survive the loss of any executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/cxlens/{job}-{uuid.uuid4().hex[:12]}"
