"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  ANSI mode turns a decimal overflow into an error
# instead of a NULL; dynamic partition overwrite lets a job replace only the
# days it recomputed; adaptive execution picks join strategies from runtime
# sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it.  It must
    be set: a machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
