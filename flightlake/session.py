"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


class SharedDirMissing(RuntimeError):
    """The session names no shared folder for checkpoints and job output."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise SharedDirMissing(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/flightlake-{name}-{uuid.uuid4().hex[:10]}"
