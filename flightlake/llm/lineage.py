"""Materialised intermediate tables that outlive the loss of an executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Uses the folder in ``spark.checkpoint.dir``; a local session without one gets its own."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(folder)


def materialised(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, computed once and read from the shared checkpoint folder after."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """The rows of ``frame`` as a Parquet table of their own in the shared checkpoint folder."""
    ensure_checkpoint_dir(frame.sparkSession)
    path = f"{frame.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
