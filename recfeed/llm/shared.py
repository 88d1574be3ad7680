"""Folders that the driver and all executors share, for files and tables a job needs again."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from recfeed.sources.storage import checkpoint_dir, job_path


def shared_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the session's checkpoint directory, or under the output root if it has none."""
    root = checkpoint_dir(spark)
    folder = f"{root.rstrip('/')}/{job}" if root else job_path(spark, job)
    return re.sub(r"^file:/+", "file:///", f"{folder}-{uuid.uuid4().hex}")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that later steps neither recompute it nor depend on an executor."""
    path = shared_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
