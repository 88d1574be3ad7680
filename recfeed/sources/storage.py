"""Where jobs write their outputs, and how they cut lineage.

Jobs write under one output root:

* the session setting ``recfeed.output.dir`` when it is set, otherwise
* a ``recfeed_output`` folder inside the session's warehouse directory
  (``spark.sql.warehouse.dir``).

On a cluster that root must be storage which the driver and all executors
share; set one of the two, as the warehouse defaults to a local folder.

Each job writes below ``<root>/<job>`` with overwrite mode, so rerunning a
job replaces its earlier output. Intermediate results that must outlive a
lost executor go to Spark's checkpoint directory (``spark.checkpoint.dir``)
when the session names one, or else to a written Parquet table under the
job's folder; both are shared storage, never a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "recfeed.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/recfeed_output"


def job_path(spark: SparkSession, job: str, *parts: str) -> str:
    return "/".join([output_root(spark), job, *parts])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint directory, or None when it has none."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose only the setting.
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Later steps read the files instead of recomputing the plan, and the
    files survive the loss of any executor.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def staged_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder on shared storage and return the written table.

    Unlike a checkpoint, the copy is columnar, so that a step which reads few
    columns of it reads only those, and its joins can split a hot key.
    """
    root = checkpoint_dir(df.sparkSession) or job_path(df.sparkSession, "_work")
    path = f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame, job: str) -> DataFrame:
    """Materialize ``df`` on shared storage and return a plan that starts there.

    Uses a reliable checkpoint when the session has a checkpoint directory,
    else a Parquet table in a fresh folder under the job's output folder.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return save_table(df, job_path(spark, job, "_work", uuid.uuid4().hex))
