"""Writing job outputs under the output root (see ``recfeed.sources.storage``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recfeed.operators.splits import sort_by_user
from recfeed.sources.storage import job_path, save_table
from recfeed.sources.text import write_delimited


def write_text(df: DataFrame, job: str, name: str = "text", sep: str = ",", columns: Sequence[str] | None = None) -> str:
    """Write ``df`` as delimited text at ``<root>/<job>/<name>``, replacing earlier output."""
    path = job_path(df.sparkSession, job, name)
    write_delimited(df, path, sep, columns)
    return path


def write_table(df: DataFrame, job: str, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table at ``<root>/<job>/<name>`` and return the written table."""
    return save_table(df, job_path(df.sparkSession, job, name))


def write_counted(df: DataFrame, job: str, name: str = "table") -> tuple[DataFrame, int]:
    """As ``write_table``, with the number of rows counted while they are written."""
    seen = Observation()
    table = write_table(df.observe(seen, F.count("*").alias("n_rows")), job, name)
    return table, seen.get["n_rows"]


def fail_if_any(df: DataFrame, message: str) -> None:
    """Raise when ``df`` has a row; Spark stops scanning at the first one."""
    rows = df.limit(1).collect()
    if rows:
        raise RuntimeError(f"{message}: {rows[0].asDict()}")


def publish(
    df: DataFrame,
    job: str,
    sep: str = ",",
    columns: Sequence[str] | None = None,
    sort_by: str | None = None,
    name: str = "text",
) -> DataFrame:
    """Write the job's result once as a table, publish it as text, and return the table.

    The text is written from the table, so the result is computed once; the
    caller gets a plan that starts from the written files. With ``sort_by``
    the text parts are globally sorted on that column (as text, ties broken
    by the other columns), and so is the returned DataFrame.
    """
    table = write_table(df, job, "table")
    out = sort_by_user(table, sort_by) if sort_by else table
    write_text(out, job, name, sep, columns)
    return out
