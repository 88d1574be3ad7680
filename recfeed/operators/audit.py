"""Counts and metric reports.

Reports are small ``(metric, value)`` tables built from aggregates that run
as one Spark job each; only their few result rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """Row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct_users(df: DataFrame, user: str = "user_id", name: str = "n_users") -> DataFrame:
    """Exact number of distinct non-null users as a one-row DataFrame."""
    return df.agg(F.count_distinct(F.col(user)).alias(name))


def metric_report(spark: SparkSession, values: Mapping[str, int], order: list[str] | None = None) -> DataFrame:
    """A ``(metric string, value bigint)`` table from already computed counts."""
    names = order or list(values)
    rows = [(name, int(values[name])) for name in names]
    return spark.createDataFrame(rows, "metric string, value bigint")
