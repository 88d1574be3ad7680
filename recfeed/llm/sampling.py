"""Bounded samples of labelled rows, the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those whose key has the smallest hash; rows with a null key are left out."""
    return rows.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(size)
