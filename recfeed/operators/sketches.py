"""Approximate and threshold statistics for monitoring at full scale.

* Distinct counts use Spark's HyperLogLog sketch aggregate: each task keeps
  a sketch of bounded size, merged after the shuffle, so memory does not
  grow with the number of users and a hot key costs nothing extra.
* Sketches of sets (theta sketches) can be stored, merged with later ones and
  intersected, so that overlaps are known without keeping the users themselves.
* Heavy hitters count every key with a partial (map-side) hash aggregate
  and keep those above the share of all rows. The shuffle carries at most
  one row per key per map task, and the reported counts are exact, which
  is within any error bound a sketch would give.
* Quantiles of per-user counts are exact: counts are integers with few
  distinct values, so their histogram is small and a running total over it
  answers every quantile at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, name: str, registers_log2: int = 14) -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``col``.

    The relative error is about 1 / sqrt(2 ** ``registers_log2``).
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(col, registers_log2))
    return df.agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name))


def heavy_hitters(df: DataFrame, col: str, share: float, name: str = "n", total: int | None = None) -> DataFrame:
    """Values of ``col`` carried by at least ``share`` of all rows, with their counts.

    Null is a value like any other. The total row count is one scalar job
    unless the caller passes it (for example from a plain count of the
    source table, which Parquet answers without decoding any column).
    """
    total = df.count() if total is None else total
    threshold = share * total
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(threshold))


def count_quantiles(counts: DataFrame, col: str, probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles of a column of positive counts: one row per ``p`` with ``n_rows_at``.

    ``n_rows_at`` is the smallest count whose cumulative share of rows
    reaches ``p``. The counts are first reduced to their histogram (count
    value, number of rows with it). Counts that sum to N take at most about
    sqrt(2N) distinct values, so the histogram stays small even over full
    data, and the running total over it runs in one task without sampling
    or approximation.
    """
    probs = [float(p) for p in probabilities]
    hist = counts.groupBy(col).agg(F.count(F.lit(1)).alias("_k"))
    running = F.sum("_k").over(Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_k").over(Window.partitionBy(F.lit(1)))
    cumulative = hist.select(col, (running / total).alias("_share"))
    picks = cumulative.agg(*[F.min(F.when(F.col("_share") >= p, F.col(col))).alias(f"_q{i}") for i, p in enumerate(probs)])
    rows = F.array(*[F.struct(F.lit(p).cast("double").alias("p"), F.col(f"_q{i}").cast("bigint").alias("n_rows_at")) for i, p in enumerate(probs)])
    return picks.select(F.explode(rows).alias("_r")).select("_r.p", "_r.n_rows_at")


#: Entries of a set sketch as a power of two. The relative error is about 1 / sqrt of their number, 0.8 %.
SET_ENTRIES_LOG2 = 14


def distinct_sketch(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Per ``key`` a sketch of the non-null texts of ``col``."""
    # An empty text would not be counted.
    return df.groupBy(key).agg(F.theta_sketch_agg(F.concat(F.lit("="), col), SET_ENTRIES_LOG2).alias(name))


def merged_sketches(sketches: DataFrame, key: str, name: str) -> DataFrame:
    """One sketch per ``key``; merging the same sketch again changes nothing."""
    return sketches.groupBy(key).agg(F.theta_union_agg(name, SET_ENTRIES_LOG2).alias(name))


def returning_users(months: DataFrame) -> DataFrame:
    """month (yyyyMM), n_users_approx and n_returning_approx from one sketch ``users`` per month.

    Returning users are also in the sketch of the calendar month before. The
    error of their number is relative to the users of both months.
    """
    following = F.when(F.col("month") % 100 == 12, F.col("month") + 89).otherwise(F.col("month") + 1)
    before = months.select(following.alias("month"), F.col("users").alias("before"))
    both = F.theta_sketch_estimate(F.theta_intersection("users", "before"))
    return months.join(before, "month", "left").select(
        "month",
        F.theta_sketch_estimate("users").cast("bigint").alias("n_users_approx"),
        F.coalesce(both, F.lit(0)).cast("bigint").alias("n_returning_approx"),
    )
