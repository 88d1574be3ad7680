"""Train and test alignment: shared users, restrictions, consistency checks and sorted copies.

All set logic runs as distributed semi- and anti-joins on one DataFrame of
user keys; no key set is ever collected to the driver. Keys are made distinct
before they are joined, so that a user with very many rows is one key, and
written before they meet another table's rows, so that Spark can split that
user's rows over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.operators.cohorts import user_activity
from recfeed.sources.storage import cut_lineage


def users_of(df: DataFrame, user: str = "user_id") -> DataFrame:
    """Distinct non-null users."""
    return df.select(user).where(F.col(user).isNotNull()).distinct()


def restrict_to_users_of(df: DataFrame, other: DataFrame, user: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose user occurs in ``other``; repeats in ``other`` do not multiply rows."""
    return _rows_of(df, cut_lineage(users_of(other, user), "known_users"), user)


def _rows_of(df: DataFrame, keys: DataFrame, user: str) -> DataFrame:
    return df.join(keys, on=user, how="left_semi").select(*df.columns)


def common_users(a: DataFrame, b: DataFrame, user: str = "user_id") -> DataFrame:
    """Distinct users present in both tables."""
    return users_of(a, user).join(users_of(b, user), on=user, how="left_semi")


def users_missing_from(a: DataFrame, b: DataFrame, user: str = "user_id") -> DataFrame:
    """Distinct users of ``a`` that never occur in ``b``."""
    return users_of(a, user).join(users_of(b, user), on=user, how="left_anti")


def keep_common_users(train: DataFrame, test: DataFrame, user: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """Both tables cut to the users present in both."""
    keys = cut_lineage(common_users(train, test, user), "common_users")
    return _rows_of(train, keys, user), _rows_of(test, keys, user)


def aligned_users(train: DataFrame, test: DataFrame, min_train_rows: int = 2, user: str = "user_id") -> DataFrame:
    """Users with at least ``min_train_rows`` training rows who also have test rows."""
    active = user_activity(train, min_rows=min_train_rows, user=user).select(user)
    return active.join(users_of(test, user), on=user, how="left_semi")


def align_train_test(train: DataFrame, test: DataFrame, min_train_rows: int = 2, user: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """Train and test rows of exactly the aligned users; both sides hold the same users."""
    keep = cut_lineage(aligned_users(train, test, min_train_rows, user), "aligned_users")
    return _rows_of(train, keep, user), _rows_of(test, keep, user)


def split_consistency(train: DataFrame, test: DataFrame, user: str = "user_id") -> DataFrame:
    """Users found on exactly one side: (user, side) with side 'train_only' or 'test_only'."""
    train_only = users_missing_from(train, test, user).withColumn("side", F.lit("train_only"))
    test_only = users_missing_from(test, train, user).withColumn("side", F.lit("test_only"))
    return train_only.unionByName(test_only)


def sort_by_user(df: DataFrame, user: str = "user_id", then_by: tuple[str, ...] | None = None) -> DataFrame:
    """Global ascending sort by user as text, ties broken by ``then_by`` (default: a hash of all other columns).

    Spark range-partitions on sampled boundaries and sorts each partition,
    so part files read in order give the whole table in order. The
    tie-breaking key lets the boundaries fall inside one user's rows, so
    a user holding a large share of the table is spread over several sort
    tasks instead of one. The hash keeps the sampled keys short however long
    the rows' lists are.
    """
    if then_by is None:
        rest = [c for c in df.columns if c != user]
        return df.orderBy(F.col(user).asc_nulls_first(), *([F.xxhash64(*rest)] if rest else []))
    return df.orderBy(F.col(user).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in then_by])
