"""User cohorts by activity: row counts, distinct-product counts and the filters built on them.

Every membership test is a semi-join on the exact key, never a search in a
joined string, so no user is lost or matched by a substring. Per-user
counts aggregate partially on the map side, so a subscriber owning a large
share of all rows adds one partial row per map task to the shuffle. Key sets
are written before they are joined: Spark splits a skewed join partition only
when both sides come straight from a shuffle, which an aggregate does not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.sources.storage import cut_lineage


def _bounded(df: DataFrame, col: str, lo: int | None, hi: int | None) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.where(cond)


def user_activity(df: DataFrame, min_rows: int | None = None, max_rows: int | None = None, user: str = "user_id") -> DataFrame:
    """(user, n_rows) for users whose row count lies within the inclusive bounds; repeat rows count."""
    counts = df.where(F.col(user).isNotNull()).groupBy(user).agg(F.count(F.lit(1)).alias("n_rows"))
    return _bounded(counts, "n_rows", min_rows, max_rows)


def count_users_by_activity(df: DataFrame, min_rows: int | None = None, max_rows: int | None = None, user: str = "user_id") -> DataFrame:
    """How many users lie within the bounds, as one row ``n_users``."""
    return user_activity(df, min_rows, max_rows, user).agg(F.count(F.lit(1)).alias("n_users"))


def keep_active_users(df: DataFrame, min_rows: int = 4, user: str = "user_id") -> DataFrame:
    """All rows, unchanged, of users with at least ``min_rows`` rows in ``df`` itself."""
    return restrict_to_active_users(df, df, min_rows, user)


def restrict_to_active_users(df: DataFrame, activity_source: DataFrame, min_rows: int = 4, user: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose user has at least ``min_rows`` rows in ``activity_source``."""
    active = cut_lineage(user_activity(activity_source, min_rows=min_rows, user=user).select(user), "active_users")
    return df.join(active, on=user, how="left_semi").select(*df.columns)


def rows_of_frequent_users(df: DataFrame, min_rows: int = 5, user: str = "user_id") -> DataFrame:
    """Rows of users with at least ``min_rows`` rows, each with that user's ``n_rows``.

    A join with the per-user counts rather than a window over each user:
    a window would put every row of the busiest user into one task, while
    the counts aggregate partially and the join splits skewed partitions.
    """
    counts = cut_lineage(user_activity(df, min_rows=min_rows, user=user), "frequent_users")
    return df.join(counts, on=user, how="inner").select(*df.columns, "n_rows")


def _distinct_item_counts(df: DataFrame, user: str, item: str) -> DataFrame:
    pairs = df.where(F.col(user).isNotNull()).groupBy(user, item).agg(F.count(F.lit(1)).alias("_n"))
    return pairs


def users_with_many_items(df: DataFrame, min_items: int = 5, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """(user, n_items) of users with at least ``min_items`` distinct items."""
    pairs = _distinct_item_counts(df, user, item)
    counts = pairs.groupBy(user).agg(F.count(item).alias("n_items"))
    return counts.where(F.col("n_items") >= min_items)


def users_with_few_items(df: DataFrame, max_items: int = 3, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """(user, items, n_items) of users with at most ``max_items`` distinct items.

    ``items`` lists every row's item, repeats included, sorted as text. The
    list is rebuilt from per-item counts of the qualifying users only, so no
    task ever gathers the raw rows of a heavy user.
    """
    pairs = _distinct_item_counts(df, user, item)
    small = pairs.groupBy(user).agg(F.count(item).alias("n_items")).where(F.col("n_items") <= max_items)
    kept = pairs.join(small, on=user, how="inner")
    grouped = kept.groupBy(user, "n_items").agg(F.sort_array(F.collect_list(F.struct(F.col(item).alias("i"), F.col("_n").alias("n")))).alias("_c"))
    items = F.flatten(F.transform("_c", lambda s: F.array_repeat(s["i"], s["n"].cast("int"))))
    return grouped.select(user, items.alias("items"), F.col("n_items").cast("bigint").alias("n_items"))


def distinct_item_bands(df: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Users and rows per band of distinct items: '1-3', '4' and '5+'."""
    pairs = _distinct_item_counts(df, user, item)
    per_user = pairs.groupBy(user).agg(F.count(item).alias("n_items"), F.sum("_n").alias("n_rows"))
    band = F.when(F.col("n_items") <= 3, "1-3").when(F.col("n_items") == 4, "4").otherwise("5+")
    return per_user.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def join_user_cohort(orders: DataFrame, cohort: DataFrame, user: str = "user_id") -> DataFrame:
    """Order rows of cohort users, each with the cohort's columns."""
    extra = [c for c in cohort.columns if c != user and c not in orders.columns]
    written = cut_lineage(cohort.select(user, *extra), "user_cohort")
    return orders.join(written, on=user, how="inner").select(*orders.columns, *extra)


def exclude_users(df: DataFrame, users: Iterable[str] | DataFrame, user: str = "user_id") -> DataFrame:
    """Drop every row of the listed users; rows without a user stay.

    A DataFrame of users is applied as an anti-join; a short literal list as a
    filter inside the scan's stage.
    """
    if isinstance(users, DataFrame):
        keys = cut_lineage(users.select(user).where(F.col(user).isNotNull()).distinct(), "excluded_users")
        return df.join(keys, on=user, how="left_anti").select(*df.columns)
    listed = list(users)
    if not listed:
        return df
    return df.where(~F.coalesce(F.col(user).isin(listed), F.lit(False)))
