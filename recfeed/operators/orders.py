"""Order-level operators: catalogue filter, popularity, repeat collapsing, latest product.

Users and items are text compared exactly. Per-user results ignore rows
without a user, because grouping would otherwise gather all of them into
one ``NULL`` user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_blank_item(df: DataFrame, keep: str = "blank", item: str = "item_id") -> DataFrame:
    """Rows whose item is null or empty (``keep="blank"``), or the rest (``keep="present"``).

    A code made of spaces is not blank.
    """
    blank = F.coalesce(F.col(item), F.lit("")) == ""
    if keep == "blank":
        return df.where(blank)
    if keep == "present":
        return df.where(~blank)
    raise ValueError(f"keep must be 'blank' or 'present', not {keep!r}")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of one column (nulls included as one value)."""
    return df.select(key).distinct()


def filter_by_catalog(orders: DataFrame, catalog: DataFrame, item: str = "item_id") -> DataFrame:
    """Orders whose item equals a catalogue code; repeat orders stay, repeated codes do not multiply rows.

    A semi-join: Spark broadcasts the catalogue when its measured size is
    under the broadcast threshold and otherwise shuffles both sides.
    """
    return orders.join(catalog.select(F.col(item)), on=item, how="left_semi").select(*orders.columns)


def filter_off_catalog(orders: DataFrame, catalog: DataFrame, item: str = "item_id") -> DataFrame:
    """Orders whose item is not a catalogue code (null items included)."""
    return orders.join(catalog.select(F.col(item)), on=item, how="left_anti").select(*orders.columns)


def item_counts(orders: DataFrame, item: str = "item_id", name: str = "n_orders") -> DataFrame:
    """Rows per item; the empty string and null are groups of their own."""
    return orders.groupBy(item).agg(F.count(F.lit(1)).alias(name))


def latest_per_user_item(df: DataFrame, user: str = "user_id", item: str = "item_id", dt: str = "dt") -> DataFrame:
    """One row per (user, item) with the greatest date; null when all its dates are null."""
    return df.where(F.col(user).isNotNull()).groupBy(user, item).agg(F.max(dt).alias(dt))


def latest_item_per_user(pairs: DataFrame, user: str = "user_id", item: str = "item_id", dt: str = "dt") -> DataFrame:
    """Each user's item with the greatest date.

    A null date loses to any date; ties on the date go to the greatest item
    as text, so the answer does not depend on row order. The struct maximum
    aggregates partially before the shuffle, so a very active user costs one
    row per map task, not one task holding all of that user's rows.
    """
    best = F.max(F.struct(F.col(dt).isNotNull().alias("has"), F.col(dt).alias("d"), F.col(item).alias("i")))
    return (
        pairs.where(F.col(user).isNotNull())
        .groupBy(user)
        .agg(best.alias("_best"))
        .select(user, F.col("_best.i").alias(item), F.col("_best.d").alias(dt))
    )


def latest_date_ties(pairs: DataFrame, user: str = "user_id", dt: str = "dt") -> DataFrame:
    """Users whose greatest non-null date is carried by two or more rows: user, dt, n_tied."""
    per_date = pairs.where(F.col(user).isNotNull() & F.col(dt).isNotNull()).groupBy(user, dt).agg(F.count(F.lit(1)).alias("n"))
    top = per_date.groupBy(user).agg(F.max(dt).alias(dt), F.max_by("n", dt).alias("n_tied"))
    return top.where(F.col("n_tied") >= 2)


def top_items(counts: DataFrame, k: int, item: str = "item_id", count: str = "n_orders") -> DataFrame:
    """The ``k`` items with the highest count, ties by item ascending, with a 1-based rank.

    Spark plans order-by-then-limit as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(item).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(item).asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), item, count)
