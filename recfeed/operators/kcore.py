"""Dense core of an interaction table by iterative pruning.

Rows per user and per item are counted once. Each round removes the users and
items below the bound and subtracts only their rows from the stored counts of
the others, so later rounds join a few removed keys instead of counting all
rows again. Removing all deficient keys at once never removes a row of the
final core, because counts only fall as rows go; the loop stops when a round
removes nothing, which yields the largest subset meeting the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.sources.storage import staged_table


def k_core(df: DataFrame, k: int, user: str = "user_id", item: str = "item_id", job: str = "k_core") -> DataFrame:
    """The largest subset of rows in which every user and every item has at least ``k`` rows.

    Rows with a null user or item can never be counted toward a group and
    are dropped. Repeated rows stay separate rows.
    """
    rows = df.where(F.col(user).isNotNull() & F.col(item).isNotNull())
    pairs = staged_table(rows.groupBy(user, item).agg(F.count("*").alias("rows")), job)
    other = {user: item, item: user}
    counts = {key: staged_table(pairs.groupBy(key).agg(F.sum("rows").alias("n")), job) for key in other}
    while True:
        removed = {key: counts[key].where(F.col("n") < k).select(key) for key in other}
        if all(gone.isEmpty() for gone in removed.values()):
            break
        # Keys removed in earlier rounds are no longer in the counts, so their rows are not subtracted twice.
        lost = {key: pairs.join(removed[other[key]], other[key], "left_semi").groupBy(key).agg(F.sum("rows").alias("lost")) for key in other}
        left = {key: counts[key].where(F.col("n") >= k).join(lost[key], key, "left") for key in other}
        counts = {key: staged_table(left[key].select(key, (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")), job) for key in other}
    for key in other:
        rows = rows.join(counts[key].select(key), key, "left_semi")
    return rows.select(*df.columns)
