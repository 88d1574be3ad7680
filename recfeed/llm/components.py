"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of columns ``a`` and ``b``: id, component.

    Every round links the larger neighbours of each id, then its smaller ones,
    to its smallest neighbour, until each component is a star around its
    smallest id. Sums over the edges tell when nothing changes any more. Rounds
    grow with the logarithm of a component's size, and each one's edges are
    written to shared storage.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        linked = both.join(least, "a")
        moved = linked.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = moved if larger else moved.union(least.where("a <> least"))
        return kept.where("a <> b").distinct()

    def state(pairs: DataFrame):
        return pairs.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = written(edges.select("a", "b").where("a <> b").distinct(), "components")
    before = None
    while (now := state(pairs)) != before:
        before = now
        pairs = written(star(star(pairs, True), False), "components")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
