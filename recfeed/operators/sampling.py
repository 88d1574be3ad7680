"""Random products that a user does not have, drawn without listing all that are missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_missing(had: str, count: Column, total: int, seed: int, *keys: str) -> Column:
    """``count`` different numbers from 0 to ``total`` - 1 that are not in the ascending array ``had``.

    Every such set of numbers is equally likely; all missing numbers come if
    there are no more than ``count``. Draws depend on the seed and the keys only.

    Missing numbers are drawn by rank (Floyd's method: step j draws from the ranks
    0 to j and takes j itself if the drawn one is already chosen). A rank becomes
    a number by adding how many of ``had`` lie below it.
    """
    left = F.lit(total) - F.size(had)
    take = F.least(count.cast("int"), left)

    def choose(chosen: Column, j: Column) -> Column:
        drawn = F.pmod(F.xxhash64(F.lit(seed), *keys, j), j + 1).cast("int")
        return F.concat(chosen, F.array(F.when(F.array_contains(chosen, drawn), j).otherwise(drawn)))

    ranks = F.aggregate(F.sequence(left - take, left - 1), F.array().cast("array<int>"), choose)
    below = F.transform(had, lambda number, i: number - i)
    numbers = F.transform(ranks, lambda rank: rank + F.size(F.filter(below, lambda b: b <= rank)))
    return F.when(take > 0, numbers).otherwise(F.array().cast("array<int>"))
