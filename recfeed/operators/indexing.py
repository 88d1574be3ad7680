"""Dense integer ids for text keys, computed without gathering the keys anywhere.

Matrix factorization needs ids in ``[0, n)``. The distinct keys are
hash-partitioned, numbered within each partition in key order, and shifted
by the number of keys in all earlier partitions. The only gathered data
is one count per partition, a small table joined back to the keys; the
keys themselves stay distributed. The numbering is a pure function of the key
set and the partition count, so recomputing any partition after a lost
executor gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Partitions that keys are numbered in. The numbering depends on it, so it does not follow the cluster's size.
PARTITIONS = 64


def dense_ids(keys: DataFrame, key: str, id_col: str, partitions: int = PARTITIONS) -> DataFrame:
    """``(key, id)`` for the distinct non-null keys, ids dense from 0."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct().repartition(partitions, key)
    tagged = distinct.withColumn("_part", F.spark_partition_id())
    local = tagged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return local.join(offsets, on="_part", how="inner").select(
        key, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")).cast("int").alias(id_col)
    )
