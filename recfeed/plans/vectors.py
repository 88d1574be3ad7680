"""Product vectors learnt from who ordered what."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.factors import factors, packed_entries, times
from recfeed.operators.indexing import dense_ids
from recfeed.plans.publish import write_table
from recfeed.sources import tables
from recfeed.sources.storage import staged_table

VECTOR_SIZE = 16


def product_vector_training(spark: SparkSession, folder: str, size: int = VECTOR_SIZE) -> DataFrame:
    """A vector for every product of the training rows, so that products without one can be scored.

    The dot product of two vectors stands for how much more often the same users
    have both products than by chance, as a logarithm, and for 0 where it is not
    more often. The session gathers one vector per product a few times, which
    the size of the catalogue bounds; users and pairs stay distributed.
    """
    job = "product_vector_training"
    pairs = staged_table(tables.train_rows(spark, folder).where("user_id is not null and item_id is not null").select("user_id", "item_id").distinct(), job)
    products = staged_table(dense_ids(pairs, "item_id", "place"), job)
    had = staged_table(pairs.join(products, "item_id").select("user_id", "place"), job)
    n_users = had.select("user_id").distinct().count()
    users = had.groupBy("place").agg(F.count("*").alias("n"))
    other = had.withColumnRenamed("place", "other")
    both = had.join(other, "user_id").where("place <= other").groupBy("place", "other").agg(F.count("*").alias("n_both"))
    counted = both.join(users, "place").join(users.select(F.col("place").alias("other"), F.col("n").alias("n_other")), "other")
    value = F.log(F.lit(float(n_users)) * F.col("n_both") / (F.col("n") * F.col("n_other").cast("double")))
    once = counted.select("place", "other", value.alias("value")).where("value > 0")
    whole = once.unionByName(once.where("place <> other").select(F.col("other").alias("place"), F.col("place").alias("other"), "value"))
    entries = staged_table(packed_entries(whole), job)
    found = factors(lambda block: times(entries, block), products.count(), size)
    vectors = spark.createDataFrame(pa.table({"place": pa.array(range(len(found)), pa.int32()), "vec": pa.array(list(found), pa.list_(pa.float64()))}))
    return write_table(products.join(vectors, "place").select("item_id", "vec"), job)
