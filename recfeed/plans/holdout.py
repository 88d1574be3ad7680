"""Training and test sets from the raw exports, and the sampled products that they are completed with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.indexing import dense_ids
from recfeed.operators.orders import filter_by_catalog
from recfeed.operators.parse import order_days
from recfeed.operators.sampling import draw_missing
from recfeed.plans.alignment import aligned_split
from recfeed.plans.catalog import catalog
from recfeed.plans.publish import write_table, write_text
from recfeed.plans.sql_views import PAIRS_CTE
from recfeed.sources import tables
from recfeed.sources.storage import staged_table

LISTED, NEGATIVES, SEED = 20, 4, 7


def order_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out every subscriber's latest catalogue product for the test and keep the others for training.

    Repeat orders count once, with their latest day. A subscriber with one
    product has it in training. Each set is published as text.
    """
    job = "order_holdout_split"
    orders = filter_by_catalog(order_days(tables.order_export(spark, folder)), catalog(spark, folder)).where(F.col("user_id").isNotNull())
    pairs = staged_table(orders.groupBy("user_id", "item_id").agg(F.max("day").alias("dt")), job)
    latest = pairs.groupBy("user_id").agg(F.count("*").alias("n"), F.max(F.struct("dt", "item_id")).alias("last"))
    held_out = staged_table(latest.where("n > 1").select("user_id", F.col("last.item_id").alias("item_id"), F.lit("test").alias("dataset")), job)
    split = pairs.join(held_out, ["user_id", "item_id"], "left").select(F.coalesce("dataset", F.lit("train")).alias("dataset"), "user_id", "item_id", "dt")
    table = write_table(split, job)
    for name in ("train", "test"):
        write_text(table.where(F.col("dataset") == name).drop("dataset"), job, name)
    return table


ORDER_HOLDOUT_SPLIT_SQL = f"""WITH {PAIRS_CTE},
days AS (
  SELECT fields[4] AS user_id, fields[6] AS item_id,
         max(CASE WHEN regexp_full_match(fields[9], '[0-9]{{8}}([0-9]{{6}})?') THEN fields[9][:8]::BIGINT END) AS dt
  FROM order_fields WHERE fields[4] IS NOT NULL AND fields[6] IN (SELECT item_id FROM catalog) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dt DESC NULLS LAST, item_id DESC) AS place,
         count(*) OVER (PARTITION BY user_id) AS n FROM days)
SELECT CASE WHEN place = 1 AND n > 1 THEN 'test' ELSE 'train' END AS dataset, user_id, item_id, dt FROM ranked"""


def product_numbers(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Per user the ascending numbers of the products they have: user_id, had. At most as many as there are products."""
    return pairs.join(products, "item_id").groupBy("user_id").agg(F.array_sort(F.collect_set("place")).alias("had"))


def sampled_candidate_lists(spark: SparkSession, folder: str, size: int = LISTED, seed: int = SEED) -> DataFrame:
    """Each held-out product of the aligned test set, followed by random products that its subscriber never ordered.

    Lists hold ``size`` products with a vector, or fewer if there are no more.
    They are published as user,item1,...,itemK lines.
    """
    job = "sampled_candidate_lists"
    _, test = aligned_split(spark, folder)
    products = staged_table(dense_ids(tables.item_vectors(spark, folder), "item_id", "place"), job)
    asked = staged_table(test.join(products, "item_id", "left_semi").select("user_id", "item_id").distinct(), job)
    pairs = tables.train_rows(spark, folder).union(tables.test_rows(spark, folder)).select("user_id", "item_id").distinct()
    known = pairs.join(staged_table(asked.select("user_id").distinct(), job), "user_id", "left_semi")
    had = staged_table(product_numbers(known, products), job)
    drawn = draw_missing("had", F.lit(size - 1), products.count(), seed, "user_id", "item_id")
    places = asked.join(had, "user_id").select("user_id", "item_id", F.posexplode_outer(drawn).alias("pos", "place"))
    named = places.join(products.withColumnRenamed("item_id", "other"), "place", "left")
    others = F.array_sort(F.collect_list(F.when(F.col("other").isNotNull(), F.struct("pos", "other"))))
    lists = named.groupBy("user_id", "item_id").agg(others.alias("others"))
    table = write_table(lists.select("user_id", "item_id", F.concat(F.array("item_id"), F.col("others.other")).alias("items")), job)
    write_text(table.select("user_id", "items"), job)
    return table


def labelled_training_pairs(spark: SparkSession, folder: str, negatives: int = NEGATIVES, seed: int = SEED) -> DataFrame:
    """Every product of the aligned training users with label 1, and random other ones with label 0.

    There are ``negatives`` times as many others as products, or all others if
    there are fewer. Products of the test set can be drawn, as training must not know them.
    """
    job = "labelled_training_pairs"
    train, _ = aligned_split(spark, folder)
    pairs = staged_table(train.where(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct(), job)
    products = staged_table(dense_ids(pairs, "item_id", "place"), job)
    drawn = draw_missing("had", negatives * F.size("had"), products.count(), seed, "user_id")
    others = product_numbers(pairs, products).select("user_id", F.explode(drawn).alias("place")).join(products, "place")
    return pairs.withColumn("label", F.lit(1)).unionByName(others.select("user_id", "item_id", F.lit(0).alias("label")))
