"""Collaborative-filtering scores for the candidate lists, the consumer of the prepared files.

Trains Spark MLlib's alternating least squares in implicit-feedback mode on
the aligned training set (each user-product pair weighted by how many
training rows carry it) and scores every product of every candidate list by
the dot product of the user's and the product's factors. Users and products
get dense integer ids from a distributed numbering; scoring joins the
factor tables and stays in JVM expressions.

Output: one row per distinct (user, listed product) with ``score`` (null
when the user or the product has no factors, i.e. no aligned training rows)
and ``rank``, 1 for the user's best-scored product, ties by product code.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recfeed.operators.features import candidate_positions
from recfeed.operators.indexing import dense_ids
from recfeed.plans.alignment import aligned_split
from recfeed.sources import tables
from recfeed.sources.storage import checkpoint_dir, cut_lineage

RANK = 16
ITERATIONS = 10
REG = 0.05
ALPHA = 10.0
SEED = 7
#: Blocks that users and products are dealt into for training. Each holds its share of the ratings in memory, so raise it with the data.
BLOCKS = 10


def implicit_factor_scores(spark: SparkSession, folder: str, blocks: int = BLOCKS) -> DataFrame:
    """Train implicit ALS on the aligned training set and score each user's candidate products."""
    train, _ = aligned_split(spark, folder)
    pairs = train.where(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("float").alias("weight"))
    users = cut_lineage(dense_ids(pairs, "user_id", "uid"), "implicit_factor_scores")
    items = cut_lineage(dense_ids(pairs, "item_id", "iid"), "implicit_factor_scores")
    ratings = pairs.join(users, on="user_id").join(items, on="item_id").select("uid", "iid", "weight")
    als = ALS(
        rank=RANK, maxIter=ITERATIONS, regParam=REG, alpha=ALPHA, implicitPrefs=True,
        userCol="uid", itemCol="iid", ratingCol="weight", seed=SEED, coldStartStrategy="nan", numUserBlocks=blocks, numItemBlocks=blocks,
        checkpointInterval=5 if checkpoint_dir(spark) else -1,
    )
    model = als.fit(ratings)
    user_f = users.join(model.userFactors.select(F.col("id").alias("uid"), F.col("features").alias("uf")), on="uid").drop("uid")
    item_f = items.join(model.itemFactors.select(F.col("id").alias("iid"), F.col("features").alias("vf")), on="iid").drop("iid")

    listed = candidate_positions(tables.candidate_lists(spark, folder)).select("user_id", "item_id").where(F.col("item_id").isNotNull()).distinct()
    scored = listed.join(user_f, on="user_id", how="left").join(item_f, on="item_id", how="left")
    dot = F.aggregate(F.zip_with("uf", "vf", lambda a, b: a * b), F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    scored = scored.select("user_id", "item_id", F.when(F.col("uf").isNotNull() & F.col("vf").isNotNull(), dot).alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc_nulls_last(), F.col("item_id").asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


HIT_RATE_K = 10


def candidate_hit_rate(spark: SparkSession, folder: str, k: int = HIT_RATE_K) -> DataFrame:
    """Hit rate at ``k`` of the scored candidate lists against the held-out test products."""
    scores = cut_lineage(implicit_factor_scores(spark, folder), "candidate_hit_rate")
    return hit_rate(scores, tables.test_rows(spark, folder), k)


def hit_rate(scores: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """How often held-out products rank among a user's best ``k``: k, n_evaluable, n_hits, hit_rate.

    Over test rows with a product (repeats count): ``n_evaluable`` rows whose
    user has a product with a score, ``n_hits`` of those whose product has a
    score and a rank of at most ``k``, and ``hit_rate`` = n_hits / n_evaluable.
    Products that the model could not score do not count.
    """
    scores = scores.where(F.col("score").isNotNull())
    test = test.where(F.col("item_id").isNotNull()).select("user_id", "item_id")
    scored_users = cut_lineage(scores.select("user_id").distinct(), "scored_users")
    evaluable = test.join(scored_users, on="user_id", how="left_semi")
    top = cut_lineage(scores.where(F.col("rank") <= k).select("user_id", "item_id", F.lit(True).alias("_hit")), "top_products")
    marked = evaluable.join(top, on=["user_id", "item_id"], how="left")
    summary = marked.agg(
        F.count(F.lit(1)).alias("n_evaluable"),
        F.count_if(F.col("_hit").isNotNull()).alias("n_hits"),
    )
    return summary.select(
        F.lit(k).cast("int").alias("k"),
        "n_evaluable",
        "n_hits",
        F.when(F.col("n_evaluable") > 0, F.col("n_hits") / F.col("n_evaluable")).alias("hit_rate"),
    )
