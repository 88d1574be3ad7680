"""Product lists that need no trained model, and the demand they are drawn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recfeed.functions.fields import field
from recfeed.operators.orders import item_counts
from recfeed.plans.catalog import catalog_orders_of
from recfeed.plans.history import user_product_pairs
from recfeed.plans.ingest import order_users
from recfeed.plans.publish import write_text
from recfeed.plans.sql_views import PAIRS_CTE
from recfeed.sources import tables
from recfeed.sources.storage import cut_lineage
from recfeed.sources.text import read_quoted_export

POPULAR, RELATED = 10, 20
HEADER_PRODUCT = "PRODUCT_ID"


def popular_unordered_products(spark: SparkSession, folder: str, k: int = POPULAR) -> DataFrame:
    """For every subscriber the ``k`` most ordered catalogue products they have not ordered yet.

    Products are numbered by popularity. A user who ordered n of them finds the
    answer among the first n + k numbers, so no user meets every product.
    """
    orders = cut_lineage(catalog_orders_of(spark, folder).select("user_id", "item_id"), "catalog_order_pairs")
    order = Window.orderBy(F.desc("n_orders"), "item_id")
    products = cut_lineage(item_counts(orders).withColumn("place", F.row_number().over(order)), "product_places")
    n_products = products.count()
    ordered = orders.where(F.col("user_id").isNotNull()).distinct().join(products, on="item_id").groupBy("user_id").agg(F.collect_list("place").alias("had"))
    had = F.coalesce("had", F.array().cast("array<int>"))
    upto = F.least(F.size(had) + k, F.lit(n_products))
    fresh = F.when(upto > 0, F.slice(F.array_except(F.sequence(F.lit(1), F.greatest(upto, F.lit(1))), had), 1, k))
    users = order_users(spark, folder).join(ordered, on="user_id", how="left")
    listed = users.select("user_id", F.posexplode(fresh).alias("pos", "place"))
    return listed.join(products, on="place").select("user_id", (F.col("pos") + 1).alias("rank"), "item_id", "n_orders")


POPULAR_UNORDERED_PRODUCTS_SQL = f"""WITH {PAIRS_CTE},
users AS (SELECT DISTINCT user_id FROM parsed_orders WHERE user_id IS NOT NULL),
counts AS (SELECT item_id, count(*)::BIGINT AS n_orders FROM catalog_orders GROUP BY item_id),
fresh AS (
  SELECT u.user_id, c.item_id, c.n_orders, row_number() OVER (PARTITION BY u.user_id ORDER BY c.n_orders DESC, c.item_id) AS rank
  FROM users u CROSS JOIN counts c ANTI JOIN pairs p ON p.user_id = u.user_id AND p.item_id = c.item_id)
SELECT user_id, rank::INTEGER AS rank, item_id, n_orders FROM fresh WHERE rank <= 10"""


def also_ordered_products(spark: SparkSession, folder: str, k: int = RELATED) -> DataFrame:
    """For each catalogue product the ``k`` products that most of its subscribers also ordered.

    Pairs are formed within one user's distinct products, which the catalogue
    bounds, and are counted before they are shuffled by product.
    """
    pairs = cut_lineage(user_product_pairs(spark, folder).select("user_id", "item_id"), "user_products")
    other = pairs.withColumnRenamed("item_id", "other_item_id")
    once = pairs.join(other, on="user_id").where("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("n_users"))
    # A pair counts in both directions.
    ways = F.array(F.struct("item_id", "other_item_id", "n_users"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "n_users"))
    both = once.select(F.inline(ways))
    order = Window.partitionBy("item_id").orderBy(F.desc("n_users"), "other_item_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "other_item_id", "n_users")


ALSO_ORDERED_PRODUCTS_SQL = f"""WITH {PAIRS_CTE},
counts AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*)::BIGINT AS n_users
  FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, other_item_id) AS rank FROM counts)
SELECT item_id, rank::INTEGER AS rank, other_item_id, n_users FROM ranked WHERE rank <= 20"""


def category_month_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and subscribers per product category and month, from both exports as quoted text files.

    An order counts once however often it was delivered. A code with several
    categories has the greatest; unknown codes and dates are groups of their own.
    """
    job = "category_month_orders"

    def load(rows: DataFrame, name: str) -> DataFrame:
        return read_quoted_export(spark, write_text(rows.select("line"), job, name, sep="\n"), quotes="parse")

    products = load(tables.product_export(spark, folder), "products").select(field("fields", 0).alias("item_id"), field("fields", 2).alias("category"))
    categories = products.where(f"item_id <> '{HEADER_PRODUCT}'").groupBy("item_id").agg(F.max("category").alias("category"))
    orders = load(tables.order_export(spark, folder), "orders").select(
        field("fields", 0).alias("order_id"), field("fields", 3).alias("user_id"), field("fields", 5).alias("item_id"), field("fields", 8).alias("date")
    )
    month = F.when(F.col("date").rlike(r"\A([0-9]{8}|[0-9]{14})\z"), F.substring("date", 1, 6).cast("int"))
    kept = orders.where(f"item_id is null or item_id <> '{HEADER_PRODUCT}'").withColumn("month", month)
    joined = kept.join(cut_lineage(categories, "product_categories"), on="item_id", how="left")
    return joined.groupBy("category", "month").agg(
        F.count_distinct("order_id").alias("n_orders"), F.count_distinct(F.nullif("user_id", F.lit(""))).alias("n_users")
    )
