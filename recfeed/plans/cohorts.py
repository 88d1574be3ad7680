"""Cohorts of subscribers by the number of distinct products they ordered.

Inputs are the order triples with a present product code. The many-product
cohort has five or more distinct products, the few-product cohort three or
fewer; users with exactly four belong to neither, which the band report
makes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.cohorts import distinct_item_bands, join_user_cohort, users_with_few_items, users_with_many_items
from recfeed.operators.orders import filter_blank_item
from recfeed.operators.parse import parse_orders
from recfeed.plans.sql_views import PRESENT_ORDERS_CTE
from recfeed.sources import tables

MANY_MIN_ITEMS = 5
FEW_MAX_ITEMS = 3
TRIPLE = ("user_id", "item_id", "dt")


def present_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed orders with a present product code, with the ``complete`` flag."""
    return filter_blank_item(parse_orders(tables.order_export(spark, folder)), keep="present").select(*TRIPLE, "complete")


def multi_product_users(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with at least five distinct products, with that number."""
    return users_with_many_items(present_orders(spark, folder), min_items=MANY_MIN_ITEMS)


MULTI_PRODUCT_USERS_SQL = f"""WITH {PRESENT_ORDERS_CTE}
SELECT user_id, count(DISTINCT item_id)::BIGINT AS n_items FROM present_orders
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT item_id) >= 5"""


def few_product_users(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with at most three distinct products, with every ordered product sorted."""
    return users_with_few_items(present_orders(spark, folder), max_items=FEW_MAX_ITEMS)


FEW_PRODUCT_USERS_SQL = f"""WITH {PRESENT_ORDERS_CTE}
SELECT user_id, list_sort(list(item_id)) AS items, count(DISTINCT item_id)::BIGINT AS n_items FROM present_orders
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT item_id) <= 3"""


def multi_product_user_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Complete orders of the many-product cohort, each with the cohort's product count."""
    orders = present_orders(spark, folder)
    cohort = users_with_many_items(orders, min_items=MANY_MIN_ITEMS)
    return join_user_cohort(orders.where("complete").select(*TRIPLE), cohort)


MULTI_PRODUCT_USER_ORDERS_SQL = f"""WITH {PRESENT_ORDERS_CTE},
cohort AS (SELECT user_id, count(DISTINCT item_id)::BIGINT AS n_items FROM present_orders
           WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT item_id) >= 5)
SELECT o.user_id, o.item_id, o.dt, c.n_items FROM present_orders o JOIN cohort c USING (user_id) WHERE o.complete"""


def few_product_user_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Complete orders of the few-product cohort, each with the cohort's product list."""
    orders = present_orders(spark, folder)
    cohort = users_with_few_items(orders, max_items=FEW_MAX_ITEMS).select("user_id", "items")
    return join_user_cohort(orders.where("complete").select(*TRIPLE), cohort)


FEW_PRODUCT_USER_ORDERS_SQL = f"""WITH {PRESENT_ORDERS_CTE},
cohort AS (SELECT user_id, list_sort(list(item_id)) AS items FROM present_orders
           WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT item_id) <= 3)
SELECT o.user_id, o.item_id, o.dt, c.items FROM present_orders o JOIN cohort c USING (user_id) WHERE o.complete"""


def product_count_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Users and order rows per band of distinct products: '1-3', '4' and '5+'."""
    return distinct_item_bands(present_orders(spark, folder))


PRODUCT_COUNT_BANDS_SQL = f"""WITH {PRESENT_ORDERS_CTE},
per_user AS (SELECT user_id, count(DISTINCT item_id) AS n_items, count(*) AS n_rows FROM present_orders
             WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN n_items <= 3 THEN '1-3' WHEN n_items = 4 THEN '4' ELSE '5+' END AS band,
       count(*)::BIGINT AS n_users, sum(n_rows)::BIGINT AS n_rows
FROM per_user GROUP BY band"""


def order_user_product_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber and product: order lines, distinct order days, first and last day.

    Lines with a present product code count, repeats included; the day is the
    order date's ``yyyyMMdd`` (a 14-digit date is cut to its day). Many lines
    on one day point at redelivered or duplicated lines, many days at repeat
    purchases.
    """
    orders = present_orders(spark, folder).where(F.col("user_id").isNotNull())
    day = F.when(F.col("dt") >= F.lit(10_000_000_000_000), F.floor(F.col("dt") / 1_000_000)).otherwise(F.col("dt")).cast("bigint")
    return orders.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(day).alias("n_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


ORDER_USER_PRODUCT_DAYS_SQL = f"""WITH {PRESENT_ORDERS_CTE},
days AS (SELECT user_id, item_id, CASE WHEN dt >= 10000000000000 THEN dt // 1000000 ELSE dt END AS day
         FROM present_orders WHERE user_id IS NOT NULL)
SELECT user_id, item_id, count(*)::BIGINT AS n_lines, count(DISTINCT day)::BIGINT AS n_days,
       min(day)::BIGINT AS first_day, max(day)::BIGINT AS last_day
FROM days GROUP BY user_id, item_id"""
