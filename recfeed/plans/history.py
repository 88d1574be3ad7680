"""Order history jobs: repeat orders collapsed per user and product, and each user's latest product.

The flagship job runs end to end from the two raw exports: parse the order
lines, keep catalogue products, collapse repeats to the latest date per
(user, product), publish that pairs table, and pick each user's most recent
product from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.cohorts import rows_of_frequent_users, user_activity
from recfeed.operators.orders import latest_date_ties, latest_item_per_user, latest_per_user_item
from recfeed.plans.catalog import catalog_orders_of
from recfeed.plans.publish import publish, write_table
from recfeed.plans.sql_views import PAIRS_CTE

FREQUENT_MIN_PRODUCTS = 5


def user_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue orders collapsed to one row per (user, product) with the latest date."""
    return latest_per_user_item(catalog_orders_of(spark, folder))


def latest_order_per_user_product(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs table, published as user,item,dt lines."""
    return publish(user_product_pairs(spark, folder), "latest_order_per_user_product")


LATEST_ORDER_PER_USER_PRODUCT_SQL = f"WITH {PAIRS_CTE} SELECT user_id, item_id, dt FROM pairs"


def latest_product_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's most recently ordered catalogue product.

    Writes the pairs table, derives the answer from the written table (so the
    raw export is scanned once) and publishes user,item lines.
    """
    pairs = write_table(user_product_pairs(spark, folder), "latest_product_per_user", "pairs")
    return publish(latest_item_per_user(pairs), "latest_product_per_user", columns=["user_id", "item_id"])


LATEST_PRODUCT_PER_USER_SQL = f"""WITH {PAIRS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dt DESC NULLS LAST, item_id DESC) AS rn FROM pairs)
SELECT user_id, item_id, dt FROM ranked WHERE rn = 1"""


def frequent_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with at least five distinct catalogue products after collapsing repeats."""
    active = user_activity(user_product_pairs(spark, folder), min_rows=FREQUENT_MIN_PRODUCTS)
    return active.agg(F.count(F.lit(1)).alias("n_users"))


FREQUENT_USER_COUNT_SQL = f"""WITH {PAIRS_CTE}
SELECT count(*)::BIGINT AS n_users FROM (SELECT user_id FROM pairs GROUP BY user_id HAVING count(*) >= 5)"""


def frequent_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with five or more distinct catalogue products, with their number of products."""
    return user_activity(user_product_pairs(spark, folder), min_rows=FREQUENT_MIN_PRODUCTS)


FREQUENT_USER_ACTIVITY_SQL = f"""WITH {PAIRS_CTE}
SELECT user_id, count(*)::BIGINT AS n_rows FROM pairs GROUP BY user_id HAVING count(*) >= 5"""


def frequent_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The user-product rows of subscribers with five or more collapsed catalogue orders."""
    return rows_of_frequent_users(user_product_pairs(spark, folder), min_rows=FREQUENT_MIN_PRODUCTS)


FREQUENT_USER_PAIRS_SQL = f"""WITH {PAIRS_CTE},
counts AS (SELECT user_id, count(*)::BIGINT AS n_rows FROM pairs GROUP BY user_id HAVING count(*) >= 5)
SELECT p.user_id, p.item_id, p.dt, c.n_rows FROM pairs p JOIN counts c USING (user_id)"""


def latest_date_tie_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose latest catalogue order date is shared by several products."""
    return latest_date_ties(user_product_pairs(spark, folder)).select("user_id", "dt", "n_tied")


LATEST_DATE_TIE_USERS_SQL = f"""WITH {PAIRS_CTE},
top AS (SELECT user_id, max(dt) AS dt FROM pairs WHERE dt IS NOT NULL GROUP BY user_id)
SELECT t.user_id, t.dt, count(*)::BIGINT AS n_tied
FROM top t JOIN pairs p ON p.user_id = t.user_id AND p.dt = t.dt
GROUP BY t.user_id, t.dt HAVING count(*) >= 2"""
