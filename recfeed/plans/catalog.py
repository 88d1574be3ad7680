"""Product catalogue jobs: the catalogue itself, the catalogue filter of orders and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.orders import filter_by_catalog, filter_off_catalog, item_counts, top_items
from recfeed.operators.parse import catalog_codes, order_triples
from recfeed.plans.publish import publish
from recfeed.plans.sql_views import CATALOG_CTE, PARSED_ORDERS_CTE
from recfeed.sources import tables
from recfeed.sources.storage import cut_lineage

TOP_PRODUCTS_K = 100


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product codes of the product export (header line included as data)."""
    return catalog_codes(tables.product_export(spark, folder)).distinct()


def catalog_orders_of(spark: SparkSession, folder: str) -> DataFrame:
    """Order triples whose item is a catalogue code."""
    return filter_by_catalog(order_triples(tables.order_export(spark, folder)), catalog_codes(tables.product_export(spark, folder)))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue, published as one code per line."""
    return publish(catalog(spark, folder), "product_catalog")


PRODUCT_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT item_id FROM catalog"


def product_catalog_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue codes and product export lines, in one pass over the export."""
    codes = catalog_codes(tables.product_export(spark, folder))
    return codes.agg(F.count_distinct("item_id").alias("n_items"), F.count(F.lit(1)).alias("n_lines"))


PRODUCT_CATALOG_SIZE_SQL = f"""WITH {CATALOG_CTE}
SELECT (SELECT count(*) FROM catalog)::BIGINT AS n_items, (SELECT count(*) FROM product_export)::BIGINT AS n_lines"""


def catalog_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders whose product is in the catalogue, as typed triples; repeat orders stay."""
    return catalog_orders_of(spark, folder)


CATALOG_ORDERS_SQL = f"""WITH {PARSED_ORDERS_CTE}, {CATALOG_CTE}
SELECT user_id, item_id, dt FROM parsed_orders WHERE item_id IN (SELECT item_id FROM catalog)"""


def catalog_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw order lines that survive the catalogue filter."""
    return catalog_orders_of(spark, folder).agg(F.count(F.lit(1)).alias("n_lines"))


CATALOG_ORDER_COUNT_SQL = f"""WITH {PARSED_ORDERS_CTE}, {CATALOG_CTE}
SELECT count(*)::BIGINT AS n_lines FROM parsed_orders WHERE item_id IN (SELECT item_id FROM catalog)"""


def uncatalogued_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered product codes missing from the catalogue, with the lines and users each loses."""
    orders = order_triples(tables.order_export(spark, folder)).where(F.col("item_id").isNotNull())
    off = filter_off_catalog(orders, cut_lineage(catalog(spark, folder), "uncatalogued_order_products"))
    return off.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_distinct("user_id").alias("n_users")
    )


UNCATALOGUED_ORDER_PRODUCTS_SQL = f"""WITH {PARSED_ORDERS_CTE}, {CATALOG_CTE}
SELECT item_id, count(*)::BIGINT AS n_orders, count(DISTINCT user_id)::BIGINT AS n_users
FROM parsed_orders WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog)
GROUP BY item_id"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most ordered catalogue products, ranked by orders then code."""
    return top_items(item_counts(catalog_orders_of(spark, folder)), TOP_PRODUCTS_K)


TOP_PRODUCTS_SQL = f"""WITH {PARSED_ORDERS_CTE}, {CATALOG_CTE},
counts AS (SELECT item_id, count(*)::BIGINT AS n_orders FROM parsed_orders
           WHERE item_id IN (SELECT item_id FROM catalog) GROUP BY item_id),
ranked AS (SELECT row_number() OVER (ORDER BY n_orders DESC, item_id ASC)::INTEGER AS rank, item_id, n_orders FROM counts)
SELECT rank, item_id, n_orders FROM ranked WHERE rank <= 100"""
