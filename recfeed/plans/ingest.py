"""Jobs over the raw order export: splitting, parsing, validation, deduplication and counts.

Every job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; jobs that publish files write them under the output
root first (see ``recfeed.sources.storage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.functions.fields import ORDER_MIN_FIELDS, split_quoted_line
from recfeed.operators.orders import filter_blank_item, item_counts
from recfeed.operators.parse import order_fields, order_fields_csv, parse_orders
from recfeed.operators.sketches import approx_distinct, heavy_hitters
from recfeed.plans.publish import publish, write_table
from recfeed.sources.storage import job_path
from recfeed.plans.sql_views import ORDER_FIELDS_CTE, PARSED_ORDERS_CTE
from recfeed.sources import tables

TRIPLE = ("user_id", "item_id", "dt")
HEADER_USER_FIELD = "SERIAL_NUMBER"


def order_export_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order line split the way the exports have always been read."""
    return order_fields(tables.order_export(spark, folder))


ORDER_EXPORT_FIELDS_SQL = f"WITH {ORDER_FIELDS_CTE} SELECT file_name, line_no, fields FROM order_fields"


def order_export_fields_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order line split as a real CSV record, so quoted commas stay inside their field."""
    return order_fields_csv(tables.order_export(spark, folder))


def parsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows (file_name, line_no, user_id, item_id, dt) of every raw line."""
    return parse_orders(tables.order_export(spark, folder)).select("file_name", "line_no", *TRIPLE)


PARSED_ORDERS_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT file_name, line_no, user_id, item_id, dt FROM parsed_orders"


def order_export_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """All raw order lines, repeats, headers and malformed lines included."""
    return tables.order_export(spark, folder).agg(F.count(F.lit(1)).alias("n_lines"))


ORDER_EXPORT_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_lines FROM order_export"


def complete_order_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Order triples of lines long enough to carry user, item and date."""
    return parse_orders(tables.order_export(spark, folder)).where("complete").select(*TRIPLE)


COMPLETE_ORDER_TRIPLES_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT user_id, item_id, dt FROM parsed_orders WHERE complete"


def blank_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order triples whose product code is blank, published as comma-separated text."""
    blank = filter_blank_item(parse_orders(tables.order_export(spark, folder)), keep="blank").select(*TRIPLE)
    return publish(blank, "blank_product_orders")


BLANK_PRODUCT_ORDERS_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT user_id, item_id, dt FROM parsed_orders WHERE coalesce(item_id, '') = ''"


def blank_product_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw order lines whose product code is blank."""
    blank = filter_blank_item(parse_orders(tables.order_export(spark, folder)), keep="blank")
    return blank.agg(F.count(F.lit(1)).alias("n_lines"))


BLANK_PRODUCT_ORDER_COUNT_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT count(*)::BIGINT AS n_lines FROM parsed_orders WHERE coalesce(item_id, '') = ''"


def present_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order triples whose product code is present, published as comma-separated text."""
    present = filter_blank_item(parse_orders(tables.order_export(spark, folder)), keep="present").select(*TRIPLE)
    return publish(present, "present_product_orders")


PRESENT_PRODUCT_ORDERS_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT user_id, item_id, dt FROM parsed_orders WHERE coalesce(item_id, '') <> ''"


def classify_order_lines(order_export: DataFrame) -> DataFrame:
    """Parsed order lines with ``reason``: the first rule a line breaks, or null when clean.

    Rules in order: 'header' (the user field holds the header's column
    name), 'short' (fewer than nine fields), 'no_user', 'no_item', 'bad_date'.
    """
    parsed = parse_orders(order_export, keep_line=True)
    reason = (
        F.when(F.col("user_id") == HEADER_USER_FIELD, "header")
        .when(~F.col("complete"), "short")
        .when(F.col("user_id") == "", "no_user")
        .when(F.col("item_id") == "", "no_item")
        .when(F.col("dt").isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason)


def order_export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw order lines into clean typed triples and quarantined lines with a reason.

    Writes two tables: ``clean`` with file_name, line_no, user_id, item_id and
    dt, and ``quarantine`` with file_name, line_no, the raw line and the reason.
    Every input row lands in exactly one of them, and both exist with all their
    columns even when they are empty. Returns the quarantined lines.
    """
    classified = classify_order_lines(tables.order_export(spark, folder))
    write_table(classified.where("reason is null").select("file_name", "line_no", *TRIPLE), "order_export_validation", "clean")
    return write_table(classified.where("reason is not null").select("file_name", "line_no", "line", "reason"), "order_export_validation", "quarantine")


def validated_orders(spark: SparkSession) -> DataFrame:
    """The clean typed triples that ``order_export_validation`` wrote last."""
    return spark.read.parquet(job_path(spark, "order_export_validation", "clean"))


ORDER_EXPORT_VALIDATION_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT file_name, line_no, line,
       CASE WHEN user_id = 'SERIAL_NUMBER' THEN 'header'
            WHEN NOT complete THEN 'short'
            WHEN user_id = '' THEN 'no_user'
            WHEN item_id = '' THEN 'no_item'
            WHEN dt IS NULL THEN 'bad_date' END AS reason
FROM parsed_orders
WHERE user_id = 'SERIAL_NUMBER' OR NOT complete OR user_id = '' OR item_id = '' OR dt IS NULL"""


def order_lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (file_name, line_no, line) with its number of copies, written as a table."""
    dedup = tables.order_export(spark, folder).groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("n_copies"))
    return write_table(dedup, "order_lines_deduplicated")


ORDER_LINES_DEDUPLICATED_SQL = "SELECT file_name, line_no, line, count(*)::BIGINT AS n_copies FROM order_export GROUP BY ALL"


def order_export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows, distinct line numbers, greatest line number, distinct lines, short lines.

    Distinct lines are counted by their SHA-256 digests, so no text is shuffled.

    Two small aggregates joined on the file name instead of one aggregate
    with two distinct counts, which would copy every line once per count.
    """
    export = tables.order_export(spark, folder)
    short = (F.size(split_quoted_line("line", ORDER_MIN_FIELDS + 1)) < ORDER_MIN_FIELDS).cast("bigint")
    by_line = (
        export.groupBy("file_name", F.unhex(F.sha2("line", 256)).alias("digest"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(short).alias("n_short_rows"))
        .groupBy("file_name")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_lines"),
            F.sum("n_short_rows").cast("bigint").alias("n_short"),
        )
    )
    by_no = export.select("file_name", "line_no").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_line_nos"), F.max("line_no").alias("max_line_no")
    )
    return by_line.join(by_no, on="file_name", how="inner").select(
        "file_name", "n_rows", "n_line_nos", "max_line_no", "n_distinct_lines", "n_short"
    )


ORDER_EXPORT_FILE_SUMMARY_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT file_name, count(*)::BIGINT AS n_rows, count(DISTINCT line_no)::BIGINT AS n_line_nos,
       max(line_no)::BIGINT AS max_line_no, count(DISTINCT line)::BIGINT AS n_distinct_lines,
       sum(CASE WHEN complete THEN 0 ELSE 1 END)::BIGINT AS n_short
FROM parsed_orders GROUP BY file_name"""


def order_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null subscribers of the raw order export."""
    return parse_orders(tables.order_export(spark, folder)).select("user_id").where(F.col("user_id").isNotNull()).distinct()


ORDER_USERS_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT DISTINCT user_id FROM parsed_orders WHERE user_id IS NOT NULL"


def order_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct subscribers in the raw order export."""
    return parse_orders(tables.order_export(spark, folder)).agg(F.count_distinct("user_id").alias("n_users"))


ORDER_USER_COUNT_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT count(DISTINCT user_id)::BIGINT AS n_users FROM parsed_orders"


def approx_order_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct subscribers (HyperLogLog sketch, about 1% relative error)."""
    users = parse_orders(tables.order_export(spark, folder)).select("user_id")
    return approx_distinct(users, "user_id", "n_users_approx")


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes carrying at least one percent of all raw order lines, with their counts."""
    items = parse_orders(tables.order_export(spark, folder)).select("item_id")
    total = tables.load_table(spark, folder, tables.ORDER_EXPORT).count()
    return heavy_hitters(items, "item_id", share=0.01, name="n_orders_approx", total=total)


APPROX_HEAVY_PRODUCTS_SQL = f"""WITH {PARSED_ORDERS_CTE},
counts AS (SELECT item_id, count(*) AS n FROM parsed_orders GROUP BY item_id)
SELECT item_id, n::BIGINT AS n_orders_approx FROM counts
WHERE n >= 0.01 * (SELECT count(*) FROM order_export)"""


def product_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per product code over the whole raw export, published as 'item count' lines.

    A code may hold spaces itself: the count is what follows the last one.
    """
    counts = write_table(item_counts(parse_orders(tables.order_export(spark, folder))), "product_order_counts")
    line = F.concat(F.coalesce("item_id", F.lit("")), F.lit(" "), F.col("n_orders").cast("string"))
    counts.select(line.alias("value")).write.mode("overwrite").text(job_path(spark, "product_order_counts", "text"))
    return counts


PRODUCT_ORDER_COUNTS_SQL = f"WITH {PARSED_ORDERS_CTE} SELECT item_id, count(*)::BIGINT AS n_orders FROM parsed_orders GROUP BY item_id"


LATENESS_BANDS = ("future", "same_day", "1-2", "3-9", "10-90", "over_90", "unknown")


def order_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late order lines arrive: lines and files per band of days between order date and extract date.

    The extract date is the ``yyyyMMdd`` in the file name (``ord_<date>_...``);
    the order date is the line's date (a 14-digit value is cut to its day).
    Bands: 'future' (order after extract), 'same_day', '1-2', '3-9', '10-90',
    'over_90', and 'unknown' when either date is missing or not a calendar
    day. Every raw line counts, repeats included; this tells how far back a
    streaming upsert must accept late lines.
    """
    orders = parse_orders(tables.order_export(spark, folder)).select("file_name", "dt")
    extract = F.try_to_date(F.regexp_extract("file_name", r"^ord_([0-9]{8})_", 1), "yyyyMMdd")
    day = F.when(F.col("dt") >= F.lit(10_000_000_000_000), F.floor(F.col("dt") / 1_000_000)).otherwise(F.col("dt"))
    ordered = F.try_to_date(day.cast("string"), "yyyyMMdd")
    late = F.datediff(extract, ordered)
    band = (
        F.when(late.isNull(), "unknown")
        .when(late < 0, "future")
        .when(late == 0, "same_day")
        .when(late <= 2, "1-2")
        .when(late <= 9, "3-9")
        .when(late <= 90, "10-90")
        .otherwise("over_90")
    )
    return orders.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_name").alias("n_files")
    )


ORDER_LATENESS_PROFILE_SQL = f"""WITH {PARSED_ORDERS_CTE},
dated AS (
  SELECT file_name,
         try_strptime(nullif(regexp_extract(file_name, '^ord_([0-9]{{8}})_', 1), ''), '%Y%m%d')::DATE AS extract_day,
         try_strptime(CAST(CASE WHEN dt >= 10000000000000 THEN dt // 1000000 ELSE dt END AS VARCHAR), '%Y%m%d')::DATE AS order_day
  FROM parsed_orders),
late AS (SELECT file_name, date_diff('day', order_day, extract_day) AS d FROM dated)
SELECT CASE WHEN d IS NULL THEN 'unknown' WHEN d < 0 THEN 'future' WHEN d = 0 THEN 'same_day'
            WHEN d <= 2 THEN '1-2' WHEN d <= 9 THEN '3-9' WHEN d <= 90 THEN '10-90' ELSE 'over_90' END AS band,
       count(*)::BIGINT AS n_lines, count(DISTINCT file_name)::BIGINT AS n_files
FROM late GROUP BY band"""
