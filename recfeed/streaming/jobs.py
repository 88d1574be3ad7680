"""Streaming ingestion of order export files.

Each job reads the order export location as a file stream with a fixed
schema, so newly landed files are picked up in arrival order, and keeps its
progress in a checkpoint next to its output. Stopping a job at any point
and starting it again resumes after the last committed micro-batch:

* ``streaming_order_ingest`` appends parsed rows through Spark's file sink,
  whose commit log makes every micro-batch land exactly once;
* ``streaming_product_counts`` publishes the complete counts of every
  micro-batch as a new ``VersionedTable`` version;
* the pair merge, the latest-product upsert and the monthly user sketches merge
  every micro-batch into a ``BucketedTable``, rewriting only the buckets it touches.

The job folder is keyed by the input location, so two inputs never share
a checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.orders import filter_by_catalog, latest_item_per_user, latest_per_user_item
from recfeed.operators.parse import order_days, parse_orders
from recfeed.operators.sketches import distinct_sketch, merged_sketches, returning_users
from recfeed.plans.catalog import catalog
from recfeed.sources.storage import job_path
from recfeed.sources.tables import ORDER_EXPORT, table_path
from recfeed.streaming.store import BucketedTable, VersionedTable

ORDER_EXPORT_SCHEMA = "file_name string, line_no bigint, line string"
PARSED_SCHEMA = "file_name string, line_no bigint, user_id string, item_id string, dt bigint"
PAIRS_SCHEMA = "user_id string, item_id string, dt bigint"
COUNTS_SCHEMA = "item_id string, n_orders bigint"
SKETCHES_SCHEMA = "month int, users binary"


def stream_location(folder: str, name: str = ORDER_EXPORT) -> str:
    """The table's location as a one-match glob, which a file stream accepts for a file or a folder."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def order_export_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order export as a stream of raw lines; at most ``max_files_per_trigger`` new files per batch."""
    reader = spark.readStream.schema(ORDER_EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_location(folder))


def _job_folder(spark: SparkSession, job: str, folder: str) -> str:
    key = hashlib.sha1(table_path(folder, ORDER_EXPORT).encode()).hexdigest()[:12]
    return job_path(spark, job, key)


def _run(writer, checkpoint: str, available_now: bool = True) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def streaming_order_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse every arriving order line into the typed order table; returns the table after all input."""
    base = _job_folder(spark, "streaming_order_ingest", folder)
    parsed = parse_orders(order_export_stream(spark, folder, max_files_per_trigger)).select(
        "file_name", "line_no", "user_id", "item_id", "dt"
    )
    _run(parsed.writeStream.format("parquet").outputMode("append").option("path", f"{base}/table"), f"{base}/checkpoint")
    return spark.read.schema(PARSED_SCHEMA).parquet(f"{base}/table")


def streaming_product_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-product order counts, published as the complete table after every micro-batch.

    The running counts live in Spark's state store; each micro-batch writes
    the complete result as a new table version.
    """
    base = _job_folder(spark, "streaming_product_counts", folder)
    store = VersionedTable(spark, f"{base}/table", COUNTS_SCHEMA)
    counts = (
        parse_orders(order_export_stream(spark, folder, max_files_per_trigger))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.merge_batch(batch, batch_id, lambda previous, complete: complete)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{base}/checkpoint")
    return store.read()


def merge_latest_pairs(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Pairs table after a batch: new pairs inserted, dates raised to the greatest, never lowered."""
    rows = batch if previous is None else previous.unionByName(batch)
    return latest_per_user_item(rows)


def _catalogued_order_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    orders = parse_orders(order_export_stream(spark, folder, max_files_per_trigger)).select("user_id", "item_id", "dt")
    return filter_by_catalog(orders, catalog(spark, folder)).where(F.col("user_id").isNotNull())


def incremental_pair_merge(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving catalogue orders into the stored (user, product, latest date) table.

    Every micro-batch inserts its new pairs and raises dates where its own are
    greater. A replayed batch leaves the table unchanged.
    """
    base = _job_folder(spark, "incremental_pair_merge", folder)
    table = BucketedTable(spark, f"{base}/table", PAIRS_SCHEMA, key="user_id")
    orders = _catalogued_order_stream(spark, folder, max_files_per_trigger)
    _run(orders.writeStream.foreachBatch(lambda batch, _: table.merge_batch(batch, latest_per_user_item)), f"{base}/checkpoint")
    return table.read()


def streaming_latest_product_upsert(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each subscriber's latest catalogue product as order files arrive, late lines included.

    There is no lateness cut-off: a late line wins whenever its date is
    greater than the stored one, and date ties go to the greater product.
    Every micro-batch is merged into the target table keyed by user, so a
    stream that keeps running keeps its target current.
    """
    base = _job_folder(spark, "streaming_latest_product_upsert", folder)
    table = BucketedTable(spark, f"{base}/table", PAIRS_SCHEMA, key="user_id")
    orders = _catalogued_order_stream(spark, folder, max_files_per_trigger)
    _run(orders.writeStream.foreachBatch(lambda batch, _: table.merge_batch(batch, latest_item_per_user)), f"{base}/checkpoint")
    return table.read()


def returning_users_by_month(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Estimated subscribers who order in each month, and those who also ordered in the month before.

    The stored table has one sketch of subscribers per month. New export files
    are merged into it, and earlier ones are not read again. Sketches do not
    grow with the number of subscribers, and a file that comes again changes nothing.
    """
    base = _job_folder(spark, "returning_users_by_month", folder)
    table = BucketedTable(spark, f"{base}/table", SKETCHES_SCHEMA, key="month", buckets=8)
    days = order_days(order_export_stream(spark, folder, max_files_per_trigger)).where("user_id is not null")
    month = F.floor(F.col("day") / 100).cast("int")
    orders = days.select(month.alias("month"), "user_id").where((F.col("month") % 100).between(1, 12))

    def merge(batch: DataFrame, _: int) -> None:
        table.merge_batch(distinct_sketch(batch, "month", "user_id", "users"), lambda rows: merged_sketches(rows, "month", "users"))

    _run(orders.writeStream.foreachBatch(merge), f"{base}/checkpoint")
    return returning_users(table.read())
