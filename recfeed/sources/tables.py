"""Loading the input tables.

Each input is one Parquet dataset named after the table inside a folder.
Loaders select only the columns a job reads, so the scan's ReadSchema stays
narrow and Catalyst can push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_EXPORT = "order_export"
PRODUCT_EXPORT = "product_export"
USER_LABELS = "user_labels"
TRAIN_ROWS = "train_rows"
TEST_ROWS = "test_rows"
CANDIDATE_LISTS = "candidate_lists"
ITEM_VECTORS = "item_vectors"

INTERACTION_COLUMNS = ("user_id", "item_id", "dt")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one input table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines: file_name, line_no, line."""
    return load_table(spark, folder, ORDER_EXPORT, ("file_name", "line_no", "line"))


def product_export(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product information lines: line."""
    return load_table(spark, folder, PRODUCT_EXPORT, ("line",))


def user_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Wide subscriber profile lines: line."""
    return load_table(spark, folder, USER_LABELS, ("line",))


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training interactions: user_id, item_id, dt."""
    return load_table(spark, folder, TRAIN_ROWS, INTERACTION_COLUMNS)


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out interactions: user_id, item_id, dt."""
    return load_table(spark, folder, TEST_ROWS, INTERACTION_COLUMNS)


def candidate_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate products to score per user: user_id, items."""
    return load_table(spark, folder, CANDIDATE_LISTS, ("user_id", "items"))


def item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Learned product vectors: item_id, vec."""
    return load_table(spark, folder, ITEM_VECTORS, ("item_id", "vec"))
