"""From raw text exports to the input tables that every job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recfeed.sources.storage import save_table
from recfeed.sources.tables import ORDER_EXPORT, PRODUCT_EXPORT, USER_LABELS, table_path
from recfeed.sources.text import read_lines, read_numbered_lines


def load_exports(spark: SparkSession, exports: str, folder: str) -> dict[str, DataFrame]:
    """Load the text files below ``exports`` into the tables of ``folder``, replacing them.

    ``exports`` has one folder of text files per table: ``order_export``, whose
    lines keep their file's name and their number, ``product_export`` and
    ``user_labels``.
    """
    source = exports.rstrip("/")
    lines = {
        ORDER_EXPORT: read_numbered_lines(spark, f"{source}/{ORDER_EXPORT}"),
        PRODUCT_EXPORT: read_lines(spark, f"{source}/{PRODUCT_EXPORT}"),
        USER_LABELS: read_lines(spark, f"{source}/{USER_LABELS}"),
    }
    return {name: save_table(table, table_path(folder, name)) for name, table in lines.items()}
