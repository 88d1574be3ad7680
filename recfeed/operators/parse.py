"""From raw export lines to typed rows.

The order export is read by position after deleting quotes and splitting on
commas: field 3 is the subscriber (user), field 5 the product code (item) and
field 8 the order date. Header lines and malformed lines are data like any
other; the validation operator is where they are told apart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.functions.fields import (
    ORDER_FIELD_DATE,
    ORDER_FIELD_ITEM,
    ORDER_FIELD_USER,
    ORDER_MIN_FIELDS,
    digits_to_long,
    field,
    split_csv_record,
    split_fields,
    split_quoted_line,
)

LABEL_KEY_FIELD = 50


def project_fields(df: DataFrame, positions: Mapping[str, int], fields: str = "fields", keep: tuple[str, ...] = ()) -> DataFrame:
    """Named columns from 0-based field positions; a position past the end is null."""
    return df.select(*keep, *[field(fields, pos).alias(name) for name, pos in positions.items()])


def drop_short_records(df: DataFrame, min_fields: int = 3, fields: str = "fields") -> DataFrame:
    """Keep records with at least ``min_fields`` fields (after trailing empties are dropped)."""
    return df.where(F.size(fields) >= min_fields)


def split_key_payload(df: DataFrame, key: str = "user_id", fields: str = "fields", payload: str = "payload") -> DataFrame:
    """A fields array as its first field and the remaining fields."""
    return df.select(field(fields, 0).alias(key), F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))).alias(payload))


def order_fields(order_export: DataFrame) -> DataFrame:
    """Split every raw order line: quotes deleted, commas split, trailing empties dropped."""
    return order_export.select("file_name", "line_no", split_quoted_line("line").alias("fields"))


def order_fields_csv(order_export: DataFrame) -> DataFrame:
    """Split every raw order line as a real CSV record."""
    return order_export.select("file_name", "line_no", split_csv_record("line").alias("fields"))


def parse_orders(order_export: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed order rows: file_name, line_no, user_id, item_id, dt, complete.

    ``complete`` tells whether the line carries at least the nine fields up to
    the date. Only the first nine fields are split out; remarks after them
    are never cut into pieces.

    The split array passes through a one-row generator before the typed
    fields are read from it. Filters on those fields (including the not-null
    filters Catalyst infers from joins) then stay above the generator instead
    of being pushed down with a copy of the split each, so every line is
    split exactly once, after any shuffle that spreads the raw lines, and a
    job computes only the fields it uses.
    """
    line = ["line"] if keep_line else []
    split = order_export.select("file_name", "line_no", *line, split_quoted_line("line", ORDER_MIN_FIELDS + 1).alias("_f"))
    barrier = split.select("file_name", "line_no", *line, F.inline(F.array(F.struct(F.col("_f").alias("_g")))))
    return barrier.select(
        "file_name",
        "line_no",
        *line,
        field("_g", ORDER_FIELD_USER).alias("user_id"),
        field("_g", ORDER_FIELD_ITEM).alias("item_id"),
        digits_to_long(field("_g", ORDER_FIELD_DATE)).alias("dt"),
        (F.size("_g") >= ORDER_MIN_FIELDS).alias("complete"),
    )


def order_triples(order_export: DataFrame) -> DataFrame:
    """user_id, item_id, dt of every raw order line."""
    return parse_orders(order_export).select("user_id", "item_id", "dt")


def order_days(order_export: DataFrame) -> DataFrame:
    """user_id, item_id and day (yyyyMMdd) of every raw order line; the day is null unless the date has 8 or 14 digits."""
    split = order_export.select(split_quoted_line("line", ORDER_MIN_FIELDS + 1).alias("_f"))
    fields = split.select(F.inline(F.array(F.struct(F.col("_f").alias("_g")))))
    date = field("_g", ORDER_FIELD_DATE)
    day = F.when(F.length(date).isin(8, 14), digits_to_long(F.substring(date, 1, 8)))
    whole = digits_to_long(date).isNotNull()
    return fields.select(field("_g", ORDER_FIELD_USER).alias("user_id"), field("_g", ORDER_FIELD_ITEM).alias("item_id"), F.when(whole, day).alias("day"))


def catalog_codes(product_export: DataFrame) -> DataFrame:
    """Product code (field 0) of every product line; the empty string when a line has no fields."""
    return product_export.select(F.coalesce(field(split_quoted_line("line", 2), 0), F.lit("")).alias("item_id"))


def label_fields(user_labels: DataFrame) -> DataFrame:
    """Profile lines split on commas: user_id (field 50), n_fields, fields.

    The split array passes through a one-row generator, as in
    ``parse_orders``, so filters that Catalyst infers on the key or the
    selected features are not pushed below it with a full split each.
    """
    split = user_labels.select(split_fields("line", ",").alias("_f"))
    barrier = split.select(F.inline(F.array(F.struct(F.col("_f").alias("fields")))))
    return barrier.select(
        field("fields", LABEL_KEY_FIELD).alias("user_id"),
        F.size("fields").alias("n_fields"),
        "fields",
    )


def label_users(user_labels: DataFrame) -> DataFrame:
    """user_id (field 50) and the raw line of every profile line; nothing past field 50 is split.

    As in ``parse_orders``, the key comes out of a one-row generator so that
    filters on it do not carry their own copy of the split.
    """
    split = user_labels.select("line", split_fields("line", ",", LABEL_KEY_FIELD + 2).alias("_f"))
    return split.select("line", F.inline(F.array(F.struct(field("_f", LABEL_KEY_FIELD).alias("user_id"))))).select("user_id", "line")
