"""Headerless delimited text: readers and writers.

The exports this library consumes are plain text lines without a header
row, read by field position. Readers return a ``fields`` array column; the
positional projection happens in the operators. Writers produce unquoted
delimited lines, one text part per task, replacing any earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recfeed.functions.fields import split_csv_record, split_fields, split_quoted_line
from recfeed.sources.storage import staged_table


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Text files as one ``line`` column, one row per line."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str, named_folders: bool = False) -> DataFrame:
    """Every line of a folder of text files with its place: file_name, line_no (from 1), line.

    A line ends at a line feed, a carriage return or both, inside quotes too.
    ``file_name`` is the file's own name. With ``named_folders`` each file lies in
    a folder ``file_name=<name>`` instead, as Spark writes partitioned text, which
    allows names that no file can have.

    Large files are read in splits by many tasks. Each split numbers its lines,
    and the number of lines in the splits before it is added.
    """
    if named_folders:
        lines = spark.read.schema("value string, file_name string").text(path)
        name = F.coalesce("file_name", F.lit(""))
    else:
        lines = spark.read.text(path)
        name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    # Ids ascend within a task, and a split is read by one task from its first line to its last.
    place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id")
    read = staged_table(lines.select(name.alias("file_name"), *place, F.col("value").alias("line")), "text_lines")
    splits = read.groupBy("path", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = splits.select("path", "start", (before - F.col("first") + 1).alias("offset"))
    return read.join(offsets, ["path", "start"]).select("file_name", (F.col("id") + F.col("offset")).alias("line_no"), "line")


def read_delimited(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless delimited text to a ``fields`` array; width may vary per line.

    Trailing empty fields are dropped and inner empty fields kept, so a line
    with a blank last value is shorter than a complete one.
    """
    return read_lines(spark, path).select(split_fields("line", sep).alias("fields"))


def read_quoted_export(spark: SparkSession, path: str | Sequence[str], quotes: str = "strip") -> DataFrame:
    """Quoted export lines to a ``fields`` array.

    ``quotes="strip"`` deletes every double quote before splitting, the way
    the exports have always been read, so a comma inside a quoted value
    splits it. ``quotes="parse"`` reads each line as a real CSV record.
    """
    lines = read_lines(spark, path)
    if quotes == "strip":
        return lines.select(split_quoted_line("line").alias("fields"))
    if quotes == "parse":
        return lines.select(split_csv_record("line").alias("fields"))
    raise ValueError(f"quotes must be 'strip' or 'parse', not {quotes!r}")


def read_key_list(spark: SparkSession, path: str | Sequence[str], name: str = "item_id") -> DataFrame:
    """One key per line, not split."""
    return read_lines(spark, path).toDF(name)


def delimited_lines(df: DataFrame, sep: str = ",", columns: Sequence[str] | None = None) -> DataFrame:
    """Rows as unquoted delimited lines in a ``value`` column.

    Array columns are spread into their elements, so a row of a key and a
    list becomes ``key,e1,...,eK``; an empty or null array adds no field.
    Nulls become empty fields. A value holding the separator or a line break
    fails the job instead of producing a line that would split into other
    fields: the line must hold exactly one separator fewer than its fields.
    Every step is a plain expression, so the writer stays in generated code.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    cols = list(columns) if columns is not None else list(df.columns)
    types = dict(df.dtypes)
    parts: list[Column] = []
    n_fields: Column = F.lit(0)
    for c in cols:
        if types[c].startswith("array"):
            size = F.coalesce(F.size(F.col(c)), F.lit(0))
            size = F.when(size < 0, 0).otherwise(size)
            joined = F.array_join(F.col(c).cast("array<string>"), sep, "")
            parts.append(F.when(size > 0, joined))
            n_fields = n_fields + size
        else:
            parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
            n_fields = n_fields + 1
    line = F.concat_ws(sep, *parts)
    separators = F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit("")))
    expected = F.greatest(n_fields - 1, F.lit(0))
    bad = (separators != expected) | (F.instr(line, "\n") > 0) | (F.instr(line, "\r") > 0)
    checked = F.when(bad, F.raise_error(F.concat(F.lit("value cannot be written unescaped: "), line))).otherwise(line)
    return df.select(checked.alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", columns: Sequence[str] | None = None) -> None:
    """Write rows as unquoted delimited text parts, replacing earlier output at ``path``."""
    delimited_lines(df, sep, columns).write.mode("overwrite").text(path)
