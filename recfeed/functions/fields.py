"""Column expressions for positional text records.

Every raw export is a line of comma-separated fields. These helpers turn a
line into an array of fields and pick typed values out of it, entirely with
built-in Spark SQL expressions so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_FIELD_USER = 3
ORDER_FIELD_ITEM = 5
ORDER_FIELD_DATE = 8
ORDER_MIN_FIELDS = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(line: str | Column) -> Column:
    """Delete every double-quote character (a byte search, several times faster than ``translate``)."""
    return F.replace(_col(line), F.lit('"'), F.lit(""))


def drop_trailing_separators(text: str | Column, sep: str = ",") -> Column:
    """Remove a run of separators at the end of the text.

    Splitting the result gives the fields without trailing empty strings.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    return F.rtrim(_col(text), F.lit(sep))


def split_fields(text: str | Column, sep: str = ",", limit: int = -1) -> Column:
    """Split on every separator, dropping trailing empty fields.

    Inner empty fields stay as empty strings. A text made only of separators
    (or the empty text) gives an empty array. With ``limit`` > 0 the last
    element holds the unsplit rest, which keeps long trailing remarks from
    being cut into pieces nobody reads; the first ``limit - 1`` fields and
    whether at least ``limit`` fields exist are the same as with a full split.
    """
    trimmed = drop_trailing_separators(text, sep)
    pattern = "\\" + sep if not sep.isalnum() else sep
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, pattern, limit)
    )


def split_quoted_line(line: str | Column, limit: int = -1) -> Column:
    """Delete quotes, then split on commas as the raw order and product exports are read."""
    return split_fields(strip_quotes(line), ",", limit)


# Possessive quantifiers: a run of ordinary characters is one regex step, so
# long remarks cannot exhaust the matcher's stack through backtracking.
_CSV_TOKEN = r'(?<=^|,)("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_CSV_QUOTED = r'^"((?:[^"]++|"")*+)"?([^,]*+)$'


def split_csv_record(line: str | Column) -> Column:
    """Split a line as one CSV record with ``"`` as the quote character.

    A quoted field keeps its commas, its enclosing quotes are removed and a
    doubled quote inside it stands for one quote. Text between the closing
    quote and the next comma belongs to the field as it is. Empty fields are empty
    strings and trailing empty fields are kept. An unterminated quoted field
    at the end of a cut-short line runs to the end of the line.
    """
    tokens = F.regexp_extract_all(_col(line), F.lit(_CSV_TOKEN), 1)
    return F.transform(
        tokens,
        lambda t: F.when(
            t.startswith('"'),
            F.concat(F.replace(F.regexp_extract(t, _CSV_QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(t, _CSV_QUOTED, 2)),
        ).otherwise(t),
    )


def field(fields: str | Column, pos: int) -> Column:
    """Field at a 0-based position; null beyond the end of the array."""
    return F.get(_col(fields), pos)


def digits_to_long(text: str | Column) -> Column:
    """The text as a whole number when it is non-empty ASCII digits, else null.

    Eight-digit days and fourteen-digit timestamps parse alike; a value too
    long for a 64-bit integer is null rather than an error.
    """
    c = _col(text)
    only_digits = (F.length(c) > 0) & (F.translate(c, "0123456789", "") == "")
    return F.when(only_digits, c.try_cast("bigint"))
