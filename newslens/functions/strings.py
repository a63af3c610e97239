"""String helpers expressed with Spark built-ins.

Spark's ``split`` keeps trailing empty fields and ``trim`` only removes
spaces, so the helpers below spell out the exact rules the jobs need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: str | Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col_(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col_(c), r"\A\s+|\s+\z", "")


def split_all(c: str | Column, pattern: str) -> Column:
    """Split keeping every field, trailing empty ones included."""
    return F.split(col_(c), pattern, -1)


def split_drop_trailing(c: str | Column, pattern: str) -> Column:
    """Split and drop trailing empty fields.

    A non-empty string made only of delimiters gives an empty array; an
    empty string gives one empty field.
    """
    c = col_(c)
    # Only the first delimiter of a run can begin the match, so long runs take linear time.
    stripped = F.regexp_replace(c, f"(?<!{pattern})(?:{pattern})++\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def stock_code_list(c: str | Column) -> Column:
    """Distinct, sorted codes of a comma-joined list; pieces are trimmed of
    white space and empty pieces dropped. Null input gives an empty array."""
    pieces = F.transform(F.split(F.coalesce(col_(c), F.lit("")), ",", -1), strip_space)
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != "")))


def chars(c: str | Column) -> Column:
    """The code points of a string as an array of one-character strings."""
    return F.regexp_extract_all(col_(c), F.lit(r"(?s)(.)"), 1)


def is_int32(c: str | Column) -> Column:
    """An optional sign and ASCII digits whose value fits a 32-bit integer."""
    c = col_(c)
    return c.rlike(r"\A[+-]?[0-9]+\z") & c.try_cast("int").isNotNull()


def is_iso_date(c: str | Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``."""
    c = col_(c)
    return (c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
            & F.try_to_date(c, "yyyy-MM-dd").isNotNull())


def utc_day(epoch_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value, independent of the
    session time zone."""
    return F.date_from_unix_date(F.floor(col_(epoch_ms) / F.lit(86_400_000)).cast("int"))
