"""Raw visit-log lines: ``timestamp,url<TAB>count``.

Each line is checked in a fixed order and either parsed into
``(day, url, visits)`` or tagged with the first check it fails, so valid and
rejected rows always account for every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.strings import is_int32, is_iso_date

REJECT_REASONS = ("empty", "comma_count", "short_timestamp", "bad_day",
                  "tab_count", "bad_count")


def classify_visit_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null when valid), ``day``, ``url`` and ``visits``."""
    line = F.col(line_col)
    parts = F.split(line, ",", -1)
    stamp = F.get(parts, 0)
    rest = F.get(parts, 1)
    fields = F.split(rest, "\t", -1)
    count = F.get(fields, 1)
    reason = (F.when(line == "", F.lit("empty"))
              .when(F.size(parts) != 2, F.lit("comma_count"))
              .when(F.length(stamp) <= 10, F.lit("short_timestamp"))
              .when(~is_iso_date(F.substring(stamp, 1, 10)), F.lit("bad_day"))
              .when(F.size(fields) != 2, F.lit("tab_count"))
              .when(~is_int32(count), F.lit("bad_count")))
    valid = reason.isNull()
    return lines.select(
        "*",
        reason.alias("reason"),
        F.when(valid, F.to_date(F.substring(stamp, 1, 10), "yyyy-MM-dd")).alias("day"),
        F.when(valid, F.get(fields, 0)).alias("url"),
        F.when(valid, count.try_cast("int").cast("long")).alias("visits"),
    )


def parse_visit_log(lines: DataFrame) -> DataFrame:
    """Valid rows as ``(file, line_no, day, url, visits)``; one per input row."""
    return (classify_visit_lines(lines).filter(F.col("reason").isNull())
            .select("file", "line_no", "day", "url", "visits"))


def rejected_visit_lines(lines: DataFrame) -> DataFrame:
    """Rows that fail parsing, with the first failed check as ``reason``."""
    return (classify_visit_lines(lines).filter(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


def read_log_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Plain text log files as ``(file, line_no, line)``, one row per line.

    Text splits carry no line positions, so ``line_no`` is null here; the
    parsed visits do not depend on it. A carriage return belongs to its line.
    """
    return (spark.read.option("lineSep", "\n").text(glob)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.lit(None).cast("long").alias("line_no"),
                    F.col("value").alias("line")))
