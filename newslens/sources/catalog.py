"""News catalog reader: the full table, split into ranges of publication time.

The catalog is a database table. Over JDBC the read is split on
``news_time`` with bounds taken from the data, so each of ``partitions``
tasks pulls one time range. The same table exported to Parquet is read the
same way: one scan per range, each with its range predicate pushed into the
Parquet reader so row groups outside the range are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("platform", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("stocks", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("news_time", T.LongType()),
])


def _declared(df: DataFrame, columns: list[str] | None) -> DataFrame:
    wanted = columns or CATALOG_SCHEMA.fieldNames()
    types = {f.name: f.dataType for f in CATALOG_SCHEMA.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in wanted])


def range_bounds(lo: int, hi: int, partitions: int) -> list[int]:
    """``partitions - 1`` inner split points between ``lo`` and ``hi``."""
    partitions = max(1, partitions)
    span = max(hi - lo, 0)
    return [lo + (span * i) // partitions for i in range(1, partitions)]


def _range_predicates(col: Column, inner: list[int]) -> list[Column]:
    """Predicates that cover every value exactly once, nulls in the first."""
    if not inner:
        return [F.lit(True)]
    preds = [(col < inner[0]) | col.isNull()]
    preds += [(col >= a) & (col < b) for a, b in zip(inner, inner[1:])]
    preds.append(col >= inner[-1])
    return preds


def read_news_catalog_files(spark: SparkSession, path: str, partitions: int = 4,
                            where: Column | None = None,
                            columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet export of the catalog as ``partitions`` time-range scans.

    ``where`` (for example ``type = 0``) and the range predicates are pushed
    into each scan; ``columns`` prunes the read to what the caller needs.
    """
    base = spark.read.parquet(path)
    if where is not None:
        base = base.filter(where)
    base = _declared(base, columns if columns is None or "news_time" in columns
                     else columns + ["news_time"])
    stats = base.agg(F.min("news_time").alias("lo"), F.max("news_time").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        inner = []
    else:
        inner = range_bounds(stats["lo"], stats["hi"] + 1, partitions)
    scans = [base.filter(p) for p in _range_predicates(F.col("news_time"), inner)]
    out = reduce(DataFrame.unionByName, scans)
    return out.select(*(columns or CATALOG_SCHEMA.fieldNames()))


def read_news_catalog_jdbc(spark: SparkSession, url: str, table: str,
                           properties: dict[str, str] | None = None,
                           partitions: int = 4, where: Column | None = None,
                           columns: list[str] | None = None) -> DataFrame:
    """Read the catalog table over JDBC in ``partitions`` ranges of ``news_time``.

    Bounds come from ``MIN``/``MAX`` computed by the database. Spark's range
    split puts values below the first bound (and nulls) in the first task and
    values above the last bound in the last task, so no row is lost.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(news_time) AS lo, MAX(news_time) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column="news_time",
                             lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                             numPartitions=max(1, partitions), properties=props)
    if where is not None:
        df = df.filter(where)
    return _declared(df, columns)
