"""A persistent table of daily visit totals that grows by small deltas.

The log files of one arrival day are a batch. A merge sums the lines of all batches
that are new, writes the sums as one delta, and commits it with the names of these
batches. Totals are the sum over all committed deltas, so a merge writes in proportion
to what arrived, however many older days late lines reach. After ``COMPACT_AFTER``
deltas their sum replaces them. Each attempt has a folder of its own: what a failed
one leaves behind is never committed, and a batch that is sent again changes nothing.
One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import readership as R
from newslens.sources.logs import parse_visit_log

ARRIVAL = r"tele/([0-9]{4}-[0-9]{2}-[0-9]{2})/"
COMPACT_AFTER = 30
TOTALS = "day date, url string, visits long"
#: A commit adds a delta of some batches, or puts their sum in place of all deltas before.
COMMIT = "version long, delta string, replaces boolean, batches array<string>"


def _commits(spark: SparkSession, target: str) -> list:
    try:
        return spark.read.schema(COMMIT).parquet(f"{target}/commits").orderBy("version").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _live(commits: list) -> list[str]:
    """The deltas that count: the last sum and all after it."""
    first = max((i for i, c in enumerate(commits) if c.replaces), default=0)
    return [c.delta for c in commits[first:]]


def _add(spark: SparkSession, target: str, totals: DataFrame, commits: list, batches: list[str], replaces: bool) -> None:
    delta = uuid.uuid4().hex
    totals.write.parquet(f"{target}/deltas/delta={delta}")
    version = max((c.version for c in commits), default=0) + 1
    (spark.createDataFrame([(version, delta, replaces, batches)], COMMIT).coalesce(1)
     .write.mode("append").parquet(f"{target}/commits"))


def applied_batches(spark: SparkSession, target: str) -> set[str]:
    """Arrival days already merged."""
    return {b for c in _commits(spark, target) for b in c.batches}


def read_daily_visits(spark: SparkSession, target: str) -> DataFrame:
    """The current total visits per (day, url)."""
    live = _live(_commits(spark, target))
    if not live:
        return spark.createDataFrame([], TOTALS)
    deltas = spark.read.schema(TOTALS).parquet(*(f"{target}/deltas/delta={d}" for d in live))
    return deltas.groupBy("day", "url").agg(F.sum("visits").alias("visits"))


def merge_daily_visits(spark: SparkSession, lines: DataFrame, target: str,
                       compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Add all arrival days of ``lines`` that aren't in the table yet, then return it.

    A day counts as arrived even if none of its lines is valid.
    """
    tagged = lines.withColumn("arrival", F.regexp_extract("file", ARRIVAL, 1))
    commits = _commits(spark, target)
    applied = {b for c in commits for b in c.batches}
    new = sorted({r.arrival for r in tagged.select("arrival").distinct().collect()} - applied)
    if new:
        sums = R.daily_visits(parse_visit_log(tagged.filter(F.col("arrival").isin(new))))
        _add(spark, target, sums, commits, new, False)
        commits = _commits(spark, target)
        if len(_live(commits)) > compact_after:
            _add(spark, target, read_daily_visits(spark, target), commits, [], True)
    return read_daily_visits(spark, target)
