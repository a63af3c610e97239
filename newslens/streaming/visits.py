"""Structured Streaming over landed visit-log files.

Raw log rows ``(file, line_no, line)`` land as Parquet files in a folder.
The stream parses them with the batch parser, keeps running totals per
(day, url) in its state store (progress and state live in the checkpoint),
and publishes each micro-batch's updated totals with ``foreachBatch``.
Publishing is idempotent: micro-batch ``n`` always rewrites the same
``day=.../batch_id=n`` partitions, so a batch replayed after a failure changes
nothing. No day is ever closed, so late lines still reach their own day. A
report needs the totals of the days that a batch changes, and reads no others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import readership as R
from newslens.sources.logs import parse_visit_log

LOG_SCHEMA = "file string, line_no long, line string"
# Declared, as batches without a valid line leave folders without a file.
CHANGES = "day date, url string, visits long, batch_id int"
REPORT = ("rank int, news_id long, url string, title string, sentiment int, visits long, "
          "stock string, day date")


def log_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(LOG_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def running_totals(lines: DataFrame) -> DataFrame:
    return R.daily_visits(parse_visit_log(lines))


def latest_totals(spark: SparkSession, changes: str, days: list[date] | None = None) -> DataFrame:
    """The current total per (day, url): its value in the newest batch that changed it.

    With ``days``, which must have totals, only the folders of these days are listed and read.
    """
    folders = [changes] if days is None else [f"{changes}/day={day}" for day in days]
    rows = spark.read.schema(CHANGES).option("basePath", changes).parquet(*folders)
    return rows.groupBy("day", "url").agg(F.max_by("visits", "batch_id").alias("visits"))


def publish_changes(changes: str):
    """A batch writer for totals with a ``day``; a batch that is repeated replaces its own rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Few files for a small day, several for a large one.
        (batch.hint("rebalance", "day").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(changes))
    return write


def run_daily_visits_stream(spark: SparkSession, landing: str, checkpoint: str,
                            changes: str, files_per_trigger: int = 1) -> None:
    """Consume every file now in ``landing`` and stop; a later run resumes
    from ``checkpoint`` with the files that arrived since."""
    query = (running_totals(log_stream(spark, landing, files_per_trigger))
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publish_changes(changes))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _report_writer(spark: SparkSession, changes: str, report: str, news: DataFrame, k: int):
    publish = publish_changes(changes)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish(batch, batch_id)
        days = [row.day for row in batch.select("day").distinct().collect()]
        totals = latest_totals(spark, changes, days) if days else batch
        rows = R.news_by_stock(R.daily_top_news(R.news_visits(totals, news), k))
        (rows.select("day", "rank", "news_id", "url", "title", "sentiment", "visits", "stock")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(report))
        batch.unpersist()
    return write


def run_hot_news_stream(spark: SparkSession, landing: str, news: DataFrame, checkpoint: str,
                        changes: str, report: str, k: int = 10,
                        files_per_trigger: int = 1) -> None:
    """Stream the log against the static stock-news table; after every
    micro-batch, rewrite the report partitions of the days whose totals
    changed (late lines reopen their day)."""
    stock = R.stock_news(news).persist()
    query = (running_totals(log_stream(spark, landing, files_per_trigger))
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_report_writer(spark, changes, report, stock, k))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stock.unpersist()


def read_report(spark: SparkSession, report: str) -> DataFrame:
    return spark.read.schema(REPORT).parquet(report).select("day", "rank", "news_id", "url", "title",
                                             "sentiment", "visits", "stock")
