"""Alerts on articles whose reading takes off within an hour, while log lines arrive.

State holds the visits per (day, hour, url). After each micro-batch, the alerts of the
changed days, and of the days after them, are worked out again from the totals: an hour
is compared with the 24 before it. A late line can so add an alert or withdraw one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.sources.logs import classify_visit_lines
from newslens.streaming.visits import log_stream, publish_changes

HOURS = "day date, hour int, url string, visits long, batch_id int"
ALERTS = "hour int, url string, visits long, usual double, news_id long, title string, day date, batch_id int"


def hourly_visits(lines: DataFrame) -> DataFrame:
    """Visits per day, hour and url of all valid lines that begin with a real time."""
    time = F.substring("line", 11, 9).rlike(r"\A ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return (classify_visit_lines(lines).where(F.col("reason").isNull() & time)
            .groupBy("day", F.substring("line", 12, 2).cast("int").alias("hour"), "url").agg(F.sum("visits").alias("visits")))


def first_articles(news: DataFrame) -> DataFrame:
    """The article of each url: that with the smallest id."""
    return news.groupBy("url").agg(F.min(F.struct("news_id", "title")).alias("a")).select("url", "a.news_id", "a.title")


def breaking_news(hours: DataFrame, articles: DataFrame, min_visits: int = 10, times: float = 5.0) -> DataFrame:
    """Hours in which an article has ``min_visits`` and ``times`` its mean of the 24 hours before."""
    before = Window.partitionBy("url").orderBy(F.unix_date("day") * 24 + F.col("hour")).rangeBetween(-24, -1)
    return (hours.join(articles, "url").withColumn("usual", F.coalesce(F.sum("visits").over(before), F.lit(0)) / 24)
            .where((F.col("visits") >= min_visits) & (F.col("visits") >= times * F.col("usual")))
            .select("day", "hour", "url", "visits", "usual", "news_id", "title"))


def _alert_writer(spark: SparkSession, changes: str, alerts: str, articles: DataFrame):
    publish, publish_alerts = publish_changes(changes), publish_changes(alerts)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, batch_id)
        written = spark.read.schema(HOURS).parquet(changes).where(F.col("batch_id") == batch_id)
        changed = written.select("day").distinct()
        affected = changed.unionByName(changed.select(F.date_add("day", 1).alias("day"))).distinct()
        days = [r.day for r in affected.collect()]  # at most as many as the calendar has
        # A row without a url says that the day was looked at, also where no alert is left.
        looked_at = affected.withColumn("url", F.lit(None).cast("string"))
        if not days:
            return publish_alerts(looked_at, batch_id)
        needed = affected.unionByName(affected.select(F.date_sub("day", 1).alias("day"))).distinct().collect()
        folders = f"{changes}/day={{{','.join(str(r.day) for r in needed)}}}"
        totals = (spark.read.schema(HOURS).option("basePath", changes).parquet(folders)
                  .groupBy("day", "hour", "url").agg(F.max_by("visits", "batch_id").alias("visits")))
        rows = breaking_news(totals, articles).where(F.col("day").isin(days))
        publish_alerts(rows.unionByName(looked_at, allowMissingColumns=True), batch_id)
    return write


def run_breaking_news_stream(spark: SparkSession, landing: str, news: DataFrame, checkpoint: str,
                             changes: str, alerts: str, files_per_trigger: int = 1) -> None:
    """Consume every file now in ``landing`` and stop; a later run resumes from ``checkpoint``."""
    articles = first_articles(news).persist()
    query = (hourly_visits(log_stream(spark, landing, files_per_trigger))
             .writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(_alert_writer(spark, changes, alerts, articles))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    articles.unpersist()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts that stand: those of the newest batch that looked at their day."""
    rows = spark.read.schema(ALERTS).parquet(alerts)
    newest = rows.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return (rows.where(F.col("url").isNotNull()).join(newest, ["day", "batch_id"], "left_semi")
            .select("day", "hour", "url", "visits", "usual", "news_id", "title"))
