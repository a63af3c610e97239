"""Readership of stock news: daily visit totals, catalog join, daily top-k.

All steps are one lazy plan. Visits are summed per (day, url) before the
join, so the join sees one row per visited url and day no matter how hot a
url is (map-side partial aggregation absorbs the hot url), and the per-day
top-k is planned by Catalyst as a group limit that runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.strings import stock_code_list, utc_day


def stock_news(news: DataFrame) -> DataFrame:
    """Catalog rows of stock news (``type = 0``) that list at least one code."""
    return (news.filter(F.col("type") == 0)
            .select("news_id", "url", "title", "stocks", "sentiment", "news_time",
                    stock_code_list("stocks").alias("codes"))
            .filter(F.size("codes") > 0))


def daily_visits(visits: DataFrame) -> DataFrame:
    """Sum of counts per (day, url) as a 64-bit total."""
    return (visits.groupBy("day", "url")
            .agg(F.sum(F.col("visits").cast("long")).alias("visits")))


def news_visits(daily: DataFrame, news: DataFrame) -> DataFrame:
    """Daily totals joined to stock news on the exact url.

    A url held by several stock-news rows gives one row per ``news_id``.
    """
    cat = news.select("url", "news_id", "title", "sentiment", "stocks", "codes")
    return (daily.join(cat, "url", "inner")
            .select("day", "news_id", "url", "title", "sentiment", "stocks", "visits",
                    "codes"))


def rank_within(df: DataFrame, partition: list[str], order: list, k: int,
                name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition in ``order``, numbered 1..k."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .filter(F.col(name) <= k))


def daily_top_news(joined: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` most visited joined rows; ties by url then news_id."""
    top = rank_within(joined, ["day"], [F.desc("visits"), "url", "news_id"], k)
    return top.select("day", "rank", "news_id", "url", "title", "sentiment", "stocks",
                      "visits", "codes")


def news_by_stock(top: DataFrame) -> DataFrame:
    """One row per (day, rank, listed code), each with the row's full visits."""
    codes = F.col("codes") if "codes" in top.columns else stock_code_list("stocks")
    return top.select("day", "rank", "news_id", "url", "title", "sentiment", "visits",
                      F.explode(codes).alias("stock"))


def stock_daily_attention(daily: DataFrame, news: DataFrame) -> DataFrame:
    """Per (day, stock): distinct visited urls listing the stock and their visits.

    A url lists a code when any stock-news row with that url lists it; each
    url is counted once per day and stock however many rows share it.
    """
    url_codes = (news.select("url", F.explode("codes").alias("stock")).distinct())
    return (daily.join(url_codes, "url", "inner")
            .groupBy("day", "stock")
            .agg(F.count("*").alias("articles"), F.sum("visits").alias("visits")))


def uncatalogued_urls(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily (day, url) rows whose url matches no catalog url at all."""
    urls = catalog.select("url").filter(F.col("url").isNotNull())
    return daily.join(urls, "url", "left_anti").select("day", "url", "visits")


def catalog_url_conflicts(catalog: DataFrame) -> DataFrame:
    """Urls held by two or more catalog rows, with the ids and time span."""
    return (catalog.groupBy("url")
            .agg(F.count("*").alias("n_rows"),
                 F.array_sort(F.collect_list("news_id")).alias("news_ids"),
                 F.min("news_time").alias("first_time"),
                 F.max("news_time").alias("last_time"))
            .filter(F.col("n_rows") >= 2))


def stock_news_volume(news: DataFrame) -> DataFrame:
    """Stock-news articles (distinct urls) per publication day and stock, with
    counts of positive and negative catalog sentiment.

    When rows sharing a url disagree on sentiment, the row with the smallest
    ``news_id`` decides.
    """
    rows = news.select(utc_day("news_time").alias("day"), "url", "news_id", "sentiment",
                       F.explode("codes").alias("stock"))
    per_url = (rows.groupBy("day", "stock", "url")
               .agg(F.min_by("sentiment", "news_id").alias("sentiment")))
    return (per_url.groupBy("day", "stock")
            .agg(F.count("*").alias("articles"),
                 F.count_if(F.col("sentiment") == 1).alias("positive"),
                 F.count_if(F.col("sentiment") == -1).alias("negative")))
