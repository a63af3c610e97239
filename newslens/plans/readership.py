"""Readership jobs over the news catalog and the raw visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import readership as R
from newslens.session import stored, work_dir
from newslens.sources.catalog import read_news_catalog_files
from newslens.sources.logs import classify_visit_lines, parse_visit_log, read_log_lines
from newslens.sources.reports import write_tsv_report
from newslens.sources.tables import read_table, table_path

CATALOG_PARTITIONS = 4

TOP_COLUMNS = ["day", "rank", "news_id", "url", "title", "sentiment", "stocks", "visits"]
BY_STOCK_COLUMNS = ["day", "rank", "news_id", "url", "title", "sentiment", "visits", "stock"]


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_info")


def stock_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return R.stock_news(catalog(spark, folder))


def valid_visits(spark: SparkSession, folder: str) -> DataFrame:
    return parse_visit_log(read_table(spark, folder, "visit_log"))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_visits(valid_visits(spark, folder))


def top_news(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    joined = R.news_visits(daily_totals(spark, folder), stock_catalog(spark, folder))
    return R.daily_top_news(joined, k)


# -- queries -----------------------------------------------------------------

def read_news_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalog, read as parallel ranges of ``news_time``."""
    return read_news_catalog_files(spark, table_path(folder, "news_info"), CATALOG_PARTITIONS)


def stock_news(spark: SparkSession, folder: str) -> DataFrame:
    return stock_catalog(spark, folder)


def parse_visit_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return valid_visits(spark, folder)


def rejected_visit_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Quarantine the rows that fail parsing and return them from the written table.

    Valid and rejected rows come from one classification pass, so together
    they account for every input row.
    """
    out_path = out_path or work_dir(spark, "rejected_visit_lines")
    tagged = classify_visit_lines(read_table(spark, folder, "visit_log"))
    (tagged.filter(F.col("reason").isNotNull())
     .select("file", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(out_path))
    return spark.read.parquet(out_path)


def load_visit_logs(spark: SparkSession, folder: str, out_path: str | None = None,
                    logs: str | None = None) -> DataFrame:
    """Load log files into a table of visits by day, and report what each file brought.

    ``logs`` selects plain text files by a path prefix or pattern; otherwise lines come
    from the ``visit_log`` table. ``<out_path>/visits`` is partitioned by day, and
    ``<out_path>/rejected`` holds bad lines with the reason.
    """
    out_path = out_path or work_dir(spark, "load_visit_logs")
    lines = read_log_lines(spark, logs) if logs else read_table(spark, folder, "visit_log")
    rows = classify_visit_lines(lines.select("file", "line_no", "line"))
    valid = F.col("reason").isNull()
    (rows.filter(valid).select("file", "line_no", "url", "visits", "day")
     .repartition("day", F.pmod(F.xxhash64("url"), F.lit(8)))  # a day's rows may be too many for one task
     .write.mode("overwrite").partitionBy("day").parquet(f"{out_path}/visits"))
    (rows.filter(~valid).select("file", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(f"{out_path}/rejected"))
    return rows.groupBy("file").agg(
        F.count("*").alias("lines"), F.count_if(valid).alias("loaded"), F.count_if(~valid).alias("rejected"),
        F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(spark, folder)


def news_visits(spark: SparkSession, folder: str) -> DataFrame:
    joined = R.news_visits(daily_totals(spark, folder), stock_catalog(spark, folder))
    return joined.select("day", "news_id", "url", "title", "sentiment", "stocks", "visits")


def daily_top_news(spark: SparkSession, folder: str) -> DataFrame:
    return top_news(spark, folder).select(*TOP_COLUMNS)


def news_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    return R.news_by_stock(top_news(spark, folder)).select(*BY_STOCK_COLUMNS)


def hot_news_report(spark: SparkSession, folder: str, out_path: str | None = None,
                    k: int = 10) -> DataFrame:
    """The daily hot-news job: catalog and raw log in, one TSV report out.

    The catalog is read as time ranges with ``type = 0`` pushed into each
    scan; the report holds day, url, title, sentiment, visits and stock,
    sorted by day, rank and stock. Returns the report rows.
    """
    news = read_news_catalog_files(
        spark, table_path(folder, "news_info"), CATALOG_PARTITIONS,
        where=F.col("type") == 0,
        columns=["news_id", "url", "title", "stocks", "sentiment", "type", "news_time"])
    joined = R.news_visits(daily_totals(spark, folder), R.stock_news(news))
    rows = R.news_by_stock(R.daily_top_news(joined, k)).select(*BY_STOCK_COLUMNS)
    rows = stored(rows, "hot_news")
    out_path = out_path or work_dir(spark, "hot_news_report")
    write_tsv_report(rows, out_path,
                     ["day", "url", "title", "sentiment", "visits", "stock"],
                     ["day", "rank", "stock"], single_file=True)
    return rows


def stock_daily_attention(spark: SparkSession, folder: str) -> DataFrame:
    return R.stock_daily_attention(daily_totals(spark, folder), stock_catalog(spark, folder))


def uncatalogued_urls(spark: SparkSession, folder: str) -> DataFrame:
    return R.uncatalogued_urls(daily_totals(spark, folder), catalog(spark, folder))


def catalog_url_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return R.catalog_url_conflicts(catalog(spark, folder))


def stock_news_volume(spark: SparkSession, folder: str) -> DataFrame:
    return R.stock_news_volume(stock_catalog(spark, folder))


# -- the same results as SQL (DuckDB) over the raw tables ---------------------

VISIT_CHECKS_SQL = r"""
split AS (
  SELECT file, line_no, line, string_split(line, ',') AS parts FROM visit_log
), fielded AS (
  SELECT *, parts[1] AS stamp, parts[2] AS rest, string_split(parts[2], chr(9)) AS fields
  FROM split
), checked AS (
  SELECT file, line_no, line,
    CASE WHEN line = '' THEN 'empty'
         WHEN len(parts) <> 2 THEN 'comma_count'
         WHEN length(stamp) <= 10 THEN 'short_timestamp'
         WHEN NOT (regexp_full_match(substr(stamp, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_cast(substr(stamp, 1, 10) AS DATE) IS NOT NULL) THEN 'bad_day'
         WHEN len(fields) <> 2 THEN 'tab_count'
         WHEN NOT (regexp_full_match(fields[2], '[+-]?[0-9]+')
                   AND try_cast(fields[2] AS INTEGER) IS NOT NULL) THEN 'bad_count'
    END AS reason,
    stamp, fields
  FROM fielded
), valid AS (
  SELECT file, line_no, CAST(substr(stamp, 1, 10) AS DATE) AS day, fields[1] AS url,
         CAST(fields[2] AS INTEGER)::BIGINT AS visits
  FROM checked WHERE reason IS NULL
), daily AS (
  SELECT day, url, sum(visits)::BIGINT AS visits FROM valid GROUP BY day, url
)"""

STOCK_NEWS_SQL_CTE = r"""
stock_news AS (
  SELECT * FROM (
    SELECT news_id, url, title, stocks, sentiment, news_time,
           list_sort(list_distinct(list_filter(
             list_transform(string_split(coalesce(stocks, ''), ','),
                            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
             lambda x: x <> ''))) AS codes
    FROM news_info WHERE type = 0) s
  WHERE len(codes) > 0
)"""

TOP_NEWS_SQL_CTE = r"""
joined AS (
  SELECT d.day, s.news_id, d.url, s.title, s.sentiment, s.stocks, d.visits, s.codes
  FROM daily d JOIN stock_news s ON d.url = s.url
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY visits DESC, url, news_id)
                 AS INTEGER) AS rank
  FROM joined
), top AS (SELECT * FROM ranked WHERE rank <= 10)"""

READ_NEWS_CATALOG_SQL = "SELECT * FROM news_info"

STOCK_NEWS_SQL = ("WITH " + STOCK_NEWS_SQL_CTE +
                  " SELECT news_id, url, title, stocks, sentiment, news_time, codes FROM stock_news")

PARSE_VISIT_LOG_SQL = "WITH " + VISIT_CHECKS_SQL + " SELECT file, line_no, day, url, visits FROM valid"

REJECTED_VISIT_LINES_SQL = ("WITH " + VISIT_CHECKS_SQL +
                            " SELECT file, line_no, line, reason FROM checked WHERE reason IS NOT NULL")

DAILY_VISITS_SQL = "WITH " + VISIT_CHECKS_SQL + " SELECT day, url, visits FROM daily"

NEWS_VISITS_SQL = ("WITH " + VISIT_CHECKS_SQL + "," + STOCK_NEWS_SQL_CTE + "," + TOP_NEWS_SQL_CTE +
                   " SELECT day, news_id, url, title, sentiment, stocks, visits FROM joined")

DAILY_TOP_NEWS_SQL = ("WITH " + VISIT_CHECKS_SQL + "," + STOCK_NEWS_SQL_CTE + "," + TOP_NEWS_SQL_CTE +
                      " SELECT day, rank, news_id, url, title, sentiment, stocks, visits FROM top")

NEWS_BY_STOCK_SQL = ("WITH " + VISIT_CHECKS_SQL + "," + STOCK_NEWS_SQL_CTE + "," + TOP_NEWS_SQL_CTE +
                     " SELECT day, rank, news_id, url, title, sentiment, visits, unnest(codes) AS stock"
                     " FROM top")

HOT_NEWS_REPORT_SQL = NEWS_BY_STOCK_SQL

STOCK_DAILY_ATTENTION_SQL = ("WITH " + VISIT_CHECKS_SQL + "," + STOCK_NEWS_SQL_CTE + r""",
url_codes AS (SELECT DISTINCT url, unnest(codes) AS stock FROM stock_news)
SELECT d.day, u.stock, count(*)::BIGINT AS articles, sum(d.visits)::BIGINT AS visits
FROM daily d JOIN url_codes u ON d.url = u.url GROUP BY d.day, u.stock""")

UNCATALOGUED_URLS_SQL = ("WITH " + VISIT_CHECKS_SQL + r"""
SELECT day, url, visits FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM news_info n WHERE n.url = d.url)""")

CATALOG_URL_CONFLICTS_SQL = r"""
SELECT url, count(*)::BIGINT AS n_rows, list_sort(list(news_id)) AS news_ids,
       min(news_time) AS first_time, max(news_time) AS last_time
FROM news_info GROUP BY url HAVING count(*) >= 2"""

STOCK_NEWS_VOLUME_SQL = ("WITH " + STOCK_NEWS_SQL_CTE + r""",
rows AS (
  SELECT DATE '1970-01-01' + CAST(floor(news_time / 86400000) AS INTEGER) AS day,
         url, news_id, sentiment, unnest(codes) AS stock FROM stock_news
), per_url AS (
  SELECT day, stock, url, arg_min_null(sentiment, news_id) AS sentiment
  FROM rows GROUP BY day, stock, url
)
SELECT day, stock, count(*)::BIGINT AS articles,
       count(*) FILTER (WHERE sentiment = 1)::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = -1)::BIGINT AS negative
FROM per_url GROUP BY day, stock""")


# -- approximate and incremental jobs ----------------------------------------------

def approx_daily_distinct_urls(spark: SparkSession, folder: str) -> DataFrame:
    from newslens.operators.approx import approx_daily_distinct_urls as hll
    return hll(valid_visits(spark, folder))


def approx_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    from newslens.operators.approx import approx_top_urls as heavy
    return heavy(valid_visits(spark, folder))


def approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from newslens.operators.approx import approx_visit_quantiles as quant
    return quant(daily_totals(spark, folder))


def daily_visits_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add each arrival day's log rows once to a persistent table of daily totals."""
    from newslens.streaming.merge import merge_daily_visits
    target = target or work_dir(spark, "daily_visits_merge")
    return merge_daily_visits(spark, read_table(spark, folder, "visit_log"), target)


APPROX_DAILY_DISTINCT_URLS_SQL = ("WITH " + VISIT_CHECKS_SQL +
                                  " SELECT day, count(DISTINCT url)::DOUBLE AS distinct_urls"
                                  " FROM valid GROUP BY day")

DAILY_VISITS_MERGE_SQL = DAILY_VISITS_SQL
DAILY_VISITS_STREAM_SQL = DAILY_VISITS_SQL
HOT_NEWS_STREAM_SQL = NEWS_BY_STOCK_SQL
