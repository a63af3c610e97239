import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslens.operators import readership as R
from newslens.plans import readership as P
from newslens.sources.logs import classify_visit_lines, parse_visit_log

from .helpers import assert_same, data_dir, duck

CASES = [
    (P.read_news_catalog, P.READ_NEWS_CATALOG_SQL),
    (P.stock_news, P.STOCK_NEWS_SQL),
    (P.parse_visit_log_job, P.PARSE_VISIT_LOG_SQL),
    (P.rejected_visit_lines, P.REJECTED_VISIT_LINES_SQL),
    (P.daily_visits, P.DAILY_VISITS_SQL),
    (P.news_visits, P.NEWS_VISITS_SQL),
    (P.daily_top_news, P.DAILY_TOP_NEWS_SQL),
    (P.news_by_stock, P.NEWS_BY_STOCK_SQL),
    (P.hot_news_report, P.HOT_NEWS_REPORT_SQL),
    (P.stock_daily_attention, P.STOCK_DAILY_ATTENTION_SQL),
    (P.uncatalogued_urls, P.UNCATALOGUED_URLS_SQL),
    (P.catalog_url_conflicts, P.CATALOG_URL_CONFLICTS_SQL),
    (P.stock_news_volume, P.STOCK_NEWS_VOLUME_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


def _lines(spark, lines):
    return spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)],
                                 "file string, line_no long, line string")


def test_parse_sums_and_drops(spark):
    lines = _lines(spark, ["2024-01-01 08:00,u1\t2", "2024-01-01 09:00,u1\t3", "",
                           "2024-01-01,u1\t2", "2024-01-01 08:00,a,b\t1", "2024-01-01 08:00,u1 2",
                           "2024-01-01 08:00,u1\tx", "2024-02-30 08:00,u1\t1",
                           "2024-01-01 08:00,u1\t2\r", "2024-01-01 08:00,u1\t99999999999"])
    got = R.daily_visits(parse_visit_log(lines)).collect()
    assert [(r.day, r.url, r.visits) for r in got] == [(dt.date(2024, 1, 1), "u1", 5)]
    reasons = [r.reason for r in classify_visit_lines(lines).orderBy("line_no").collect()]
    assert reasons == [None, None, "empty", "short_timestamp", "comma_count", "tab_count",
                       "bad_count", "bad_day", "bad_count", "bad_count"]


def test_top_k_cut_after_join_and_explode(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), f"u{i:02d}", 100 + i) for i in range(12)]
        + [(dt.date(2024, 1, 1), "busy", 10_000)], "day date, url string, visits long")
    news = spark.createDataFrame(
        [(i, f"u{i:02d}", "t", "000001,000002" if i == 11 else "000003", 1, 0, 0)
         for i in range(12)],
        "news_id long, url string, title string, stocks string, sentiment int, type int, "
        "news_time long")
    top = R.daily_top_news(R.news_visits(daily, R.stock_news(news)))
    rows = top.collect()
    assert len(rows) == 10 and all(r.url != "busy" for r in rows)
    assert {r.rank for r in rows} == set(range(1, 11)) and rows[0].url == "u11"
    by_stock = R.news_by_stock(top).filter(F.col("url") == "u11").collect()
    assert sorted((r.stock, r.visits) for r in by_stock) == [("000001", 111), ("000002", 111)]
