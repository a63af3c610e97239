"""Jobs that combine visits, events and sentiment, and the estimates behind them."""

import datetime as dt
import os

from pyspark.sql import functions as F

from newslens.operators import approx, similarity
from newslens.plans import ranking, readership, sentiment
from tests.helpers import data_dir

DAY = dt.date(2026, 3, 2)


def test_top_urls_fill_every_rank(spark):
    equal = [(DAY, f"u{i:04d}", 1) for i in range(6000)]
    few = [(dt.date(2026, 3, 3), u, n) for u, n in [("a", 5), ("b", 0), ("c", -2), ("d", 3), ("d", -3)]]
    rows = approx.approx_top_urls(spark.createDataFrame(equal + few, "day date, url string, visits long")).collect()
    first = [r for r in rows if r.day == DAY]
    assert sorted(r["rank"] for r in first) == list(range(1, 11)) and all(abs(r.visits_est - 1) <= 6 for r in first)
    assert [(r.url, r.visits_est) for r in sorted(rows, key=lambda r: r["rank"]) if r.day != DAY] == [
        ("a", 5.0), ("b", 0.0), ("d", 0.0), ("c", -2.0)]


def test_next_pairs_without_shuffle_reuse(spark):
    ids = spark.range(0, 200_000).select((F.col("id") * F.col("id") + 7).alias("news_id"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        got = similarity.next_pairs(ids, "news_id")
        wrong = got.filter("right_id - left_id <> 2 * cast(round(sqrt(left_id - 7)) as long) + 1")
        assert got.count() == 199_999 and wrong.isEmpty()
    spark.conf.unset("spark.sql.exchange.reuse")


def test_visit_logs_load_from_text_files(spark, tmp_path):
    # Log lines made up for the test.
    (tmp_path / "a.log").write_text("2026-03-02 10:00:00,http://x/1\t3\nbad\n2026-03-03 10:00:00,http://x/1\t-1\n")
    (tmp_path / "b.log").write_text("\n")
    out = str(tmp_path / "out")
    got = {os.path.basename(r.file): tuple(r)[1:] for r in
           readership.load_visit_logs(spark, "", out, logs=f"{tmp_path}/*.log").collect()}
    assert got == {"a.log": (3, 2, 1, 2, DAY, dt.date(2026, 3, 3)), "b.log": (1, 0, 1, 0, None, None)}
    assert spark.read.parquet(f"{out}/visits").filter(F.col("day") == DAY).select("url", "visits").collect() == [("http://x/1", 3)]
    assert {r.reason for r in spark.read.parquet(f"{out}/rejected").collect()} == {"comma_count", "empty"}


def test_reader_sentiment_adds_up_to_attention(spark):
    folder = data_dir("sf0.001")
    tones = sentiment.stock_reader_sentiment(spark, folder)
    both = tones.join(readership.stock_daily_attention(spark, folder), ["day", "stock"], "full")
    assert both.filter("not (pos_visits + neg_visits + other_visits <=> visits)").isEmpty()
    assert tones.filter("pos_visits > neg_visits and not label <=> 'pos'").isEmpty()


def test_hot_events_match_plain_sums(spark):
    folder = data_dir("sf0.001")
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").toPandas()
    titles, news = table("event_titles")[["event_id", "news_id"]].drop_duplicates(), table("news_info")[["news_id", "url"]]
    urls = titles.merge(news, on="news_id")[["event_id", "url"]].drop_duplicates()
    sums = (readership.daily_visits(spark, folder).toPandas().merge(urls, on="url")
            .groupby(["day", "event_id"]).visits.agg(["sum", "count"]).reset_index()
            .sort_values(["day", "sum", "event_id"], ascending=[True, False, True]).groupby("day").head(10))
    got = ranking.hot_events_report(spark, folder).orderBy("day", "rank").toPandas()
    assert got[["day", "event_id", "visits", "articles"]].values.tolist() == sums.values.tolist()
    assert got.headline_id.notna().all()
