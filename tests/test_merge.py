"""The table of daily totals that grows by deltas, and streams without valid lines."""

from pyspark.sql import functions as F

from newslens.sources.tables import read_table
from newslens.streaming import visits as V
from newslens.streaming.merge import merge_daily_visits, read_daily_visits
from tests.helpers import data_dir


def lines(spark, *rows):
    return spark.createDataFrame([(f"tele/{day}/a.log", i, line) for i, (day, line) in enumerate(rows)], V.LOG_SCHEMA)


def totals(df):
    return sorted((str(r.day), r.url, r.visits) for r in df.collect())


def test_batches_add_up_once(spark, tmp_path):
    target, one, two = str(tmp_path / "table"), "2026-03-02 10:00:00,u\t5", "2026-03-02 11:00:00,u\t2"
    assert totals(merge_daily_visits(spark, lines(spark, ("2026-03-01", "bad")), target)) == []
    first = lines(spark, ("2026-03-02", one))
    assert totals(merge_daily_visits(spark, first, target)) == [("2026-03-02", "u", 5)]
    # A delta that was written but never committed doesn't count.
    spark.createDataFrame([(None, "lost", 9)], "day date, url string, visits long").write.parquet(f"{target}/deltas/delta=lost")
    both = first.unionByName(lines(spark, ("2026-03-03", two)))
    for _ in range(2):
        assert totals(merge_daily_visits(spark, both, target)) == [("2026-03-02", "u", 7)]
    # Each arrival writes only its own sums, until their number is up.
    for day in (4, 5, 6):
        merge_daily_visits(spark, lines(spark, (f"2026-03-0{day}", one)), target, compact_after=4)
    assert totals(read_daily_visits(spark, target)) == [("2026-03-02", "u", 22)]
    assert [c.replaces for c in spark.read.parquet(f"{target}/commits").orderBy("version").collect()] == [False] * 5 + [True, False]


def test_streams_begin_without_valid_lines(spark, tmp_path):
    landing, rest = str(tmp_path / "landing"), [str(tmp_path / n) for n in ("checkpoint", "changes", "report")]
    lines(spark, ("2026-03-01", "bad")).write.parquet(landing)
    V.run_hot_news_stream(spark, landing, read_table(spark, data_dir("sf0.001"), "news_info"), *rest)
    assert V.latest_totals(spark, rest[1]).count() == 0 and V.read_report(spark, rest[2]).count() == 0


def test_report_reads_only_days_that_change(spark, tmp_path):
    landing, rest = str(tmp_path / "landing"), [str(tmp_path / n) for n in ("checkpoint", "changes", "report")]
    news = spark.createDataFrame([(1, "u", "t", 0, "600000", 1), (2, "v", "t", 0, "600000", 1)],
                                 "news_id long, url string, title string, type int, stocks string, sentiment int").withColumn("news_time", F.current_timestamp())
    run = lambda *rows: (lines(spark, *rows).write.mode("append").parquet(landing),
                         V.run_hot_news_stream(spark, landing, news, *rest, files_per_trigger=100))
    report = lambda: sorted((str(r.day), r["rank"], r.url, r.visits) for r in V.read_report(spark, rest[2]).collect())
    run(("2026-03-01", "2026-03-01 10:00:00,u\t5"), ("2026-03-02", "2026-03-02 10:00:00,u\t5"), ("2026-03-02", "2026-03-02 10:00:00,v\t4"))
    # A batch that read the first day again would fail on this file.
    (tmp_path / "changes" / "day=2026-03-01" / "batch_id=0" / "part-broken.parquet").write_text("no table")
    run(("2026-03-03", "2026-03-02 23:00:00,v\t3"))
    assert report() == [("2026-03-01", 1, "u", 5), ("2026-03-02", 1, "v", 7), ("2026-03-02", 2, "u", 5)]
