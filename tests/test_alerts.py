"""Hourly alerts from landed log files."""

import datetime as dt

from newslens.session import work_dir
from newslens.streaming import alerts as A


def test_late_lines_add_and_withdraw_alerts(spark):
    base = work_dir(spark, "alerts_test")
    news = spark.createDataFrame([(2, "u", "later"), (1, "u", "first"), (3, "v", None)], "news_id long, url string, title string")

    def run(*lines):
        rows = [("f", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file string, line_no long, line string").write.mode("append").parquet(f"{base}/in")
        A.run_breaking_news_stream(spark, f"{base}/in", news, f"{base}/checkpoint", f"{base}/changes", f"{base}/alerts", 10)
        return sorted(tuple(r)[:6] for r in A.read_alerts(spark, f"{base}/alerts").collect())

    monday, tuesday = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert run("not a line", "2026-03-02 25:00:00,u\t90") == []
    # Unlisted urls and hours of less than ten visits give no alert.
    assert run("2026-03-03 00:10:00,u\t7", "2026-03-03 00:50:00,u\t5", "2026-03-03 01:00:00,v\t9",
               "2026-03-03 01:00:00,w\t99") == [(tuesday, 0, "u", 12, 0.0, 1)]
    # A late line of the day before shows that the article was read all along.
    assert run("2026-03-02 00:00:00,u\t72") == [(monday, 0, "u", 72, 0.0, 1)]
    assert run("2026-03-03 00:59:59,u\t3") == [(monday, 0, "u", 72, 0.0, 1), (tuesday, 0, "u", 15, 3.0, 1)]
