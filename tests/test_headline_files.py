"""Headlines that come from text files, one event per file."""

from pyspark.sql import functions as F

from newslens.plans import ranking as P
from newslens.sources.corpus import read_title_files
from newslens.sources.tables import read_table
from tests.helpers import data_dir


def test_lines_of_files(spark, tmp_path):
    for name, text in {"7.txt": "a,b\n\nc\n", "8.txt": "", "9.txt": "d,e\r\nf"}.items():
        (tmp_path / name).write_bytes(text.encode())
    got = sorted(tuple(r) for r in read_title_files(spark, str(tmp_path)).collect())
    assert got == [(7, 1, "a,b"), (7, 2, ""), (7, 3, "c"), (9, 1, "d,e"), (9, 2, "f")]


def test_files_give_the_same_headlines_as_the_table(spark, tmp_path):
    folder = data_dir("sf0.001")
    titles = read_table(spark, folder, "event_titles").dropDuplicates(["event_id", "news_id"]).toPandas()
    for event, rows in titles.sort_values("news_id").groupby("event_id"):
        (tmp_path / f"{event}.txt").write_text("".join(f"{t}\n" for t in rows["tokens"]))
    chosen = ["group_id", "rank", "sent_idx", "tokens", F.round("score", 6)]
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(P.key_sentences(spark, folder, titles_path=str(tmp_path)).select(*chosen)) == rows(P.key_sentences(spark, folder).select(*chosen))
    report = ["day", "rank", "event_id", "visits", "articles", "headline"]
    from_files = rows(P.hot_events_report(spark, folder, titles_path=str(tmp_path)).select(*report))
    assert from_files and from_files == rows(P.hot_events_report(spark, folder).select(*report))
