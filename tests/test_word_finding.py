"""Words found by the automaton, against plain searches."""

import random
import re

from newslens.functions.segment import WordFinder
from newslens.operators.matching import contained_words
from newslens.operators.text import clause_array
from newslens.plans import sentiment as P
from newslens.plans import text as TP
from newslens.sources.corpus import read_token_corpus
from newslens.sources.logs import read_log_lines
from tests.helpers import data_dir, duck, rows_of_duck, rows_of_spark


def test_cuts_take_the_longest_word_at_each_place():
    for seed in range(2000):
        draw = random.Random(seed)
        words = {"".join(draw.choices("ab漢", k=draw.randrange(1, 6))): n + 1 for n in range(draw.randrange(9))}
        text, want, at = "".join(draw.choices("ab漢😀", k=30)), [], 0
        while at < len(text):
            word = max((w for w in words if text.startswith(w, at)), key=len, default=text[at])
            want.append((word, words.get(word, 0)))
            at += len(word)
        assert list(zip(*WordFinder(words).cut(text))) == want


def test_contained_words_agree_with_the_join(spark):
    texts = spark.createDataFrame([(1, "xabcx"), (2, ""), (3, None), (4, "zzz"), (5, "bcbc")], "id int, text string")
    words = spark.createDataFrame([("ab", "T"), ("bc", "T"), ("bc", "U"), ("q", "T")], "word string, tag string")
    want = [(1, [("ab", "T"), ("bc", "T"), ("bc", "U")]), (2, []), (3, None), (4, []), (5, [("bc", "T"), ("bc", "U")])]
    for most in (100, 1):
        got = contained_words(texts, ["id"], "text", words, "tag", most).collect()
        assert sorted((r.id, None if r.hits is None else [tuple(h) for h in r.hits]) for r in got) == want


def test_segmented_corpus_is_read_back(spark, tmp_path):
    folder = data_dir("odd")
    table = {r.news_id: r for r in P.segmented_news_corpus(spark, folder, str(tmp_path)).collect()}
    lines = spark.read.option("lineSep", "\n").text(f"{tmp_path}/lines").withColumnRenamed("value", "line")
    back = {r.news_id: r.tokens for r in read_token_corpus(lines).collect()}
    assert back == {i: r.tokens for i, r in table.items() if r.tokens} and back
    news = spark.read.parquet(f"{folder}/news_info.parquet").where("content is not null").collect()
    assert set(table) == {r.news_id for r in news} and all(table[r.news_id].title == r.title for r in news)
    word = next(r.content[:8] for r in news if re.match("[^,，。\t\r\n]{8}", r.content))
    own = spark.createDataFrame([(word,)], "word string")
    assert word in {t for r in P.segmented_news_corpus(spark, folder, user_words=own).collect() for t in r.tokens}


def test_stock_connections_match_sql(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    for name, table in {"sentence_mentions": P.sentence_mentions(spark, folder), "gazetteer": TP.gazetteer(spark, folder),
                        "aliases": TP.aliases(spark, folder)}.items():
        con.register(name, table.toArrow())
    got = rows_of_spark(P.stock_connections(spark, folder))
    assert got == rows_of_duck(con, P.STOCK_CONNECTIONS_SQL) and got


def test_long_runs_of_delimiters_are_cut_quickly(spark):
    rows = spark.createDataFrame([("a" + "\n" * 300_000 + "b,\n",)], "text string")
    assert rows.selectExpr("text").select(clause_array("text").alias("c")).selectExpr("size(c)").first()[0] == 300_001


def test_ids_beyond_64_bits_are_dropped(spark):
    lines = spark.createDataFrame([("9" * 30 + "\td\tt\ta,b",), ("7\td\tt\ta,b",)], "line string")
    assert [tuple(r) for r in read_token_corpus(lines).collect()] == [(7, ["a", "b"])]


def test_carriage_returns_stay_in_log_lines(spark, tmp_path):
    (tmp_path / "x.log").write_bytes(b"2026-03-02 10:00:00,u\t5\r\nlast")
    assert sorted(r.line for r in read_log_lines(spark, str(tmp_path)).collect()) == ["2026-03-02 10:00:00,u\t5\r", "last"]
