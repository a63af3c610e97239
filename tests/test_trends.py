"""Hot words, words that mark a tone, and surging stocks."""

import datetime as dt

import pytest

from newslens.operators import trends as T
from newslens.plans import sentiment, trends
from tests.helpers import assert_same, data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(trends.daily_hot_words, trends.DAILY_HOT_WORDS_SQL),
                                     (trends.new_sentiment_words, trends.NEW_SENTIMENT_WORDS_SQL)])
def test_words_match_sql(spark, sf, job, sql):
    assert_same(job(spark, data_dir(sf)), duck(data_dir(sf)), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_alerts_match_sql_and_reader_sentiment(spark, sf):
    rows = trends.stock_attention_alerts(spark, data_dir(sf))
    assert_same(rows.drop("label"), duck(data_dir(sf)), trends.STOCK_SURGES_SQL)
    tones = {(r.day, r.stock): r.label for r in sentiment.stock_reader_sentiment(spark, data_dir(sf)).collect()}
    assert all(r.label == tones[r.day, r.stock] for r in rows.collect())


def _day(n):
    return dt.date(2026, 3, n)


def test_hot_words_need_a_week_before_and_a_higher_share(spark):
    rows = [(_day(1), ["涨", "跌"])] * 4 + [(_day(3), ["涨", "新", "新"])] * 3 + [(_day(20), ["新"])] * 3
    got = T.daily_hot_words(spark.createDataFrame(rows, "day date, tokens array<string>")).collect()
    # The first day and the one after a long gap have nothing to compare with; a word in all articles isn't hot.
    assert [(r.day, r.rank, r.word, r.articles, r.share, r.usual) for r in got] == [(_day(3), 1, "新", 3, 1.0, 0.0)]


def test_swapping_good_and_bad_turns_the_sign(spark):
    rows = [(True, ["喜", "常"])] * 12 + [(False, ["常", "忧"])] * 17 + [(True, ["已"])] * 11
    known = spark.createDataFrame([("已",)], "word string")

    def scores(rows):
        return {r.word: (r.list, r.score) for r in T.telling_words(
            spark.createDataFrame(rows, "is_good boolean, tokens array<string>"), known).collect()}

    there, back = scores(rows), scores([(not g, t) for g, t in rows])
    assert {w: s[0] for w, s in there.items()} == {"喜": "pos", "忧": "neg", "常": "neg"}
    assert {w: -s[1] for w, s in there.items()} == {w: s[1] for w, s in back.items()}


def test_missing_days_count_as_no_visits(spark):
    rows = [(_day(1), "a", 70), (_day(5), "a", 50), (_day(5), "b", 3), (_day(6), "b", -7), (_day(7), "b", 9)]
    got = {(r.day, r.stock): (r.rank, r.usual) for r in T.attention_alerts(
        spark.createDataFrame(rows, "day date, stock string, visits long")).collect()}
    assert got == {(_day(1), "a"): (1, 0.0), (_day(5), "a"): (1, 10.0), (_day(5), "b"): (2, 0.0), (_day(7), "b"): (1, 0.0)}
