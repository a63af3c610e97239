"""Jobs that report what stands out: hot words, surging stocks, and words that mark a tone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.strings import utc_day
from newslens.operators import trends as T
from newslens.plans import readership as RP
from newslens.plans import sentiment as SP
from newslens.plans import text as TP
from newslens.plans.similarity import articles
from newslens.session import stored
from newslens.sources.tables import read_table


def _saved_articles(spark: SparkSession, folder: str, facts: DataFrame) -> DataFrame:
    """Articles that have ``facts``, written once: words and totals are counted in separate passes."""
    return stored(articles(spark, folder).join(facts, "news_id").drop("news_id"), "articles")


def daily_hot_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each day that its news uses far more than the week before."""
    days = read_table(spark, folder, "news_info").select("news_id", utc_day("news_time").alias("day"))
    return T.daily_hot_words(_saved_articles(spark, folder, days))


def new_sentiment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for the sentiment lists: unlisted words that editors' good or bad news prefers."""
    toned = (read_table(spark, folder, "news_info").where(F.col("sentiment").isin(1, -1))
             .select("news_id", (F.col("sentiment") == 1).alias("is_good")))
    return T.telling_words(_saved_articles(spark, folder, toned), TP.lexicon(spark, folder))


def stock_attention_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten stocks with the greatest surge of visits, the tone of what was read, and the top article.

    Only articles behind an alert are scored.
    """
    visited = stored(RP.daily_totals(spark, folder).join(SP.listed_articles(spark, folder), "url"), "visited")
    alerts = stored(T.attention_alerts(visited.groupBy("day", "stock").agg(F.sum("visits").alias("visits"))), "alerts")
    read = visited.join(alerts.select("day", "stock"), ["day", "stock"])
    docs = TP.docs(spark, folder).join(read.select("doc_id").distinct(), "doc_id", "left_semi")
    tones = SP.visits_by_tone(read, SP.passage_labels(spark, folder, docs=docs)).select("day", "stock", "label")
    top = read.groupBy("day", "stock").agg(
        F.min_by("doc_id", F.struct(-F.col("visits"), F.col("url"))).alias("news_id"))
    titles = read_table(spark, folder, "news_info").select("news_id", "title")
    return (alerts.join(tones, ["day", "stock"]).join(top, ["day", "stock"]).join(titles, "news_id")
            .select("day", "rank", "stock", "visits", "usual", "surge", "label", "news_id", "title"))


# -- the same results as SQL (DuckDB) ---------------------------------------------

ARTICLE_WORDS_SQL = TP.TOKEN_CORPUS_SQL_CTE + r""",
single AS (
  SELECT news_id, any_value(tokens) AS tokens FROM (SELECT DISTINCT news_id, tokens FROM corpus)
  GROUP BY news_id HAVING count(*) = 1
), words AS (
  SELECT DISTINCT news_id, word FROM (SELECT news_id, unnest(tokens) AS word FROM single)
  WHERE word <> '' AND NOT regexp_full_match(word, '[a-zA-Z.'' ]+') AND NOT regexp_matches(word, '[0-9]')
)"""

DAILY_HOT_WORDS_SQL = "WITH " + ARTICLE_WORDS_SQL + r""",
dated AS (
  SELECT news_id, DATE '1970-01-01' + CAST(floor(news_time / 86400000) AS INTEGER) AS day
  FROM single JOIN news_info USING (news_id)
), n AS (SELECT day, count(*) AS n FROM dated GROUP BY day),
m AS (
  SELECT n.day, any_value(n.n) AS n, sum(e.n) AS m
  FROM n JOIN n e ON e.day BETWEEN n.day - 7 AND n.day - 1 GROUP BY n.day
), a AS (SELECT day, word, count(*) AS a FROM dated JOIN words USING (news_id) GROUP BY ALL),
ab AS (
  SELECT a.day, a.word, any_value(a.a) AS a, coalesce(sum(e.a), 0) AS b
  FROM a LEFT JOIN a e ON e.word = a.word AND e.day BETWEEN a.day - 7 AND a.day - 1
  WHERE a.a >= 3 GROUP BY a.day, a.word
), shares AS (
  SELECT *, a::DOUBLE / n AS share, b::DOUBLE / m AS usual, (a + b)::DOUBLE / (n + m) AS p FROM ab JOIN m USING (day)
), scored AS (
  SELECT *, (share - usual) / sqrt(p * (1 - p) * (1.0::DOUBLE / n + 1.0::DOUBLE / m)) AS score
  FROM shares WHERE share > usual
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, word) AS rank FROM scored
)
SELECT day, rank::INTEGER AS rank, word, a::BIGINT AS articles, share, usual, score FROM ranked WHERE rank <= 10"""

NEW_SENTIMENT_WORDS_SQL = "WITH " + ARTICLE_WORDS_SQL + r""",
toned AS (SELECT news_id, sentiment FROM single JOIN news_info USING (news_id) WHERE sentiment IN (1, -1)),
totals AS (SELECT count(*) FILTER (sentiment = 1) AS g, count(*) FILTER (sentiment = -1) AS b FROM toned),
listed AS (""" + TP.READ_LEXICON_SQL + r"""),
counts AS (
  SELECT word, count(*) FILTER (sentiment = 1) AS good, count(*) FILTER (sentiment = -1) AS bad
  FROM toned JOIN words USING (news_id) WHERE word NOT IN (SELECT word FROM listed) GROUP BY word HAVING count(*) >= 10
), odds AS (
  SELECT word, good, bad, good + 0.5::DOUBLE AS w, bad + 0.5::DOUBLE AS x,
         g - good + 0.5::DOUBLE AS y, b - bad + 0.5::DOUBLE AS z FROM counts, totals
), scored AS (SELECT *, ln(w * z / (x * y)) / sqrt(1 / w + 1 / x + 1 / y + 1 / z) AS score FROM odds)
SELECT word, CASE WHEN score > 0 THEN 'pos' ELSE 'neg' END AS list, good, bad, score FROM scored WHERE abs(score) >= 2"""

#: All columns of the alerts but the tone, for which there is no SQL.
STOCK_SURGES_SQL = "WITH " + RP.VISIT_CHECKS_SQL + "," + RP.STOCK_NEWS_SQL_CTE + r""",
listed AS (
  SELECT url, stock, min(news_id) AS news_id FROM (SELECT url, news_id, unnest(codes) AS stock FROM stock_news) GROUP BY ALL
), visited AS (SELECT * FROM daily JOIN listed USING (url)),
v AS (SELECT day, stock, sum(visits) AS visits FROM visited GROUP BY ALL),
u AS (
  SELECT v.day, v.stock, any_value(v.visits) AS visits, greatest(coalesce(sum(e.visits), 0) / 7.0::DOUBLE, 0) AS usual
  FROM v LEFT JOIN v e ON e.stock = v.stock AND e.day BETWEEN v.day - 7 AND v.day - 1 GROUP BY v.day, v.stock
), s AS (SELECT *, (visits - usual) / sqrt(usual + 1) AS surge FROM u),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(surge, 6) DESC, stock) AS rank FROM s WHERE surge > 0),
top AS (
  SELECT day, stock, news_id FROM visited
  QUALIFY row_number() OVER (PARTITION BY day, stock ORDER BY visits DESC, url) = 1
)
SELECT day, rank::INTEGER AS rank, stock, visits::BIGINT AS visits, usual, surge, news_id, title
FROM r JOIN top USING (day, stock) JOIN news_info USING (news_id) WHERE rank <= 10"""
