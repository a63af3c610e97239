"""Stock sentiment jobs: attribution of sentences to stocks, lexicon scoring,
per-document and corpus votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.strings import stock_code_list, utc_day
from newslens.functions.segment import load_dictionary, segmenter
from newslens.operators import sentiment as S
from newslens.operators.matching import contained_words
from newslens.operators.text import corpus_tokens
from newslens.plans import readership as RP
from newslens.plans import text as TP
from newslens.session import stored, work_dir
from newslens.sources.corpus import write_token_corpus
from newslens.sources.dictionaries import segmentation_dictionary
from newslens.sources.tables import read_table


def _segment(spark: SparkSession, folder: str):
    return S.sentiment_segmenter(TP.lexicon(spark, folder), TP.aliases(spark, folder))


def _mentions(spark: SparkSession, folder: str) -> DataFrame:
    return S.sentence_mentions(TP.docs(spark, folder), TP.aliases(spark, folder))


def passages(spark: SparkSession, folder: str, compat: bool = False, docs: DataFrame | None = None) -> DataFrame:
    al = TP.aliases(spark, folder)
    docs = TP.docs(spark, folder) if docs is None else docs
    return S.entity_passages(docs, S.sentence_mentions(docs, al), al, compat)


def passage_labels(spark: SparkSession, folder: str, compat: bool = False, docs: DataFrame | None = None) -> DataFrame:
    """``(doc_id, entity_id, label, passage)`` for every passage, of all articles or of ``docs``."""
    return S.text_sentiment(passages(spark, folder, compat, docs), ["doc_id", "entity_id"],
                            "passage", _segment(spark, folder), compat, keep=["passage"])


# -- queries -----------------------------------------------------------------

def segment_words(spark: SparkSession, folder: str) -> DataFrame:
    words = segmentation_dictionary(TP.lexicon(spark, folder), TP.aliases(spark, folder))
    seg = segmenter(load_dictionary(words))
    return S.segment_words(TP.docs(spark, folder), ["doc_id"], "text", seg)


def segmented_news_corpus(spark: SparkSession, folder: str, out_path: str | None = None,
                          user_words: DataFrame | None = None) -> DataFrame:
    """Cut all articles into words, as the corpus that vector training and similarity read.

    Words are those of the sentiment lists and stock aliases, and ``user_words`` (a
    ``word`` column; by default the gazetteer and all words with a vector). Writes the
    corpus as text lines to ``<out_path>/lines`` and as a table to ``<out_path>/table``,
    and returns the table.
    """
    if user_words is None:
        user_words = TP.gazetteer(spark, folder).select("word").unionByName(TP.word_vectors(spark, folder).select("word"))
    words = segmentation_dictionary(TP.lexicon(spark, folder), TP.aliases(spark, folder)).unionByName(user_words.select("word"))
    cut = segmenter(load_dictionary(words.distinct()))(F.array("content"))
    out_path = out_path or work_dir(spark, "segmented_news_corpus")
    (read_table(spark, folder, "news_info").filter(F.col("content").isNotNull())
     .select("news_id", utc_day("news_time").alias("day"), "title", corpus_tokens(F.get(cut["tokens"], 0)).alias("tokens"))
     .write.mode("overwrite").parquet(f"{out_path}/table"))
    corpus = spark.read.parquet(f"{out_path}/table")
    write_token_corpus(corpus, f"{out_path}/lines")
    return corpus


def stock_connections(spark: SparkSession, folder: str) -> DataFrame:
    """People, places, organisations and other stocks named in the same sentences as each stock.

    ``lift`` compares the sentences that name both with what chance would give: above 1,
    the two are connected.
    """
    aliases = TP.aliases(spark, folder)
    words = TP.gazetteer(spark, folder).join(aliases.select(F.col("alias").alias("word")), "word", "left_anti")
    named = contained_words(_mentions(spark, folder), ["doc_id", "sent_idx"], "sentence", words, "tag")
    stocks = F.transform("entities", lambda s: F.struct(s.alias("entity"), F.lit("STOCK").alias("tag")))
    others = F.transform("hits", lambda h: F.struct(h["word"].alias("entity"), h["value"].alias("tag")))
    rows = stored(named.select("doc_id", "entities", F.concat(stocks, others).alias("all")), "named")
    alone = rows.select(F.explode("all").alias("e")).groupBy("e.tag", "e.entity").agg(F.count("*").alias("n"))
    pairs = (rows.select("doc_id", F.explode("entities").alias("stock"), "all").select("doc_id", "stock", F.explode("all").alias("e"))
             .where("e.tag <> 'STOCK' or e.entity <> stock").groupBy("stock", "e.tag", "e.entity")
             .agg(F.count("*").alias("sentences"), F.countDistinct("doc_id").alias("articles")))
    of_stock = alone.where("tag = 'STOCK'").select(F.col("entity").alias("stock"), F.col("n").alias("s"))
    lift = F.col("sentences").cast("double") * F.lit(rows.count()) / (F.col("s") * F.col("n"))
    return (pairs.join(of_stock, "stock").join(alone, ["tag", "entity"])
            .select("stock", "tag", "entity", "sentences", "articles", lift.alias("lift")))


def sentence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return _mentions(spark, folder).select("doc_id", "sent_idx", "sentence", "aliases",
                                           "entities", "is_anchor")


def attribute_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return S.attribute_sentences(_mentions(spark, folder))


def merge_entity_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return S.merge_entity_sentences(S.attribute_sentences(_mentions(spark, folder)))


def entity_passages(spark: SparkSession, folder: str) -> DataFrame:
    return passages(spark, folder)


def negation_scope(spark: SparkSession, folder: str) -> DataFrame:
    return S.negation_scope(TP.docs(spark, folder), ["doc_id"], "text", _segment(spark, folder))


def clause_polarity(spark: SparkSession, folder: str) -> DataFrame:
    return S.clause_polarity(TP.docs(spark, folder), ["doc_id"], "text", _segment(spark, folder))


def text_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return S.text_sentiment(TP.docs(spark, folder), ["doc_id"], "text", _segment(spark, folder))


def titled_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    news = read_table(spark, folder, "news_info").filter(F.col("content").isNotNull())
    docs = news.select(F.col("news_id").alias("doc_id"), "title", F.col("content").alias("text"))
    return S.titled_sentiment(docs, _segment(spark, folder))


def doc_entity_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return passage_labels(spark, folder).select("doc_id", "entity_id", "label", "passage")


def entity_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return S.entity_sentiment(passage_labels(spark, folder)).select(
        "entity_id", "n_pos", "n_neg", "label")


def entity_sentiment_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The per-stock vote in legacy mode: the opening stretch takes the second
    anchor's stocks, a sentence naming a stock by code and name counts twice,
    and a clause-opening negator is ignored."""
    return S.entity_sentiment(passage_labels(spark, folder, compat=True)).select(
        "entity_id", "n_pos", "n_neg", "label")


def stock_sentiment_report(spark: SparkSession, folder: str, out_path: str | None = None,
                           with_text: bool = True) -> DataFrame:
    """The whole sentiment job; writes and returns the per-stock report.

    ``passages`` concatenates all of a stock's passages (ordered by document),
    so one value grows with the stock's coverage; ``with_text=False`` leaves it
    out for corpus-scale runs, where the per-passage labels are the output.
    """
    labels = passage_labels(spark, folder)
    votes = S.entity_sentiment(labels)
    out = votes.select("entity_id", "label", "n_pos", "n_neg")
    if with_text:
        parts = F.array_sort(F.collect_list(F.struct("doc_id", "passage")))
        text = labels.groupBy("entity_id").agg(
            F.array_join(F.transform(parts, lambda x: x["passage"]), "\t").alias("passages"))
        out = out.join(text, out["entity_id"].eqNullSafe(text["entity_id"]), "left") \
                 .select(out["entity_id"], "label", "n_pos", "n_neg", "passages")
    out_path = out_path or work_dir(spark, "stock_sentiment_report")
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def stock_passage_table(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write and return the text behind the votes: one row per stock and article, with its label."""
    out_path = out_path or work_dir(spark, "stock_passage_table")
    (passage_labels(spark, folder).select("entity_id", "doc_id", "passage", "label")
     .write.mode("overwrite").parquet(out_path))
    return spark.read.parquet(out_path)


def listed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """For each url and stock it lists, the article that speaks for it: that with the smallest id."""
    return (RP.stock_catalog(spark, folder).select("url", "news_id", F.explode("codes").alias("stock"))
            .groupBy("url", "stock").agg(F.min("news_id").alias("doc_id")))


def visits_by_tone(visited: DataFrame, labels: DataFrame) -> DataFrame:
    """Split the visits of each day and stock by the tone of the passages that were read."""
    tones = labels.select("doc_id", F.col("entity_id").alias("stock"), F.col("label").alias("tone"))
    split = {"pos_visits": F.col("tone") == "pos", "neg_visits": F.col("tone") == "neg", "other_visits": F.col("tone").isNull()}
    return (visited.join(tones, ["doc_id", "stock"], "left").groupBy("day", "stock")
            .agg(*[F.sum(F.when(c, F.col("visits")).otherwise(0)).alias(n) for n, c in split.items()])
            .withColumn("label", F.when(F.col("pos_visits") > F.col("neg_visits"), "pos")
                        .when(F.col("neg_visits") > F.col("pos_visits"), "neg")
                        .when(F.col("pos_visits") != 0, "neutral")))


def stock_reader_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visits to each stock's news, split by the tone of the passage about that stock."""
    visited = RP.daily_totals(spark, folder).join(listed_articles(spark, folder), "url")
    return visits_by_tone(visited, passage_labels(spark, folder))


def stock_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    days = read_table(spark, folder, "news_info").select(
        F.col("news_id").alias("doc_id"), utc_day("news_time").alias("day"))
    labels = passage_labels(spark, folder).filter(F.col("entity_id").isNotNull())
    return S.entity_sentiment(labels.join(days, "doc_id"), ["day", "entity_id"]).select(
        "day", "entity_id", "n_pos", "n_neg", "label")


def stock_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = _mentions(spark, folder).select("doc_id", F.explode("entities").alias("entity_id"))
    mentioned = m.groupBy("entity_id").agg(F.count("*").alias("sentences"),
                                           F.countDistinct("doc_id").alias("docs"))
    listed = (read_table(spark, folder, "news_info")
              .select(F.explode(stock_code_list("stocks")).alias("entity_id"))
              .groupBy("entity_id").agg(F.count("*").alias("listed")))
    return (mentioned.join(listed, "entity_id", "full")
            .select("entity_id", F.coalesce("sentences", F.lit(0)).alias("sentences"),
                    F.coalesce("docs", F.lit(0)).alias("docs"),
                    F.coalesce("listed", F.lit(0)).alias("listed")))


def hot_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's top stock news with the lexicon label of its body.

    Only the top articles' bodies are scored: the catalog is semi-joined to
    the (small) top list before segmentation.
    """
    top = RP.top_news(spark, folder)
    bodies = read_table(spark, folder, "news_info").select(
        F.col("news_id").alias("doc_id"), F.col("content").alias("text"))
    wanted = bodies.join(top.select(F.col("news_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    labels = S.text_sentiment(wanted.filter(F.col("text").isNotNull()), ["doc_id"], "text",
                              _segment(spark, folder))
    return (top.join(labels.select(F.col("doc_id").alias("news_id"), "label"), "news_id", "left")
            .select("day", "rank", "news_id", "url", "visits",
                    F.col("sentiment").alias("catalog_sentiment"), "label"))


# -- the same results as SQL (DuckDB) ---------------------------------------------

STOCK_CONNECTIONS_SQL = r"""
WITH named AS MATERIALIZED (
  SELECT doc_id, sent_idx, sentence, entities FROM sentence_mentions
), words AS (
  SELECT word, tag FROM gazetteer WHERE word NOT IN (SELECT alias FROM aliases)
), e AS MATERIALIZED (
  SELECT doc_id, sent_idx, 'STOCK' AS tag, unnest(entities) AS entity FROM named
  UNION ALL SELECT doc_id, sent_idx, tag, word FROM named JOIN words ON contains(sentence, word)
), n AS (SELECT tag, entity, count(*) AS n FROM e GROUP BY ALL)
SELECT s.entity AS stock, e.tag, e.entity, count(*) AS sentences, count(DISTINCT e.doc_id) AS articles,
       count(*)::DOUBLE * (SELECT count(*) FROM named) / (any_value(a.n) * any_value(b.n)) AS lift
FROM e s JOIN e USING (doc_id, sent_idx)
JOIN n a ON a.tag = 'STOCK' AND a.entity = s.entity JOIN n b ON b.tag = e.tag AND b.entity = e.entity
WHERE s.tag = 'STOCK' AND (e.tag <> 'STOCK' OR e.entity <> s.entity)
GROUP BY s.entity, e.tag, e.entity"""

MENTIONS_SQL_CTE = TP.SPLIT_SENTENCES_SQL.replace("\nSELECT doc_id, CAST(i - 1 AS INTEGER) AS sent_idx, s[i] AS sentence\nFROM k, range(1, len(s) + 1) AS r(i)", "") + r""",
s AS (
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS sent_idx, s[i] AS sentence
  FROM k, range(1, len(s) + 1) AS r(i)
), sw AS (SELECT string_split(line, chr(9)) AS t FROM stock_words),
sc AS (SELECT string_split(t[2], ',') AS c FROM sw WHERE len(t) = 2),
al AS (
  SELECT c[1] AS alias, c[1] AS entity_id FROM sc WHERE len(c) = 2 AND c[1] <> '' AND c[2] <> ''
  UNION ALL
  SELECT c[2] AS alias, c[1] AS entity_id FROM sc WHERE len(c) = 2 AND c[1] <> '' AND c[2] <> ''
), m AS (
  SELECT s.doc_id, s.sent_idx, a.alias, a.entity_id FROM s JOIN al a ON contains(s.sentence, a.alias)
), mentions AS (
  SELECT s.doc_id, s.sent_idx, s.sentence,
         coalesce(list_sort(list_distinct(list(m.alias) FILTER (WHERE m.alias IS NOT NULL))), []) AS aliases,
         coalesce(list_sort(list_distinct(list(m.entity_id) FILTER (WHERE m.alias IS NOT NULL))), []) AS entities
  FROM s LEFT JOIN m ON s.doc_id = m.doc_id AND s.sent_idx = m.sent_idx
  GROUP BY s.doc_id, s.sent_idx, s.sentence
), flagged AS (
  SELECT *, len(aliases) > 0 AS is_anchor FROM mentions
), windowed AS (
  SELECT doc_id, sent_idx, sentence,
         coalesce(last_value(CASE WHEN is_anchor THEN entities END IGNORE NULLS) OVER (
                    PARTITION BY doc_id ORDER BY sent_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(CASE WHEN is_anchor THEN entities END IGNORE NULLS) OVER (
                    PARTITION BY doc_id ORDER BY sent_idx ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         ) AS entities,
         count(*) FILTER (WHERE is_anchor) OVER (PARTITION BY doc_id) AS n_anchors
  FROM flagged
), attributed AS (
  SELECT doc_id, sent_idx, sentence, entities FROM windowed WHERE n_anchors >= 2
), merged AS (
  SELECT doc_id, entity_id, string_agg(sentence, '。' ORDER BY sent_idx) AS passage,
         CAST(count(*) AS INTEGER) AS n_sentences
  FROM (SELECT doc_id, sent_idx, sentence, unnest(entities) AS entity_id FROM attributed)
  GROUP BY doc_id, entity_id
), per_doc AS (
  SELECT n.news_id AS doc_id, n.content,
         coalesce((SELECT count(*) FROM flagged f WHERE f.doc_id = n.news_id AND f.is_anchor), 0) AS n_anchors,
         (SELECT min(entities) FROM flagged f WHERE f.doc_id = n.news_id AND f.is_anchor) AS first_entities
  FROM news_info n WHERE n.content IS NOT NULL
), passages AS (
  SELECT doc_id, entity_id, passage FROM merged
  UNION ALL
  SELECT doc_id, unnest(first_entities) AS entity_id, content AS passage FROM per_doc WHERE n_anchors = 1
  UNION ALL
  SELECT doc_id, NULL AS entity_id, content AS passage FROM per_doc WHERE n_anchors = 0
)"""

SENTENCE_MENTIONS_SQL = ("WITH " + MENTIONS_SQL_CTE.lstrip().removeprefix("WITH ") +
                         " SELECT doc_id, sent_idx, sentence, aliases, entities, is_anchor FROM flagged")

ATTRIBUTE_SENTENCES_SQL = ("WITH " + MENTIONS_SQL_CTE.lstrip().removeprefix("WITH ") +
                           " SELECT doc_id, sent_idx, sentence, entities FROM attributed")

MERGE_ENTITY_SENTENCES_SQL = ("WITH " + MENTIONS_SQL_CTE.lstrip().removeprefix("WITH ") +
                              " SELECT doc_id, entity_id, passage, n_sentences FROM merged")

ENTITY_PASSAGES_SQL = ("WITH " + MENTIONS_SQL_CTE.lstrip().removeprefix("WITH ") +
                       " SELECT doc_id, entity_id, passage FROM passages")

STOCK_MENTION_COUNTS_SQL = ("WITH " + MENTIONS_SQL_CTE.lstrip().removeprefix("WITH ") + r""",
mentioned AS (
  SELECT entity_id, count(*)::BIGINT AS sentences, count(DISTINCT doc_id)::BIGINT AS docs
  FROM (SELECT doc_id, unnest(entities) AS entity_id FROM flagged) GROUP BY entity_id
), listed AS (
  SELECT entity_id, count(*)::BIGINT AS listed FROM (
    SELECT unnest(list_distinct(list_filter(list_transform(string_split(coalesce(stocks, ''), ','),
             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS entity_id
    FROM news_info) GROUP BY entity_id
)
SELECT coalesce(m.entity_id, l.entity_id) AS entity_id, coalesce(m.sentences, 0) AS sentences,
       coalesce(m.docs, 0) AS docs, coalesce(l.listed, 0) AS listed
FROM mentioned m FULL OUTER JOIN listed l ON m.entity_id = l.entity_id""")
