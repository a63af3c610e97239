"""Key-sentence jobs over event headlines and segmented articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.operators import embeddings as E
from newslens.operators import ranking as K
from newslens.operators.text import tagged_words
from newslens.plans import readership as RP
from newslens.plans import similarity as SP
from newslens.plans import text as TP
from newslens.session import work_dir
from newslens.sources import corpus
from newslens.sources.tables import read_table


def headline_nodes(spark: SparkSession, folder: str, vectors: DataFrame | None = None,
                   titles_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Headlines numbered per event by news_id, with mean vectors, and their texts.

    They come from the table of headlines, or from the text files in ``titles_path``.
    """
    titles = SP.titles(spark, folder) if titles_path is None else E.title_tokens(corpus.read_title_files(spark, titles_path))
    t = K.number_sentences(titles, "event_id", "news_id")
    vectors = vectors if vectors is not None else TP.word_vectors(spark, folder)
    mean = E.mean_text_vectors(t, ["event_id", "sent_idx"], "toks", vectors, SP.DIM)
    return (mean.select(F.col("event_id").alias("group_id"), "sent_idx", "vector"),
            t.select(F.col("event_id").alias("group_id"), "sent_idx", "news_id", "tokens"))


# -- queries -----------------------------------------------------------------

def sentence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = K.number_sentences(SP.titles(spark, folder), "event_id", "news_id")
    nodes = t.select(F.col("event_id").alias("group_id"), "sent_idx")
    return K.group_pairs(nodes).select("group_id", "src", "dst")


def similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    nodes, _ = headline_nodes(spark, folder)
    return K.similarity_edges(nodes).select("group_id", "src", "dst", "similarity")


def sentence_graph(spark: SparkSession, folder: str) -> DataFrame:
    nodes, _ = headline_nodes(spark, folder)
    return K.sentence_graph(nodes)


def text_rank(spark: SparkSession, folder: str) -> DataFrame:
    nodes, _ = headline_nodes(spark, folder)
    return K.text_rank(nodes, K.sentence_graph(nodes))


def top_sentences(spark: SparkSession, folder: str) -> DataFrame:
    nodes, info = headline_nodes(spark, folder)
    top = K.top_sentences(K.text_rank(nodes, K.sentence_graph(nodes)))
    return (top.join(info, ["group_id", "sent_idx"])
            .select("group_id", "rank", "sent_idx", "news_id", "tokens", "score"))


def key_sentences(spark: SparkSession, folder: str, vectors_path: str | None = None,
                  titles_path: str | None = None) -> DataFrame:
    """Every event's two most central headlines, vectors read from a vector file.

    With ``titles_path``, headlines are read from text files, one event per file.
    """
    if vectors_path is None:
        vectors_path = work_dir(spark, "vectors")
        corpus.write_word_vectors(TP.word_vectors(spark, folder), vectors_path)
    vectors = corpus.load_word_vectors(spark, vectors_path, dim=SP.DIM)
    nodes, info = headline_nodes(spark, folder, vectors, titles_path)
    return (K.key_sentences(nodes).join(info, ["group_id", "sent_idx"])
            .select("group_id", "rank", "sent_idx", "news_id", "tokens", "score"))


def key_sentences_trained(spark: SparkSession, folder: str) -> DataFrame:
    vectors = SP.trained_vectors(spark, folder)
    nodes, info = headline_nodes(spark, folder, vectors)
    return (K.key_sentences(nodes).join(info, ["group_id", "sent_idx"])
            .select("group_id", "rank", "sent_idx", "news_id", "score"))


def article_key_sentences(spark: SparkSession, folder: str) -> DataFrame:
    sents = read_table(spark, folder, "pos_sentences").select(
        F.col("news_id").alias("group_id"), "sent_idx",
        F.transform(tagged_words("tagged"), lambda w: w["word"]).alias("toks"))
    mean = E.mean_text_vectors(sents, ["group_id", "sent_idx"], "toks",
                               TP.word_vectors(spark, folder), SP.DIM)
    return K.key_sentences(mean.select("group_id", "sent_idx", "vector"))


def hot_events_report(spark: SparkSession, folder: str, k: int = 10, titles_path: str | None = None) -> DataFrame:
    """Each day's most visited news events, with the headline that is most central to each.

    With ``titles_path``, the headlines to choose from are read from text files, one event
    per file, and ``headline_id`` is a line number; an event without a file has none.
    """
    members = read_table(spark, folder, "event_titles").select("event_id", "news_id").distinct()
    urls = (members.join(read_table(spark, folder, "news_info").select("news_id", "url"), "news_id")
            .select("event_id", "url").distinct())
    visited = (RP.daily_totals(spark, folder).join(urls, "url").groupBy("day", "event_id")
               .agg(F.sum("visits").alias("visits"), F.count("*").alias("articles")))
    best = Window.partitionBy("day").orderBy(F.desc("visits"), "event_id")
    top = visited.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    heads = (key_sentences(spark, folder, titles_path=titles_path).filter(F.col("rank") == 1)
             .select(F.col("group_id").alias("event_id"), F.col("news_id").alias("headline_id"), F.col("tokens").alias("headline")))
    return (top.join(heads, "event_id", "left")
            .select("day", "rank", "event_id", "visits", "articles", "headline_id", "headline"))
