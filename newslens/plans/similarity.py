"""Word-vector and text-similarity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import approx
from newslens.operators import embeddings as E
from newslens.operators import similarity as M
from newslens.operators.neighbours import related_rows
from newslens.operators.text import clean_token_array
from newslens.plans import text as TP
from newslens.session import stored, work_dir
from newslens.sources import corpus
from newslens.sources.tables import read_table

DIM = 100
TITLE_KEYS = ["event_id", "news_id"]


def titles(spark: SparkSession, folder: str) -> DataFrame:
    return E.title_tokens(read_table(spark, folder, "event_titles"))


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """Token-corpus articles: identical repeated lines collapse, ids with
    conflicting lines are dropped, and empty tokens are removed.

    Texts are shuffled once, and lines of one id are compared by a digest.
    """
    digest = F.sha2(F.to_json(F.struct("tokens")), 256)
    rows = (TP.token_corpus(spark, folder).withColumn("_digest", digest).groupBy("news_id")
            .agg(F.min("_digest").alias("_low"), F.max("_digest").alias("_high"), F.first("tokens").alias("tokens")))
    return (rows.filter(F.col("_low") == F.col("_high"))
            .select("news_id", F.filter("tokens", lambda t: t != "").alias("tokens")))


def article_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The mean word vector of every article, computed once and saved."""
    vectors = E.mean_text_vectors(articles(spark, folder), ["news_id"], "tokens", TP.word_vectors(spark, folder), DIM)
    return stored(vectors.select("news_id", "vector"), "article_vectors")


def article_pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    arts = articles(spark, folder)
    return arts, M.next_pairs(arts, "news_id")


def training_texts(spark: SparkSession, folder: str) -> DataFrame:
    return TP.token_corpus(spark, folder).select(clean_token_array("tokens").alias("tokens"))


def trained_vectors(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Train vectors on the cleaned corpus, write them as a vector file, read back."""
    out_path = out_path or work_dir(spark, "trained_vectors")
    vectors = E.train_word_vectors(training_texts(spark, folder), size=DIM, min_count=10, seed=11)
    corpus.write_word_vectors(vectors, out_path)
    return corpus.load_word_vectors(spark, out_path, dim=DIM)


# -- queries -----------------------------------------------------------------

def train_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return trained_vectors(spark, folder)


def trained_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return E.trained_vocabulary(training_texts(spark, folder))


def mean_text_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return E.mean_text_vectors(titles(spark, folder), TITLE_KEYS, "toks",
                               TP.word_vectors(spark, folder), DIM)


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return E.vocabulary_coverage(titles(spark, folder), TITLE_KEYS, "toks",
                                 TP.word_vectors(spark, folder))


def word_similarities(spark: SparkSession, folder: str) -> DataFrame:
    vectors = TP.word_vectors(spark, folder)
    words = (titles(spark, folder).select(F.explode("toks").alias("word")).distinct()
             .join(vectors, "word"))
    return M.word_similarities(words, vectors)


def nearest_words(spark: SparkSession, folder: str) -> DataFrame:
    return M.nearest_words(TP.word_vectors(spark, folder))


def similarity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return M.similarity_profiles(titles(spark, folder), TITLE_KEYS, "toks",
                                 TP.word_vectors(spark, folder))


def _paired_vectors(spark: SparkSession, folder: str) -> DataFrame:
    vec = article_vectors(spark, folder)
    left = vec.select(F.col("news_id").alias("left_id"), F.col("vector").alias("a"))
    right = vec.select(F.col("news_id").alias("right_id"), F.col("vector").alias("b"))
    return M.next_pairs(vec, "news_id").join(left, "left_id").join(right, "right_id")


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar other articles of every article, for links to related news."""
    return related_rows(article_vectors(spark, folder).select(F.col("news_id").alias("id"), "vector")).select(
        F.col("id").alias("news_id"), "rank", F.col("other").alias("neighbor_id"), "cosine")


def dense_cosine(spark: SparkSession, folder: str) -> DataFrame:
    return _paired_vectors(spark, folder).select(
        "left_id", "right_id", M.dense_cosine(F.col("a"), F.col("b")).alias("cosine"))


def dense_distance(spark: SparkSession, folder: str) -> DataFrame:
    return _paired_vectors(spark, folder).select(
        "left_id", "right_id", M.dense_distance(F.col("a"), F.col("b")).alias("distance"))


def _counts(arts: DataFrame) -> DataFrame:
    return (arts.select(F.col("news_id").alias("id"), F.explode("tokens").alias("key"))
            .groupBy("id", "key").agg(F.count("*").cast("double").alias("value")))


def keyed_cosine(spark: SparkSession, folder: str) -> DataFrame:
    arts, pairs = article_pairs(spark, folder)
    return M.keyed_cosine(_counts(arts), pairs)


def keyed_distance(spark: SparkSession, folder: str) -> DataFrame:
    arts, pairs = article_pairs(spark, folder)
    return M.keyed_distance(_counts(arts), pairs)


def text_similarity(spark: SparkSession, folder: str, coverage_path: str | None = None,
                    vectors_path: str | None = None) -> DataFrame:
    """Profile cosine of neighbouring articles.

    Vectors are read from a vector file (``vectors_path``, or a file written
    from the vector table); unknown tokens per article are written to
    ``coverage_path`` as a report.
    """
    if vectors_path is None:
        vectors_path = work_dir(spark, "vectors")
        corpus.write_word_vectors(TP.word_vectors(spark, folder), vectors_path)
    vectors = corpus.load_word_vectors(spark, vectors_path, dim=DIM)
    arts, pairs = article_pairs(spark, folder)
    coverage_path = coverage_path or work_dir(spark, "text_coverage")
    (E.vocabulary_coverage(arts, ["news_id"], "tokens", vectors)
     .write.mode("overwrite").parquet(coverage_path))
    sim = M.profile_pair_similarity(arts, ["news_id"], "tokens", vectors, pairs,
                                    ["left_id"], ["right_id"])
    return sim.select("left_id", "right_id", "similarity")


def event_title_similarity(spark: SparkSession, folder: str) -> DataFrame:
    from newslens.operators.ranking import group_pairs, number_sentences
    t = titles(spark, folder)
    numbered = number_sentences(t, "event_id", "news_id")
    pairs = group_pairs(numbered, "event_id", "sent_idx", ["news_id"]).select(
        "event_id", F.col("news_id_src").alias("left_id"), F.col("news_id_dst").alias("right_id"))
    keyed = t.select("event_id", F.col("news_id"), "toks")
    sim = M.profile_pair_similarity(keyed, ["event_id", "news_id"], "toks",
                                    TP.word_vectors(spark, folder), pairs,
                                    ["event_id", "left_id"], ["event_id", "right_id"])
    return sim.select("event_id", "left_id", "right_id", "similarity")


def approx_nearest_words(spark: SparkSession, folder: str) -> DataFrame:
    """Nearly the ten nearest words of every word, without comparing all pairs."""
    return approx.approx_nearest_words(TP.word_vectors(spark, folder))
