"""Segmented corpora and word-vector files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.strings import split_drop_trailing

DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def read_token_corpus(lines: DataFrame) -> DataFrame:
    """``id<TAB>day<TAB>title<TAB>tok,tok,...`` lines as ``(news_id, tokens)``.

    Trailing empty fields are removed before counting; lines must have
    exactly four fields and an integer id of at most 64 bits. Inner empty tokens are kept.
    """
    fields = split_drop_trailing("line", "\t")
    return (lines.select(fields.alias("f"))
            .filter((F.size("f") == 4) & F.get("f", 0).rlike(r"\A[0-9]+\z"))
            .select(F.get("f", 0).try_cast("long").alias("news_id"),
                    split_drop_trailing(F.get("f", 3), ",").alias("tokens"))
            .filter(F.col("news_id").isNotNull()))


def write_token_corpus(articles: DataFrame, path: str) -> None:
    """Write ``news_id, day, title, tokens`` as lines that :func:`read_token_corpus` reads.

    White space in titles becomes a plain space, so that it can't end a field.
    Articles without tokens are left out, as their lines would lack a field.
    """
    title = F.regexp_replace(F.coalesce("title", F.lit("")), r"\s", " ")
    line = F.concat_ws("\t", F.col("news_id").cast("string"), F.col("day").cast("string"), title, F.array_join("tokens", ","))
    articles.filter(F.size("tokens") > 0).select(line.alias("value")).write.mode("overwrite").text(path)


def read_title_files(spark: SparkSession, path: str) -> DataFrame:
    """Headlines from text files: an event per file, a headline of comma-joined words per line.

    Files are named by their event's number, such as ``1024.txt``; another name ends the
    job. Returns ``event_id, news_id, tokens`` like the table of headlines. As the files
    name no articles, ``news_id`` is the headline's line number, from 1.
    """
    files = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_name").alias("name"))
    # The line break at the end of a file begins no further headline.
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)
    return (files.where("value <> ''")
            .select(F.regexp_replace("name", r"\.[^.]*\z", "").cast("long").alias("event_id"), F.posexplode(lines).alias("at", "tokens"))
            .select("event_id", (F.col("at") + 1).cast("long").alias("news_id"), "tokens"))


def read_word_vectors(lines: DataFrame, dim: int = 100) -> DataFrame:
    """``word<TAB>v1,...,v<dim>`` lines as ``(word, vector array<double>)``.

    Lines with another field count, a non-finite or non-decimal value, or an
    empty word are dropped.
    """
    tabs = F.split("line", "\t", -1)
    vals = F.split(F.get(tabs, 1), ",", -1)
    return (lines.select(tabs.alias("t"), vals.alias("v"))
            .filter((F.size("t") == 2) & (F.get("t", 0) != "") & (F.size("v") == dim)
                    & F.forall("v", lambda x: x.rlike(DECIMAL)))
            .select(F.get("t", 0).alias("word"),
                    F.transform("v", lambda x: x.cast("double")).alias("vector"))
            .filter(F.forall("vector", lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))))


def write_word_vectors(vectors: DataFrame, path: str, layout: str = "text") -> None:
    """Write vectors to ``path`` (replacing it).

    ``text`` writes ``word<TAB>v1,...`` lines that :func:`read_word_vectors`
    reads back exactly (doubles are printed in round-trip form); ``parquet``
    writes the table as is.
    """
    if layout == "parquet":
        vectors.select("word", "vector").write.mode("overwrite").parquet(path)
        return
    line = F.concat_ws("\t", F.col("word"),
                       F.array_join(F.transform("vector", lambda x: x.cast("string")), ","))
    vectors.select(line.alias("value")).write.mode("overwrite").text(path)


def load_word_vectors(spark: SparkSession, path: str, layout: str = "text",
                      dim: int = 100) -> DataFrame:
    """Read vectors written as ``text`` lines, as ``parquet``, or a saved
    MLlib Word2Vec ``model`` folder."""
    if layout == "parquet":
        return spark.read.parquet(path)
    if layout == "model":
        from pyspark.ml.feature import Word2VecModel
        from pyspark.ml.functions import vector_to_array
        vecs = Word2VecModel.load(path).getVectors()
        return vecs.select("word", vector_to_array("vector").alias("vector"))
    return read_word_vectors(spark.read.text(path).withColumnRenamed("value", "line"), dim)
