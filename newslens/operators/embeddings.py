"""Word vectors: training, text vectors and vocabulary coverage."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.operators.matching import bounded_broadcast

MAX_BROADCAST_VECTORS = 200_000
TEXTS = 256  # whose token vectors are summed at once


def vector_lookup(vectors: DataFrame) -> DataFrame:
    """The vector table prepared for a lookup join (broadcast when small)."""
    return bounded_broadcast(vectors.select(F.col("word").alias("token"), "vector"),
                             MAX_BROADCAST_VECTORS)


def title_tokens(titles: DataFrame) -> DataFrame:
    """Event headlines with repeats collapsed and ``toks`` = non-empty pieces."""
    return (titles.dropDuplicates(["event_id", "news_id"])
            .withColumn("toks", F.filter(F.split("tokens", ",", -1), lambda t: t != "")))


def token_sums(vectors: DataFrame, dim: int) -> Callable[[str], Column]:
    """A function of a token list: its numbers of tokens and known tokens, and the sum of their vectors.

    Every Python process holds the vectors. A word with several vectors counts once for each.
    """
    table = vectors.select("word", "vector").toArrow()
    words = table["word"].combine_chunks().dictionary_encode()
    place = words.indices.to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(words.dictionary) + 1, dim))  # the last row is for unknown tokens
    for at, vector in zip(place, table["vector"]):
        matrix[at] += vector.values.to_numpy()
    times = np.bincount(place, minlength=len(matrix))
    shared = vectors.sparkSession.sparkContext.broadcast((words.dictionary, matrix, times))

    @F.arrow_udf("struct<n_tokens:int,n_known:int,total:array<double>>")
    def sums(tokens: pa.Array) -> pa.Array:
        words, matrix, times = shared.value
        done = []
        for at in range(0, max(1, len(tokens)), TEXTS):
            part = tokens.slice(at, TEXTS)
            token, row = part.flatten(), pc.list_parent_indices(part).to_numpy()
            there = token.is_valid().to_numpy(zero_copy_only=False)
            place = pc.index_in(token, value_set=words).fill_null(len(words)).to_numpy(zero_copy_only=False)[there]
            row, total = row[there], np.zeros((len(part), dim))
            if len(row):
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                total[row[starts]] = np.add.reduceat(matrix[place], starts, axis=0)
            n_known = np.bincount(row, times[place], len(part)).astype(np.int32)
            n_tokens = np.bincount(row, np.maximum(times[place], 1), len(part)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * dim, pa.int32()), pa.array(total.ravel()))
            done.append(pa.StructArray.from_arrays([pa.array(n_tokens), pa.array(n_known), lists], ["n_tokens", "n_known", "total"]))
        return pa.concat_arrays(done)

    return sums


def mean_text_vectors(texts: DataFrame, keys: list[str], tokens: str, vectors: DataFrame,
                      dim: int = 100, max_words: int = MAX_BROADCAST_VECTORS) -> DataFrame:
    """Sum of known token vectors over the token count (unknown tokens count
    in the divisor); no tokens give zeros. Adds ``n_tokens``, ``n_known``.

    Each text is summed up in its own row. With more than ``max_words`` vectors, which
    would not fit every process, tokens are joined with their vectors.
    """
    zeros = F.array_repeat(F.lit(0.0), dim)
    if vectors.count() <= max_words:
        rows = texts.select(*keys, token_sums(vectors, dim)(tokens).alias("_s")).select(*keys, "_s.*")
    else:
        rows = (texts.select(*keys, F.explode_outer(tokens).alias("token")).join(vector_lookup(vectors), "token", "left")
                .select(*keys, F.col("token").isNotNull().cast("int").alias("n_tokens"), F.col("vector").isNotNull().cast("int").alias("n_known"),
                        F.coalesce("vector", zeros).alias("total")))
    summed = rows.groupBy(*keys).agg(F.sum("n_tokens").cast("int").alias("n_tokens"), F.sum("n_known").cast("int").alias("n_known"),
                                     Summarizer.sum(array_to_vector("total")).alias("_sum"))
    total = vector_to_array("_sum")
    mean = F.when(F.col("n_tokens") > 0,
                  F.transform(total, lambda x: x / F.col("n_tokens"))).otherwise(zeros)
    return summed.select(*keys, "n_tokens", "n_known", mean.alias("vector"))


def vocabulary_coverage(texts: DataFrame, keys: list[str], tokens: str,
                        vectors: DataFrame) -> DataFrame:
    """Distinct tokens with and without a vector, each sorted."""
    exploded = texts.select(*keys, F.explode_outer(F.array_distinct(tokens)).alias("token"))
    known = vectors.select(F.col("word").alias("token"), F.lit(True).alias("_known"))
    joined = exploded.join(bounded_broadcast(known, MAX_BROADCAST_VECTORS), "token", "left")
    return joined.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_known"), F.col("token")))).alias("known"),
        F.array_sort(F.collect_list(F.when(F.col("_known").isNull() & F.col("token").isNotNull(),
                                           F.col("token")))).alias("unknown"))


def token_counts(texts: DataFrame, tokens: str = "tokens") -> DataFrame:
    return texts.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def trained_vocabulary(texts: DataFrame, tokens: str = "tokens", min_count: int = 10) -> DataFrame:
    """Tokens occurring at least ``min_count`` times: the words Word2Vec keeps."""
    return token_counts(texts, tokens).filter(F.col("n") >= min_count)


def train_word_vectors(texts: DataFrame, tokens: str = "tokens", size: int = 100,
                       min_count: int = 10, seed: int = 11, window: int = 5,
                       iterations: int = 1, replicas: int = 8) -> DataFrame:
    """Skip-gram Word2Vec (MLlib) over one token list per row; returns
    ``(word, vector array<double>)``.

    ``replicas`` models train in parallel, each on its share of the texts, and are
    averaged. More replicas are faster and learn less from each pass; the number
    doesn't depend on the cluster, so a seed gives the same vectors anywhere.
    """
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, windowSize=window,
                   maxIter=iterations, numPartitions=replicas, inputCol=tokens, outputCol="_v")
    model = w2v.fit(texts.select(tokens))
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def is_nonzero(vector: str | Column) -> Column:
    return F.exists(vector, lambda x: x != 0)
