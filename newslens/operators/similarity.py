"""Vector similarity: dense and keyed cosine/distance, vocabulary-wide scans.

Scans against the whole vocabulary (word similarities, nearest words,
similarity profiles) use vocabulary blocks: the vocabulary is cut into
blocks of ``block_size`` unit vectors, every left row is paired with every
block by an equi-join on the block number, and each (rows, block) pair is
scored with one matrix product in an Arrow batch. Both sides are shuffled by
block number, and no task ever holds more than one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.operators.embeddings import MAX_BROADCAST_VECTORS, is_nonzero

DEFAULT_BLOCK = 512
PAIRS = 128  # scored at once
LISTS = 512  # pairs of keyed vectors that are compared at once


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, v: s + v * v))


def dense_cosine(a: Column, b: Column) -> Column:
    """Dot product over the product of norms; null for a zero vector or
    unequal lengths."""
    denom = norm(a) * norm(b)
    return F.when((F.size(a) == F.size(b)) & (denom > 0), dot(a, b) / denom)


def dense_distance(a: Column, b: Column) -> Column:
    """Euclidean distance; null for unequal lengths."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                     lambda s, v: s + v)
    return F.when(F.size(a) == F.size(b), F.sqrt(sq))


def _keyed_stats(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compares lists of ``(key, value)`` with distinct keys, a few hundred pairs at a time."""
    done = []
    for at in range(0, max(1, len(left)), LISTS):
        sides = [side.slice(at, LISTS) for side in (left, right)]
        n, items = len(sides[0]), [side.flatten() for side in sides]
        codes = np.split(pa.concat_arrays([x.field("key") for x in items]).dictionary_encode().indices.to_numpy().astype(np.int64), [len(items[0])])
        rows = [np.repeat(np.arange(n), pc.list_value_length(side).to_numpy()) for side in sides]
        x, y = (side.field("value").to_numpy() for side in items)
        both, i, j = np.intersect1d(*((row << 32) + code for row, code in zip(rows, codes)), assume_unique=True, return_indices=True)
        sums = [np.bincount(row, values, n) for row, values in
                ((both >> 32, x[i] * y[j]), (both >> 32, (x[i] - y[j]) ** 2), (rows[0], x * x), (rows[1], y * y))]
        done.append(pa.StructArray.from_arrays([pa.array(v) for v in (*sums[:2], np.bincount(both >> 32, minlength=n), *np.sqrt(sums[2:]))],
                                               ["dot", "sq", "shared", "left_norm", "right_norm"]))
    return pa.concat_arrays(done)


def keyed_pair_stats(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """For ``counts(id, key, value)`` and ``pairs(left_id, right_id)``: the dot
    product and squared distance over shared keys, the number of shared keys,
    and each side's norm over all of its own keys.

    All keys of an id travel in one row, and a pair is compared in its own row.
    """
    keyed = counts.groupBy("id").agg(F.collect_list(F.struct("key", F.col("value").cast("double").alias("value"))).alias("items"))
    a, b = (keyed.select(F.col("id").alias(f"{side}_id"), F.col("items").alias(side)) for side in ("left", "right"))
    none = F.array().cast("array<struct<key:string,value:double>>")
    stats = F.arrow_udf(_keyed_stats, "struct<dot:double,sq:double,shared:long,left_norm:double,right_norm:double>")
    return (pairs.join(a, "left_id", "left").join(b, "right_id", "left")
            .select("left_id", "right_id", stats(F.coalesce("left", none), F.coalesce("right", none)).alias("stats"))
            .select("left_id", "right_id", "stats.*"))


def keyed_cosine(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine over shared keys with full norms; 0 without shared keys, null
    when a side has no keys."""
    cos = F.when((F.col("left_norm") > 0) & (F.col("right_norm") > 0), F.col("dot") / (F.col("left_norm") * F.col("right_norm")))
    return keyed_pair_stats(counts, pairs).select("left_id", "right_id", cos.alias("cosine"))


def keyed_distance(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Euclidean distance over shared keys only; null without shared keys."""
    return keyed_pair_stats(counts, pairs).select("left_id", "right_id", F.when(F.col("shared") > 0, F.sqrt("sq")).alias("distance"))


def next_pairs(ids: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Pair each distinct ``key`` with the next larger one: ``(left_id, right_id)``.

    The ids are cut into ranges of about equal number, and paired inside each range;
    the last id of a range is paired with the first id of the next non-empty range
    through a table with one row per range. An id's range follows from the id alone,
    so the pairs don't depend on how Spark shuffles or reuses rows.
    """
    spark = ids.sparkSession
    n = 4 * (partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    ids = ids.select(F.col(key).alias("id")).filter(F.col("id").isNotNull()).distinct()
    bounds = sorted(set(ids.approxQuantile("id", [i / n for i in range(1, n)], 0.25 / n)))
    # Without ids there are no bounds, but at least one is needed.
    ranges = Bucketizer(splits=[-math.inf, *(bounds or [0.0]), math.inf], inputCol="id", outputCol="_part")
    ranged = ranges.transform(ids)
    w = Window.partitionBy("_part").orderBy("id")
    inner = (ranged.withColumn("right_id", F.lead("id").over(w))
             .filter(F.col("right_id").isNotNull())
             .select(F.col("id").alias("left_id"), "right_id"))
    edges = ranged.groupBy("_part").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    across = (edges.withColumn("right_id", F.lead("lo").over(Window.orderBy("_part")))
              .filter(F.col("right_id").isNotNull())
              .select(F.col("hi").alias("left_id"), "right_id"))
    return inner.unionByName(across)


# -- vocabulary blocks ------------------------------------------------------------

def _n_blocks(df: DataFrame, block_size: int) -> int:
    return max(1, math.ceil(df.count() / block_size))


def vocabulary_block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def block_pairs(left: DataFrame, left_key: list[str], right: DataFrame, right_key: str,
                block_size: int):
    """Grouped pairs of left blocks and right blocks, ready for a cogroup.

    Left rows are hashed into ``L`` blocks and copied once per right block;
    right rows are hashed into ``R`` blocks and copied once per left block.
    Each (left block, right block) cogroup therefore holds at most one block
    of each side, whatever the table sizes.
    """
    n_left, n_right = _n_blocks(left, block_size), _n_blocks(right, block_size)
    lrep = (left.withColumn("_lb", F.pmod(F.xxhash64(*left_key), F.lit(n_left)).cast("int"))
            .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1)))))
    rrep = (right.withColumn("_rb", vocabulary_block(right_key, n_right))
            .withColumn("_lb", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1)))))
    return lrep.groupBy("_lb", "_rb").cogroup(rrep.groupBy("_lb", "_rb"))


def _matrix(rows) -> np.ndarray:
    rows = list(rows)
    if not rows:
        return np.zeros((0, 0))
    return np.asarray(np.stack([np.asarray(r, dtype=np.float64) for r in rows]))


def _unit_rows(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(m, axis=1) if m.size else np.zeros(len(m))
    safe = np.where(norms > 0, norms, 1.0)
    return (m / safe[:, None] if m.size else m), norms > 0


def word_similarities(words: DataFrame, vectors: DataFrame,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Cosine of each ``(word, vector)`` row with every vocabulary word;
    null when either vector is all zeros."""
    left = words.select("word", "vector")
    right = vectors.select(F.col("word").alias("key"), F.col("vector").alias("kvec"))

    def score(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame({"word": [], "key": [], "cosine": []})
        wm, wok = _unit_rows(_matrix(lp["vector"]))
        km, kok = _unit_rows(_matrix(rp["kvec"]))
        sims = np.where(wok[:, None] & kok[None, :], wm @ km.T, np.nan)
        return pd.DataFrame({"word": np.repeat(lp["word"].to_numpy(), len(rp)),
                             "key": np.tile(rp["key"].to_numpy(), len(lp)),
                             "cosine": sims.ravel()})

    res = block_pairs(left, ["word"], right, "key", block_size).applyInPandas(
        score, "word string, key string, cosine double")
    return res.withColumn("cosine", F.when(~F.isnan("cosine"), F.col("cosine")))


def nearest_words(vectors: DataFrame, k: int = 10, block_size: int = DEFAULT_BLOCK,
                  digits: int = 9) -> DataFrame:
    """For every non-zero word, the ``k`` other words of highest cosine
    (ranked on the value rounded to ``digits``, ties by neighbour).

    Each block pair keeps its own top ``k`` per word, so the final ranking
    sees at most ``k`` candidates per word and block.
    """
    nz = vectors.filter(is_nonzero("vector"))
    left = nz.select("word", "vector")
    right = nz.select(F.col("word").alias("key"), F.col("vector").alias("kvec"))

    def best(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame({"word": [], "neighbor": [], "cosine": []})
        wm, _ = _unit_rows(_matrix(lp["vector"]))
        km, _ = _unit_rows(_matrix(rp["kvec"]))
        keys = rp["key"].to_numpy(dtype=object)
        words = lp["word"].to_numpy(dtype=object)
        sims = wm @ km.T
        rounded = np.round(sims, digits)
        rounded[words[:, None] == keys[None, :]] = -np.inf
        key_rank = np.argsort(np.argsort(keys, kind="stable"), kind="stable")
        take = min(k, len(keys))
        out_w, out_n, out_c = [], [], []
        for i in range(len(words)):
            order = np.lexsort((key_rank, -rounded[i]))[:take]
            order = order[np.isfinite(rounded[i, order])]
            out_w.extend([words[i]] * len(order))
            out_n.extend(keys[order])
            out_c.extend(sims[i, order])
        return pd.DataFrame({"word": out_w, "neighbor": out_n, "cosine": out_c})

    cands = block_pairs(left, ["word"], right, "key", block_size).applyInPandas(
        best, "word string, neighbor string, cosine double")
    w = Window.partitionBy("word").orderBy(F.desc(F.round("cosine", digits)), "neighbor")
    return (cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("word", "rank", "neighbor", "cosine"))


def profile_blocks(texts: DataFrame, keys: list[str], tokens: str, vectors: DataFrame,
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For texts with a known (non-zero) token, one row per block of the vocabulary.

    ``best`` holds, for the block's words in order, the maximum cosine of each with
    the text's known tokens, and ``square`` the sum of their squares.
    """
    nz = vectors.filter(is_nonzero("vector"))
    known = (texts.select(*keys, F.explode(F.array_distinct(tokens)).alias("word"))
             .join(nz, "word").select(*keys, "vector"))
    right = nz.select(F.col("word").alias("key"), F.col("vector").alias("kvec"))
    types = dict(texts.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in keys] + ["block int, best array<double>, square double"])

    def profile(block: tuple, lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame({c: [] for c in [*keys, "block", "best", "square"]})
        lp = lp.sort_values(keys, kind="stable").reset_index(drop=True)
        tm, _ = _unit_rows(_matrix(lp["vector"]))
        km, _ = _unit_rows(_matrix(rp.sort_values("key")["kvec"]))
        starts = np.flatnonzero(~lp[keys].duplicated().to_numpy())
        best = np.maximum.reduceat(tm @ km.T, starts, axis=0)
        return lp.loc[starts, keys].assign(block=block[1], best=list(best), square=(best * best).sum(axis=1))

    return block_pairs(known, keys, right, "key", block_size).applyInPandas(profile, schema)


def similarity_profiles(texts: DataFrame, keys: list[str], tokens: str, vectors: DataFrame,
                        block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For texts with a known (non-zero) token: per non-zero vocabulary word
    ``v``, the maximum cosine of ``v`` with the text's known tokens."""
    nz = vectors.filter(is_nonzero("vector"))
    words = (nz.groupBy(vocabulary_block("word", _n_blocks(nz, block_size)).alias("block"))
             .agg(F.sort_array(F.collect_list("word")).alias("words")))
    return (profile_blocks(texts, keys, tokens, vectors, block_size).join(words, "block")
            .select(*keys, F.inline(F.arrays_zip(F.col("words").alias("key"), F.col("best").alias("value")))))


def profile_scorer(unit: np.ndarray, spark: SparkSession) -> Callable[[str, str], Column]:
    """A function of two lists of word numbers: the cosine of their similarity profiles.

    ``unit`` holds the unit vector of each word of the vocabulary.
    """
    shared = spark.sparkContext.broadcast(unit)

    @F.arrow_udf("double")
    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        unit, found = shared.value, np.full(len(left), np.nan)
        known = pc.and_(pc.greater(pc.list_value_length(left), 0), pc.greater(pc.list_value_length(right), 0))
        rows = np.flatnonzero(known.fill_null(False).to_numpy(zero_copy_only=False))
        for at in range(0, len(rows), PAIRS):
            some = rows[at:at + PAIRS]
            lists = pa.concat_arrays([left.take(pa.array(some)), right.take(pa.array(some))])
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])[:-1]
            own, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            sums = np.zeros((3, len(some)))
            for block in range(0, len(unit), DEFAULT_BLOCK):
                best = np.maximum.reduceat((unit[own] @ unit[block:block + DEFAULT_BLOCK].T)[place], starts, axis=0)
                a, b = best[:len(some)], best[len(some):]
                sums += [np.einsum("ij,ij->i", x, y) for x, y in ((a, b), (a, a), (b, b))]
            with np.errstate(invalid="ignore"):
                found[some] = sums[0] / (np.sqrt(sums[1]) * np.sqrt(sums[2]))
        return pa.array(found, from_pandas=True)

    return score


def profile_pair_similarity(texts: DataFrame, keys: list[str], tokens: str, vectors: DataFrame,
                            pairs: DataFrame, left: list[str], right: list[str],
                            block_size: int = DEFAULT_BLOCK, max_words: int = MAX_BROADCAST_VECTORS) -> DataFrame:
    """Cosine of the similarity profiles of the two texts of each pair.

    ``left`` and ``right`` name the pair columns holding each side's key columns. Pairs
    carry the numbers of their texts' known words, and profiles live only while a pair is
    scored. With more than ``max_words`` vectors, which would not fit every process,
    profiles are computed once per text in blocks of the vocabulary, and joined.
    """
    if vectors.count() > max_words:
        return _joined_profile_similarity(texts, keys, tokens, vectors, pairs, left, right, block_size)
    table = vectors.filter(is_nonzero("vector")).select("word", "vector").toArrow()
    unit, _ = _unit_rows(_matrix(table["vector"].to_pylist()))
    words = texts.sparkSession.createDataFrame(
        pa.table({"word": table["word"], "number": pa.array(np.arange(len(table)), pa.int32())}), "word string, number int")
    known = (texts.select(*keys, F.explode(F.array_distinct(tokens)).alias("word")).join(F.broadcast(words), "word")
             .groupBy(*keys).agg(F.collect_set("number").alias("_words")))
    a, b = (known.select(*[F.col(k).alias(c) for k, c in zip(keys, side)], F.col("_words").alias(name))
            for side, name in ((left, "_a"), (right, "_b")))
    return (pairs.join(a, left, "left").join(b, right, "left")
            .select(*pairs.columns, profile_scorer(unit, texts.sparkSession)("_a", "_b").alias("similarity")))


def _joined_profile_similarity(texts: DataFrame, keys: list[str], tokens: str, vectors: DataFrame,
                               pairs: DataFrame, left: list[str], right: list[str], block_size: int) -> DataFrame:
    """A pair's dot product and both squared norms are sums over the blocks of the vocabulary."""
    prof = profile_blocks(texts, keys, tokens, vectors, block_size)
    a = prof.select(*[F.col(k).alias(c) for k, c in zip(keys, left)], "block",
                    F.col("best").alias("va"), F.col("square").alias("sa"))
    b = prof.select(*[F.col(k).alias(c) for k, c in zip(keys, right)], "block",
                    F.col("best").alias("vb"), F.col("square").alias("sb"))
    pair_cols = list(pairs.columns)
    sums = (pairs.join(a, left).join(b, right + ["block"])
            .groupBy(*pair_cols)
            .agg(F.sum(dot(F.col("va"), F.col("vb"))).alias("d"),
                 F.sum("sa").alias("na"), F.sum("sb").alias("nb")))
    sim = F.when((F.col("na") > 0) & (F.col("nb") > 0),
                 F.col("d") / (F.sqrt("na") * F.sqrt("nb")))
    return pairs.join(sums.select(*pair_cols, sim.alias("similarity")), pair_cols, "left")
