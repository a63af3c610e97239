"""Exact search for the largest inner products among all vectors.

Vectors are compared in order of descending length. A rotation, taken from the
singular vectors of a sample, moves most of every vector's length into its first
coordinates. The product of those, plus the product of the lengths that remain
(Cauchy-Schwarz), bounds the inner product from above; pairs whose bound is below
a query's k-th best score so far are never computed in full. The rotation decides
only how much is pruned, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # queries compared together
STRIPE = 16384  # vectors that one task compares with a block of queries
SLICE = 2048  # vectors compared at once
HEAD = 0.25  # share of the coordinates in the partial sums
SAMPLE = 5000  # vectors from which the rotation is taken


def _best(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    query, score, vec = query[order], score[order], vec[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], score[keep], vec[keep]


class _Search:
    """Best scores of one block of queries, over vectors that come by descending length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        order = np.argsort(ids)
        self.ids, self.vectors, self.k, self.rotation = ids[order], vectors[order], k, rotation
        self.head, self.tail, self.length = self._split(self.vectors)
        self.least = np.full(len(ids), -np.inf)
        self.top = tuple(np.zeros(0, dtype=t) for t in (np.int64, np.float64, np.int64))

    def _split(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        length = np.sqrt(np.einsum("ij,ij->i", x, x))
        head = x @ self.rotation
        rest = np.sqrt(np.maximum(length ** 2 - np.einsum("ij,ij->i", head, head), 0)) + 1e-6 * length
        return head, rest, length

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        head, rest, length = self._split(x)
        live = np.flatnonzero(self.length * length.max() * (1 + 1e-9) >= self.least)
        if not len(live):
            return
        least = self.least[live, None]
        bound = self.head[live] @ head.T
        bound += np.outer(self.tail[live], rest)
        open_pairs = bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 >= least
        own = np.searchsorted(self.ids[live], ids)
        same = np.flatnonzero(self.ids[live][np.minimum(own, len(live) - 1)] == ids)
        open_pairs[own[same], same] = False
        if np.count_nonzero(open_pairs) > 0.02 * open_pairs.size:
            scores = np.where(open_pairs, self.vectors[live] @ x.T, -np.inf)
            if scores.shape[1] > self.k:
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k, None])
            q, v = np.nonzero((scores >= least) & open_pairs)
            found = scores[q, v]
        else:
            q, v = np.nonzero(open_pairs)
            found = np.einsum("ij,ij->i", self.vectors[live[q]], x[v])
        self.top = _best(*(np.concatenate(c) for c in zip(self.top, (live[q], found, ids[v]))), self.k)
        count = np.bincount(self.top[0], minlength=len(self.ids))
        full = np.flatnonzero(count >= self.k)
        self.least[full] = self.top[1][np.cumsum(count)[full] - 1]

    def result(self) -> pa.RecordBatch:
        query, score, vec = self.top
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(vec), pa.array(score.astype(np.int64))],
                                          ["query_id", "vec_id", "score"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers as one matrix; shorter rows end in zeros."""
    size = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def largest_products(vectors: DataFrame, queries: str = "true", k: int = 20, scale: int = 64) -> DataFrame:
    """For each vector that meets the condition ``queries``, the ``k`` others of largest inner product.

    Reads ``vec_id`` and ``embedding``. Components x become floor(scale * x), so
    scores are whole numbers. Returns ``query_id, rank, vec_id, score``, with ties
    to the smaller vec_id and fewer than ``k`` rows only if there are fewer
    others. Rows with a null id, and vectors that are null or hold null, infinite
    or NaN components, take no part. Rows that repeat an id count once, with the
    smallest vector; a shorter vector counts as padded with zeros. An empty table
    gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = (vectors.withColumn("vec_id", F.col("vec_id").cast("long"))
             .where("vec_id is not null and embedding is not null")
             .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .withColumn("x", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))))
    count, width = whole.agg(F.count("*"), F.max(F.size("x"))).first()
    width = width or 0
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").toArrow()["x"].combine_chunks()
    sample = _matrix(sample, width) if len(sample) else np.zeros((1, width))
    # Eigenvectors of x'x are the right singular vectors of x, here by falling singular value.
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :max(1, round(HEAD * width))] if width else np.zeros((0, 0))

    asked = whole.where(queries)
    blocks, stripes = max(1, -(-asked.count() // BLOCK)), max(1, -(-count // STRIPE))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    length = F.aggregate("x", F.lit(0.0), lambda a, x: a + x * x)
    rows = (asked.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                         F.explode(numbers(stripes)).alias("stripe"),
                         F.lit(-1.0).alias("place"), "vec_id", "x")
            .unionByName(whole.select(F.explode(numbers(blocks)).alias("block"),
                                      F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(stripes)).alias("stripe"),
                                      (1 / (1 + length)).alias("place"), "vec_id", "x")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asked, found = None, [], None
        for batch in batches:
            block, stripe, place, ids = (batch.column(i).to_numpy() for i in range(4))
            x = _matrix(batch.column(4), width)
            edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(stripe) != 0) | (np.diff(place < 0) != 0)) + 1
            for at, to in zip([0, *edges], [*edges, len(ids)]):
                if group != (block[at], stripe[at]):
                    if found:
                        yield found.result()
                    group, asked, found = (block[at], stripe[at]), [], None
                if place[at] < 0:
                    asked.append((ids[at:to], x[at:to]))
                elif asked:
                    if found is None:
                        found = _Search(*(np.concatenate(c) for c in zip(*asked)), rotation, k)
                    for s in range(at, to, SLICE):
                        found.add(ids[s:min(to, s + SLICE)], x[s:min(to, s + SLICE)])
        if found:
            yield found.result()

    partial = (rows.repartition(blocks * stripes, "block", "stripe").sortWithinPartitions("block", "stripe", "place")
               .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
