"""Compress vectors to a few bytes: each part of a vector becomes the index of its nearest codebook entry.

The nearest entry is found by equal-average search. The squared difference of two
vectors' component sums, over their dimension, never exceeds their squared distance. So
entries are sorted by their sum and read outward from the sum of the part in question,
until that bound strictly exceeds the best distance on both sides. Parts of similar sum
are searched together. All components are whole numbers, small enough for exact results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import saved

SLICE = 512  # parts searched together
STEP = 16  # entries read at once


def whole_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vec_id, label, x``: components floor(scale * component), as many in all rows.

    Vectors that are null or hold null or non-finite components are dropped. Shorter
    ones end in zeros, and so do all if the longest can't be cut into equal ``parts``.
    Components stay within 2**25 over the square root of a part's length.
    """
    sound = vectors.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    size = max(1, -(-(sound.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts))
    limit = float(int(2 ** 25 / size ** 0.5))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int")
    x = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0), F.lit(size * parts) - F.size("embedding")))
    return saved(sound.select(F.col("vec_id").cast("long"), "label", x.alias("x")), "vectors")


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each row, ties to the lower one, and its squared distance."""
    size = x.shape[1]
    by_sum = np.argsort(entries.sum(axis=1), kind="stable")
    entries = entries[by_sum]
    sums, squares = entries.sum(axis=1), np.einsum("ij,ij->i", entries, entries)
    code, best = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    order = np.argsort(x.sum(axis=1))
    for rows in np.split(order, range(SLICE, len(x), SLICE)):
        part = x[rows]
        total, length = part.sum(axis=1), np.einsum("ij,ij->i", part, part)
        index, least = np.full(len(rows), len(entries)), np.full(len(rows), np.inf)
        low = high = int(np.searchsorted(sums, np.median(total))) if len(rows) else 0
        while True:
            # The bound holds for all entries further out; a part whose sum lies beyond has none yet.
            up = high < len(sums) and (np.maximum(sums[high] - total, 0) ** 2 <= least * size).any()
            down = low > 0 and (np.maximum(total - sums[low - 1], 0) ** 2 <= least * size).any()
            if not up and not down:
                break
            reach = slice(max(low - STEP, 0) if down else low, min(high + STEP, len(sums)) if up else high)
            for read in (slice(reach.start, low), slice(high, reach.stop)):
                if read.start == read.stop:
                    continue
                far = length[:, None] - 2 * part @ entries[read].T + squares[read]
                near = far.min(axis=1)
                first = np.where(far == near[:, None], by_sum[read], len(entries)).min(axis=1)
                better = (near < least) | (near == least) & (first < index)
                index[better], least[better] = first[better], near[better]
            low, high = reach.start, reach.stop
        code[rows], best[rows] = index, least
    return code, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks of all parts, as an array by part, entry and position; reads ``whole_vectors``.

    They start as the vectors of smallest vec_id. Each round sends every part to its
    nearest entry and moves the entry to the rounded-down mean of its parts; entries
    without parts stay. Fewer vectors than ``entries`` give fewer entries, and none give none.
    """
    start = vectors.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").toArrow()["x"].combine_chunks()
    if not len(start):
        return np.zeros((parts, 0, 0))
    books = _matrix(start).reshape(len(start), parts, -1).swapaxes(0, 1)
    size = books.shape[2]
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                x = _matrix(batch.column(0)).reshape(batch.num_rows, parts, size)
                for p, book in enumerate(books):
                    code, _ = nearest_entries(x[:, p], book)
                    count[p] += np.bincount(code, minlength=len(book))
                    np.add.at(total[p], code, x[:, p].astype(np.int64))
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                              pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

        means = (vectors.select("x").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
                 .groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.get("total", F.lit(i))) for i in range(size))).toArrow())
        part, entry, n, *total = (c.to_numpy() for c in means.columns)
        books = books.copy()
        books[part, entry] = np.stack(total, axis=1) // n[:, None]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every row of ``whole_vectors``.

    ``code`` holds the index of each part's nearest entry as two hexadecimal digits (so
    books have at most 256 entries), ``error`` the squared distances summed over all parts.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(2)).reshape(batch.num_rows, len(books), -1)
            codes, errors = zip(*(nearest_entries(x[:, p], book) for p, book in enumerate(books)))
            codes = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                              pa.array(np.sum(errors, axis=0).astype(np.int64))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows of equal label; null labels are one group."""
    codes = saved(codes, "codes")
    # Saved first, so that the join can split a label that most rows share.
    totals = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
