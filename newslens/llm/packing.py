"""Pack tokenized documents into sequences of a fixed length.

Lengths are all that packing looks at. Patterns of one to three lengths that fill a
sequence exactly are fitted to the histogram of lengths by non-negative least
squares; each pattern is used as often as its rounded count and the documents
allow, and what remains is packed best-fit, longest first. Documents are dealt at
random into groups of bounded size, and each group is packed by one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import saved
from newslens.llm.tokens import load_encoding, token_ids

GROUP = 1 << 17  # pieces packed together, on average
SWEEPS = 4
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def patterns(size: int) -> list[tuple[int, ...]]:
    """All ways to fill ``size`` with one to three lengths."""
    pairs = [(a, size - a) for a in range(size - 1, (size - 1) // 2, -1)]
    triples = [(a, b, size - a - b) for a in range(size - 2, 0, -1)
               for b in range(min(a, size - a - 1), (size - a - 1) // 2, -1)]
    return [(size,), *(p for p in pairs if p[1] > 0), *(t for t in triples if 0 < t[2] <= t[1])]


def fit_counts(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each pattern: non-negative least squares by coordinate descent, rounded."""
    gap, known = histogram.astype(float).tolist(), patterns(size)
    known = [p for p in known if all(histogram[n] for n in p)]
    times, norm = [0.0] * len(known), [float(sum(p.count(n) for n in p)) for p in known]
    for _ in range(SWEEPS):
        for i, p in enumerate(known):
            step = max(sum(gap[n] for n in p) / norm[i], -times[i])
            if step:
                times[i] += step
                for n in p:
                    gap[n] -= step
    return [(p, round(t)) for p, t in zip(known, times) if t >= 0.5]


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, none above ``size``."""
    order = np.argsort(lengths, kind="stable")
    histogram = np.bincount(lengths, minlength=size + 1)
    end = np.cumsum(histogram)
    at = end - histogram
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for pattern, times in sorted(fit_counts(histogram, size), key=lambda x: -x[1]):
        times = min(times, *((end[n] - at[n]) // pattern.count(n) for n in pattern))
        place = 0
        for n in pattern if times > 0 else ():
            rows = order[at[n]:at[n] + times]
            sequence[rows], offset[rows] = used + np.arange(times), place
            at[n], place = at[n] + times, place + n
        used += max(times, 0)
    free: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by the room they have left
    rooms = 0  # bit n is set if some sequence has room n
    for n in range(size, 0, -1):
        for row in order[at[n]:end[n]]:
            fits = rooms >> n
            if fits:
                room = n + (fits & -fits).bit_length() - 1
                s = free[room].pop()
                if not free[room]:
                    rooms ^= 1 << room
            else:
                room, s, used = size, used, used + 1
            sequence[row], offset[row] = s, size - room
            free[room - n].append(s)
            rooms |= 1 << (room - n)
    return sequence, offset


def cut_documents(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Token pieces of each document: its ids, then ``end_id``; only the first piece may be shorter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(end_id))
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(doc, k, s, e - s, zlib.crc32(ids[s:e].astype("<u4").tobytes()))
                         for k, (s, e) in enumerate(zip(edges, edges[1:]))]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every token of every document in sequences of at most ``size`` tokens.

    Reads ``doc_id`` and ``text``; ``tokenizer`` is the path of the tokenizer file,
    which executors read too. A null or empty text is the end token alone. Returns
    one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Null doc_ids and repeated rows are packed like any other document;
    an empty table gives no rows. Other columns are ignored.
    """
    pieces = saved(cut_documents(documents, tokenizer, size, end_id), "pieces")
    groups = max(1, -(-pieces.count() // GROUP))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), size)
        group = table["group"][0].as_py() << 32
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(group + sequence))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("group").applyInArrow(place, PIECE + ", sequence_id long, offset long"))
