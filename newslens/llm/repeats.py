"""Removal of byte strings that occur more than once in a corpus, wherever they stand.

Two places that share ``size`` bytes are brought together by an anchor: the smallest
hash among the grams inside these bytes, which is the same in both. Neighbouring
places mostly share their anchor, so a text becomes a row of overlapping pieces, one per
anchor, each with the bytes of all its places. Pieces that occur twice as a whole need no
closer look. The others, where repeats begin and end, are compared with all distinct
pieces of equal anchor through an enhanced suffix array:

* Suffixes that begin at anchors are sorted, with the common prefix of each two neighbours.
* A scan with a stack gives the intervals of this array: suffixes that share a prefix.
* In each interval, the bytes before the anchors are compared backwards, up to where
  they differ. Prefix and left extension together are a maximal repeat.

An anchor whose pieces are too many for one task is split: halves of its places, taken by
their distance from the anchor, share more bytes, which are their new key. In the end
a key is a whole string of ``size`` bytes, so all its pieces are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import saved
from newslens.llm.words import chunks, mix, running_hash, text_buffers

SEGMENT = 1 << 20  # places of a long text that are read at once
BUCKET = 1 << 15  # pieces that one task sorts together, on average
LARGE = 1 << 14  # distinct pieces from which an anchor is split
DOC = ["doc", "copy"]  # a text, by its doc_id and hash; rows that repeat a document have the same


def _reach(size: int) -> int:
    """Most places that share an anchor: the largest power of two up to two thirds of ``size``."""
    return 1 << max(2 * size // 3, 1).bit_length() - 1


def _segments(starts: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The first row and the edges of texts to read together; long texts come in overlapping segments."""
    for at, to in chunks(starts):
        if starts[to] - starts[at] <= SEGMENT + size:
            yield at, starts[at:to + 1]
        else:
            for s in range(starts[at], starts[to] - size + 1, SEGMENT):
                yield at, np.array([s, min(s + SEGMENT + size - 1, starts[to])])


def _pieces(data: np.ndarray, edges: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Start, places, bytes before the anchor, anchor hash and whole hash of all pieces of some texts."""
    reach = _reach(size)
    gram, edges = size - reach + 1, edges - edges[0]
    if len(data) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    hashed = running_hash(data)
    keys = hashed(np.arange(len(data) - gram + 1), np.arange(gram, len(data) + 1))
    # The place in the low bits tells equal hashes apart and is read off the smallest value.
    low = np.uint64((1 << (2 * SEGMENT).bit_length()) - 1)
    least, step = keys & ~low | np.arange(len(keys), dtype=np.uint64), 1
    while step < reach:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    anchor = (least & low).astype(np.int64)
    whole = np.searchsorted(edges, np.arange(len(anchor)), "right")  # the end of the text a place is in
    whole = edges[np.minimum(whole, len(edges) - 1)] - np.arange(len(anchor)) >= size
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    start, count = np.flatnonzero(new), np.cumsum(whole)
    places = np.diff(np.append(count[start] - 1, count[-1]))
    before = anchor[start] - start
    piece = hashed(start, start + places + size - 1)
    return start, places, before, keys[anchor[start]], mix(piece + (places << 32 | before).astype(np.uint64))


def _runs(documents: DataFrame, size: int) -> DataFrame:
    """One light row for each piece of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffers(batch.column(2))
            for at, edges in _segments(starts, size):
                start, *rest = _pieces(data[edges[0]:edges[-1]], edges, size)
                row = np.searchsorted(edges, start + edges[0], "right") - 1 + at
                columns = [start + edges[0] - starts[row], *(x.view(np.int64) for x in rest)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), *map(pa.array, columns)],
                                                 [*DOC, "start", "places", "before", "key", "piece"])

    return documents.mapInArrow(cut, "doc long, copy long, start long, places long, before long, key long, piece long")


def _with_bytes(pieces: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Add the ``bytes`` of each piece, read from its text."""
    fields = ["start", "places", "before", "key", "piece", "n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffers(batch.column(2))
            wanted = batch.column(3)
            row = np.repeat(np.arange(len(wanted)), np.diff(np.asarray(wanted.offsets)))
            piece = pa.RecordBatch.from_struct_array(wanted.flatten())
            begin = starts[row] + piece["start"].to_numpy()
            end = begin + piece["places"].to_numpy() + size - 1
            for s in range(0, len(row), 10_000):
                found = [data[b:e].tobytes() for b, e in zip(begin[s:s + 10_000], end[s:s + 10_000])]
                rows, part = pa.array(row[s:s + 10_000]), piece.slice(s, 10_000)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *part.columns, pa.array(found, pa.binary())],
                                                 [*DOC, *fields, "bytes"])

    by_text = pieces.groupBy(*DOC).agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    kinds = ", ".join(f"{name} long" for name in [*DOC, *fields])
    # Rows that repeat a document give its pieces again.
    return (documents.join(by_text, DOC).select(*DOC, "text", "wanted").mapInArrow(read, f"{kinds}, bytes binary")
            .dropDuplicates(["key", "piece"]))


def _split(pieces: DataFrame, size: int, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split anchors with more than ``limit`` pieces; also returns the repeats found on the way."""
    reach, whole, found = _reach(size), [], []
    pieces = pieces.withColumn("low", F.lit(0).cast("long"))
    while True:
        large = saved(pieces.groupBy("key").count().where(F.col("count") > limit).select("key"), "large")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*whole, pieces]), found
        whole.append(pieces.join(large, "key", "left_anti"))
        reach //= 2
        # Places at most ``low + reach - 1`` and at least ``low`` bytes before the anchor.
        halves = (pieces.join(large, "key", "left_semi")
                  .withColumn("low", F.explode(F.array(F.col("low"), F.col("low") + reach)))
                  .withColumn("most", F.least("before", F.col("low") + reach - 1))
                  .withColumn("few", F.greatest(F.col("before") - F.col("places") + 1, "low")).where("most >= few")
                  .withColumn("bytes", F.substring("bytes", (F.col("before") - F.col("most") + 1).cast("int"),
                                                   (F.col("most") - F.col("few") + size).cast("int")))
                  .withColumns({"start": F.col("start") + F.col("before") - F.col("most"), "places": F.col("most") - F.col("few") + 1, "before": F.col("most")})
                  .withColumn("key", F.xxhash64("key", "low", F.substring("bytes", (F.col("most") - F.col("low") + 1).cast("int"), F.lit(size - reach + 1))))
                  .withColumn("piece", F.xxhash64("before", "bytes")).drop("most", "few"))
        halves = saved(halves, "halves")
        place = F.struct(*DOC, "start")
        same = saved(halves.groupBy("key", "piece").agg(F.sum("n").alias("all"), F.min(place).alias("first")), "same")
        halves = halves.join(same, ["key", "piece"])
        found.append(halves.where("n = 1 and all > 1").select(*DOC, "start", (F.col("start") + F.col("places") + size - 1).alias("end")))
        pieces = saved(halves.where(place == F.col("first")).withColumn("n", F.col("all")).drop("all", "first"), "pieces")


def _common(texts: list[bytes], order: list[int]) -> np.ndarray:
    """How many first bytes each text shares with the one before it in ``order``."""
    sizes = np.array([len(texts[i]) for i in order])
    out = np.zeros(len(order), np.int64)
    for s in range(0, len(order), 4096):  # some at a time, each with the last one before
        part = order[max(s - 1, 0):s + 4096]
        width = max(len(texts[i]) for i in part) + 1
        grid = np.frombuffer(b"".join(texts[i].ljust(width, b"\0") for i in part), np.uint8).reshape(len(part), width)
        differ = grid[1:] != grid[:-1]
        out[max(s, 1):s + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    out[1:] = np.minimum(out[1:], np.minimum(sizes[1:], sizes[:-1]))
    return out


def _intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Prefix length, first and last + 1 of all suffix intervals that share ``least`` bytes, inner ones first."""
    stack: list[tuple[int, int]] = []
    for at, depth in enumerate([*common[1:].tolist(), 0], 1):
        first = at - 1
        while stack and stack[-1][0] > depth:
            shared, first = stack.pop()
            yield shared, first, at
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(key: list[int], texts: list[bytes], before: list[int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of ``size`` bytes or more reach to the left and right of each text's anchor.

    Texts are distinct, and compared if their ``key`` is equal; 0 and 0 if nothing repeats.
    """
    left, right = [t[:b][::-1] for t, b in zip(texts, before)], [t[b:] for t, b in zip(texts, before)]
    array = sorted(range(len(texts)), key=lambda i: (key[i], right[i]))
    back = sorted(range(len(texts)), key=lambda i: (key[i], left[i]))
    keys = np.array(key)
    shared, extends = _common(right, array), _common(left, back)
    shared[1:][keys[array][1:] != keys[array][:-1]] = 0
    array, place = np.array(array), np.zeros(len(texts), np.int64)
    place[back] = np.arange(len(texts))
    reach = np.zeros((2, len(texts)), np.int64)
    for depth, first, last in _intervals(shared, max(1, size - max(before))):
        # In backward order, neighbours within the interval share most; their least common extension
        # in between is where the bytes before them differ.
        at = np.sort(place[array[first:last]])
        near = np.minimum.reduceat(extends[:at[-1] + 1], at[:-1] + 1)
        near = np.maximum(np.append(near, 0), np.append(0, near))
        long = near + depth >= size
        rows = np.array(back)[at[long]] if len(at) > 64 else [back[i] for i in at[long]]
        reach[0, rows] = np.maximum(reach[0, rows], near[long])
        reach[1, rows] = np.maximum(reach[1, rows], depth)
    return reach[0], reach[1]


def repeated_spans(documents: DataFrame, size: int, limit: int = LARGE) -> DataFrame:
    """``doc, copy`` and overlapping ``spans`` (start, end) that cover all repeated bytes; reads ``doc, copy, text``."""
    runs = saved(_runs(documents, size), "runs")
    place = F.min(F.struct(*DOC, "start", "places", "before")).alias("place")
    pieces = saved(runs.groupBy("key", "piece").agg(F.count("*").alias("n"), place).select("key", "piece", "n", "place.*"), "pieces")
    # Only anchors with several pieces, one of them without a copy, leave anything to compare.
    open_keys = saved(pieces.groupBy("key").agg(F.min("n").alias("least"), F.count("*").alias("size")).where("least = 1 and size > 1").select("key"), "keys")
    texts = saved(_with_bytes(pieces.join(open_keys, "key", "left_semi"), documents, size), "texts")
    texts, found = _split(texts, size, limit)
    buckets = max(1, -(-texts.count() // BUCKET))

    def compare(table: pa.Table) -> pa.Table:
        before = table["before"].to_numpy()
        left, right = maximal_repeats(table["key"].to_pylist(), table["bytes"].to_pylist(), before.tolist(), size)
        anchor = table["start"].to_numpy() + before
        table = table.select(DOC).append_column("start", pa.array(anchor - left)).append_column("end", pa.array(anchor + right))
        return table.filter(pa.array(right > 0))

    found.append(texts.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).groupBy("bucket")
                 .applyInArrow(compare, "doc long, copy long, start long, end long"))
    copies = runs.join(pieces.where("n > 1").select("key", "piece"), ["key", "piece"])
    found.append(copies.select(*DOC, "start", (F.col("start") + F.col("places") + size - 1).alias("end")))
    return (reduce(DataFrame.unionByName, found).groupBy(*DOC)
            .agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def remove_repeats(documents: DataFrame, size: int = 400, limit: int = LARGE) -> DataFrame:
    """Delete every byte covered by a string of ``size`` bytes that also starts anywhere else.

    Reads ``doc_id`` and ``text`` as UTF-8. All occurrences go, the first one too, in the
    same text or in others; strings may overlap, but don't cross texts. Returns one row
    per document: ``doc_id, n_bytes, n_removed, n_spans`` (removed runs) and the bytes
    ``kept``, which can begin or end inside a character. A null text is empty; shorter
    texts than ``size`` stay whole. Rows that repeat a document are copies of each
    other, so all their bytes go if there are enough. An empty table gives no rows, and
    other columns are ignored. Anchors with over ``limit`` distinct pieces are split.
    """
    if size < 2:
        raise ValueError("size must be at least 2")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc"), "text")
    # A null doc_id can't be joined; its text is told by the hash.
    marked = rows.withColumns({"copy": F.xxhash64("text"), "id": F.col("doc"), "doc": F.coalesce("doc", F.lit(-1))})
    spans = saved(repeated_spans(marked.select(*DOC, "text"), size, limit), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffers(batch.column(1))
            rows = []
            for i, (s, e) in enumerate(zip(starts[:-1], starts[1:])):
                found, text = batch.column(2)[i].values, data[s:e]
                removed = count = 0
                if found is not None:
                    begin, end = (np.sort(c.to_numpy(zero_copy_only=False)) for c in found.flatten())
                    # Sorted on their own, a start after all earlier ends opens a new run.
                    new = np.append(True, begin[1:] > end[:-1])
                    begin, end = begin[new], end[np.append(new[1:], True)]
                    removed, count = int((end - begin).sum()), len(begin)
                    text = np.concatenate([text[a:b] for a, b in zip(np.append(0, end), np.append(begin, len(text)))])
                rows.append((e - s, removed, count, text.tobytes()))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (marked.join(spans, DOC, "left").select("id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
