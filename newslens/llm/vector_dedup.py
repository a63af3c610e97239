"""Near-duplicate vectors through lattice hashing.

Each table projects unit vectors at random onto eight dimensions and rounds the
result to the nearest point of the E8 lattice, whose cells are close to spheres.
A vector lives in its nearest cell and is also looked up in the next nearest ones;
vectors that meet in any table are compared by their exact cosine. Equal vectors
stand for each other, and crowded cells are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.tables import components, saved
from newslens.llm.words import mix

TABLES = 10
CELLS = 4  # cells of each vector in a table: its own, then those it is looked up in
WIDTH = 1.0  # size of the lattice in units of the projection's standard deviation per unit of length
BLOCK = 1024  # members of a cell that are compared at once


def nearest_cells(y: np.ndarray) -> np.ndarray:
    """For points in eight dimensions, near E8 points by distance, in half units.

    E8 is the union of the whole-number points with an even sum and their shift by
    one half. The nearest point of either kind is the rounded one, with the least
    certain coordinate rounded the other way if the sum is odd; the next one differs
    in one or two uncertain coordinates.
    """
    found, gaps, row = [], [], np.arange(len(y))
    for shift in (0.0, 0.5):
        near = np.round(y - shift)
        error = y - shift - near
        doubt = np.argsort(-np.abs(error), axis=1)
        turn = np.where(error < 0, -1.0, 1.0)
        odd = near.sum(axis=1) % 2 != 0
        for second in (False, True):
            point = near.copy()
            first = odd & (not second) | ~odd & second
            point[row[first], doubt[first, 0]] += turn[row[first], doubt[first, 0]]
            if second:
                point[row, doubt[:, 1]] += turn[row, doubt[:, 1]]
            found.append(point + shift)
            gaps.append(((y - point - shift) ** 2).sum(axis=1))
    order = np.argsort(np.stack(gaps, axis=1), axis=1, kind="stable")[:, :CELLS]
    return np.round(2 * np.stack(found, axis=1)[row[:, None], order]).astype(np.int64)


def _cells(unit: np.ndarray, label: np.ndarray, seed: int) -> np.ndarray:
    """Cell numbers by vector, table and nearness."""
    draw, out = np.random.default_rng([seed, unit.shape[1]]), []
    for table in range(TABLES):
        points = nearest_cells(unit @ draw.normal(size=(unit.shape[1], 8)) / WIDTH)
        key = mix(label.astype(np.int64).view(np.uint64) * np.uint64(TABLES) + np.uint64(table))[:, None]
        for k in range(8):
            key = mix(key * np.uint64(3) + points[:, :, k].view(np.uint64))
        out.append(key.view(np.int64))
    return np.stack(out, axis=1)


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # else squares of very small or large numbers are lost
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cell in which two vectors meet first, by their cells in all tables.

    Where both home cells hold the two, the smaller number counts, so that each cell
    finds the same answer in whatever order its members arrive.
    """
    out, open_rows = np.zeros(len(a), dtype=np.int64), np.ones(len(a), dtype=bool)
    for table in range(a.shape[1]):
        x, y = a[:, table], b[:, table]
        in_x, in_y = (y == x[:, :1]).any(axis=1), (x == y[:, :1]).any(axis=1)
        now = open_rows & (in_x | in_y)
        home = np.where(in_x, x[:, 0], y[:, 0])
        out[now] = np.where(in_x & in_y, np.minimum(x[:, 0], y[:, 0]), home)[now]
        open_rows &= ~now
    return out


def _compare(cell: int, part: np.ndarray, ids: np.ndarray, copies: np.ndarray, cells: np.ndarray, x: np.ndarray,
             least: float) -> tuple[np.ndarray, ...]:
    """Links of each member that this cell counts, and a smaller or equal id it is joined to."""
    home = (cells[:, :, 0] == cell).any(axis=1)
    linked = x @ x.T >= least
    linked &= home[:, None] | home
    if part.any() and not part.all():  # members of two blocks: only pairs between them
        linked &= part[:, None] != part
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    links = np.zeros(len(ids), dtype=np.int64)
    for at in range(0, len(a), 1 << 16):
        p, q = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        mine = _first_meeting(cells[p], cells[q]) == cell
        np.add.at(links, p[mine], copies[q[mine]])
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        if (new == low).all():
            return links, low
        low = new


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, seed: int = 7) -> DataFrame:
    """Group vectors of equal label whose cosine is ``least`` or more.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable by links) and ``kept`` (whether that is the vector
    itself). Every reported link is exact; lattice hashing may miss a few. Rows with
    a null id or label, and vectors that are null, empty, all zero or hold null,
    infinite or NaN components, link with nothing and are kept. Vectors of different
    lengths don't link. Rows that repeat an id count as one more vector each.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    sound = (vectors.where("vec_id is not null and label is not null and embedding is not null")
             .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                    & F.exists("embedding", lambda x: x != 0)))
    classes = (sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
               .withColumn("kind", F.hash("label").cast("long") * 65536 + F.size("embedding")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(np.asarray(batch.column(3).offsets))
            for n in np.unique(size):
                part = batch.filter(pa.array(size == n))
                cells = _cells(_unit(part.column(3)), part.column(2).to_numpy(), seed)
                cells = pa.array(list(cells.reshape(len(cells), -1)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, cells], ["id", "copies", "kind", "embedding", "cells"])

    schema = "id long, copies long, kind long, embedding array<double>, cells array<long>"
    table = saved(classes.select("id", "copies", "kind", F.col("embedding").cast("array<double>"))
                  .mapInArrow(hashed, schema), "cells")
    met = Window.partitionBy("cell")
    shared = (table.select("id", F.posexplode("cells").alias("at", "cell"))
              .withColumns({"n": F.count("*").over(met), "homes": F.count_if(F.col("at") % CELLS == 0).over(met)})
              .where("n > 1 and homes > 0")
              .withColumn("parts", F.ceil(F.col("n") / BLOCK))
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
              .select("id", "cell", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("q"))
              .select("id", "cell", F.least("part", "q").alias("i"), F.greatest("part", "q").alias("j"), "part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(last: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            keys = np.stack([rows.column(i).to_numpy() for i in range(3)], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts, ends = [0, *edges], [*edges, len(keys)]
            held[:] = [] if last else [rows.slice(starts[-1])]
            part, ids, copies = (rows.column(i).to_numpy() for i in range(3, 6))
            cells = rows.column(6).flatten().to_numpy().reshape(len(keys), TABLES, -1)
            out = []
            for at, to in zip(starts, ends) if last else zip(starts[:-1], ends[:-1]):
                s, size = slice(at, to), np.diff(np.asarray(rows.column(7).slice(at, to - at).offsets))
                if to - at > 1 and (size == size[0]).all():
                    links, low = _compare(keys[at, 0], part[s] != keys[at, 1], ids[s], copies[s], cells[s],
                                          _unit(rows.column(7).slice(at, to - at)), least)
                    some = (links > 0) | (low < ids[s])
                    out.append((ids[s][some], links[some], low[some]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "links", "low"])

        for batch in batches:
            held.append(batch)
            yield from done(False)
        if held:
            yield from done(True)

    found = saved(shared.join(table.select("id", "copies", "cells", "embedding"), "id")
                  .select("cell", "i", "j", "part", "id", "copies", "cells", "embedding")
                  .repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
                  .mapInArrow(compare, "id long, links long, low long"), "found")
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    known = (classes.select("label", "embedding", "id", "copies")
             .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "embedding", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (vectors.join(known, ["label", "embedding"], "left")
            .withColumns({"component": F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))})
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
                    F.col("component").alias("component_id"),
                    F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept")))
