"""Exact Jaccard join of documents on word shingles, through token-combination prefixes.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. Sets with that overlap share a token among the first
``n - ceil(0.8 n) + 1`` tokens of each, in any order common to all documents.
Tokens are ordered from rare to frequent, by a table of counts over the whole
corpus. A document whose prefix is all rare is indexed by its single prefix
tokens. If the first token that two documents share is a frequent one, all they
share are frequent, and they share ``k`` of them in prefixes longer by ``k - 1``;
dealt into ``k - 1`` slots, two of the ``k`` share a slot. So frequent tokens are
indexed as pairs within a slot, which few unrelated documents have in common.

Every indexed key first links its members to one hub, and to others as long as that
joins many; only members that no verified link has joined are then compared with each
other. Copies with equal sets stand for each other throughout. Before any sets are
compared, 512 bits of each document tell whether it has an odd number of tokens in each
of 512 classes. Every bit in which two documents differ is a token that only one has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.tables import components, saved
from newslens.llm.words import mix, shingle_sets

SHARE = 80  # per cent of the union that linked documents have in common
MAX_SLOTS = 1 << 26
MARKS = 1 << 23
PARITY_BITS = 512


def _needed(n: int) -> int:
    """Least overlap of a set of ``n`` with any set it links to."""
    return -(-SHARE * n // 100)


def count_levels(documents: DataFrame) -> np.ndarray:
    """Frequency level of every token slot, counted over all documents.

    Level 0 is rare. The table has 16 slots a document, at most ``MAX_SLOTS``
    (64 MB); tokens that share a slot share its count, which costs time but no
    link, as any common order of tokens gives the same result.
    """
    slots = 1 << int(np.clip(np.ceil(np.log2(16 * documents.count() + 1)), 16, np.log2(MAX_SLOTS)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, size = np.zeros(slots, dtype=np.uint32), [], 0
        for batch in batches:
            for s in shingle_sets(batch.column(0)):
                held.append((s & np.uint64(slots - 1)).astype(np.uint32))
                size += len(s)
                if size > 1 << 21:
                    table += np.bincount(np.concatenate(held), minlength=slots).astype(np.uint32)
                    held, size = [], 0
        if held:
            table += np.bincount(np.concatenate(held), minlength=slots).astype(np.uint32)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([zlib.compress(table.tobytes(), 1)], pa.binary())})

    def add(a: bytes, b: bytes) -> bytes:
        one, two = (np.frombuffer(zlib.decompress(x), dtype=np.uint32) for x in (a, b))
        return zlib.compress((one + np.minimum(two, ~one)).tobytes(), 1)

    parts = documents.select("text").mapInArrow(count, "counts binary").rdd.map(lambda r: bytes(r[0]))
    if parts.getNumPartitions() == 0:
        return np.zeros(slots, dtype=np.uint8)
    table = np.frombuffer(zlib.decompress(parts.treeReduce(add, depth=3)), dtype=np.uint32)
    often = 32 + 4 * table.mean()
    return np.where(table > often, np.log2(np.maximum(table, 1)), 0).astype(np.uint8)


def index_keys(tokens: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int]:
    """Index keys of one document, and the number of its rare tokens."""
    n = len(tokens)
    if n == 0:
        return tokens, 0
    level = levels[tokens & np.uint64(len(levels) - 1)]
    rare = int(np.count_nonzero(level == 0))
    spare = n - _needed(n)
    if rare > spare:
        return np.sort(tokens[level == 0])[:spare + 1], rare
    tokens = tokens[np.lexsort((tokens, level))]
    keys = [tokens[:rare]]
    # Linked sets differ in size by a fifth at most, so they meet in the band of the larger.
    for band in {n.bit_length(), (n * 100 // SHARE).bit_length()}:
        slots = max(1, (1 << band) // 32)
        frequent = tokens[rare:spare + slots + 1]
        if _needed(n) <= slots or n <= slots + 1:  # too small to be sure of so many common tokens
            keys.append(mix(tokens[rare:spare + 1] + np.uint64(band)))
        slot = mix(frequent) % np.uint64(slots)
        order = np.lexsort((frequent, slot))
        frequent, slot = frequent[order], slot[order]
        for step in range(1, len(frequent)):
            same = slot[step:] == slot[:-step]
            if not same.any():
                break
            keys.append(mix(frequent[:-step][same] * np.uint64(3) + mix(frequent[step:][same] + np.uint64(band))))
    return np.unique(np.concatenate(keys)), rare


def parities(tokens: np.ndarray) -> np.ndarray:
    """One bit for each class of tokens: whether the set has an odd number of them."""
    classes = ((tokens >> np.uint64(20)) % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64)


def _sketches(documents: DataFrame, levels: np.ndarray) -> DataFrame:
    table = documents.sparkSession.sparkContext.broadcast(levels)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digest, rare, keys, odd = [], [], [], [], []
            for s in shingle_sets(batch.column(1)):
                k, r = index_keys(s, table.value)
                n.append(len(s))
                digest.append(np.sum(mix(s + np.uint64(len(s))), dtype=np.uint64).astype(np.int64))
                rare.append(r)
                keys.append(k.view(np.int64))
                odd.append(parities(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.int64()), pa.array(rare, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "rare", "keys", "odd"])

    return documents.mapInArrow(sketch, "doc_id long, n_shingles long, digest long, rare long, keys array<long>, "
                                "odd array<long>")


def _mark(ids: pa.Array) -> np.ndarray:
    return (mix(ids.fill_null(0).to_numpy().view(np.uint64)) % np.uint64(MARKS)).astype(np.int64)


def _sets(documents: DataFrame, marked: np.ndarray) -> DataFrame:
    """Shingle sets of all documents whose mark is set."""
    marks = documents.sparkSession.sparkContext.broadcast(marked)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks.value[_mark(batch.column(0))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())],
                ["doc_id", "tokens"])

    return documents.mapInArrow(sets, "doc_id long, tokens binary")


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` of documents whose sets are similar enough."""
    def mark(ids: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MARKS, dtype=bool)
        for batch in ids:
            bits[_mark(batch.column(0))] = True
        yield pa.RecordBatch.from_pydict({"bits": pa.array([zlib.compress(np.packbits(bits).tobytes(), 1)], pa.binary())})

    def either(a: bytes, b: bytes) -> bytes:
        one, two = (np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in (a, b))
        return zlib.compress((one | two).tobytes(), 1)

    # A bitmap of fixed size tells which texts are worth reading again, so texts aren't shuffled.
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    parts = named.mapInArrow(mark, "bits binary").rdd.map(lambda r: bytes(r[0]))
    if pairs.isEmpty():
        return pairs
    bits = np.unpackbits(np.frombuffer(zlib.decompress(parts.treeReduce(either, depth=3)), dtype=np.uint8))
    sets = saved(_sets(documents, bits.astype(bool)), "sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= SHARE * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    rows = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y")), "b"))
    return rows.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.
    Texts that are null or have no words have 0 shingles and link with nothing.
    Rows with a null doc_id take no part: their component_id is null. Rows that
    repeat a doc_id with equal text get equal results; with different texts, the
    doc_id links with what any of them links with. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = saved(_sketches(documents, count_levels(documents)), "sketches")
    some = docs.where("n_shingles > 0 and doc_id is not null")
    # Saved before it is joined, so that Spark can split a text with very many copies.
    classes = saved(some.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "classes")
    key = Window.partitionBy("key")
    least = lambda n: f"ceil({SHARE} * {n} / 100)"
    shared = saved(
        some.join(classes, ["digest", "n_shingles", "doc_id"], "left_semi")
        .select("doc_id", F.col("n_shingles").alias("n"), "rare", F.explode("keys").alias("key"))
        .withColumn("plain", F.expr(f"rare > n - {least('n')}"))
        .withColumns({"low": F.min("doc_id").over(key), "high": F.max("doc_id").over(key)})
        .where("low < high").select("key", "doc_id", "n", "rare", "plain"), "shared")

    near = f"100 * least(n, m) >= {SHARE} * greatest(n, m)"
    differ = " + ".join(f"bit_count(odd[{i}] ^ other_odd[{i}])" for i in range(PARITY_BITS // 64))
    close = f"{100 + SHARE} * ({differ}) <= {100 - SHARE} * (n + m)"
    bits = some.select("doc_id", F.col("n_shingles").alias("n"), "odd")
    others = bits.toDF("other", "m", "other_odd")
    ordered = [F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")]
    left, tried, links, turn = shared.withColumn("component", F.col("doc_id")), None, None, 0
    while True:
        # The first hub has the fewest rare tokens, so it may be what the others were copied from.
        first = F.xxhash64(F.lit(turn), "doc_id") if turn else F.col("rare")
        hub = F.min(F.struct(first.alias("first"), "doc_id", "n", "component")).over(key)
        spokes = saved(left.withColumn("hub", hub).where("component <> hub.component")
                       .select("doc_id", "n", F.col("hub.doc_id").alias("other"), F.col("hub.n").alias("m"))
                       .where(near).select(*ordered).distinct(), "spokes")
        likely = saved(spokes.join(bits.withColumnRenamed("doc_id", "a"), "a")
                       .join(others.withColumnRenamed("other", "b"), "b").where(close).select("a", "b").distinct(), "likely")
        found = saved(_linked(likely, documents), "links")
        tried = spokes if tried is None else tried.unionByName(spokes)
        links = found if links is None else links.unionByName(found)
        groups = components(links).withColumnRenamed("node", "doc_id")
        left = saved(shared.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
                     .withColumns({"low": F.min("component").over(key), "high": F.max("component").over(key)})
                     .where("low < high").drop("low", "high"), "unjoined")
        turn += 1
        if 5 * found.count() <= spokes.count():  # hubs no longer gather much
            break
    left = saved(left.join(bits, ["doc_id", "n"]), "compared")
    other = left.select("key", F.col("doc_id").alias("other"), F.col("n").alias("m"), F.col("plain").alias("even"),
                        F.col("component").alias("apart"), F.col("odd").alias("other_odd"))
    # Next to a plain document, shared keys are all tokens that two prefixes share. Behind the
    # prefix that ends first, no more can be shared than that document has left.
    reach = f"tokens + {least('greatest(n, m)')} - 1 >= {SHARE} * (n + m) / {100 + SHARE}"
    rest = saved(left.join(other, "key").where(f"component < apart and {near} and {close}")
                 .groupBy(*ordered).agg(F.count("*").alias("tokens"), F.max("n").alias("n"), F.max("m").alias("m"),
                                        F.max(F.col("plain") | F.col("even")).alias("plain"))
                 .where(f"not plain or {reach}").select("a", "b").join(tried, ["a", "b"], "left_anti"), "rest")
    links = links.unionByName(saved(_linked(rest, documents), "links"))
    # A doc_id with several texts joins the classes of all of them.
    same = (some.select("doc_id", "digest", "n_shingles")
            .join(classes.withColumnRenamed("doc_id", "first"), ["digest", "n_shingles"])
            .where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    groups = components(links.unionByName(same)).withColumnRenamed("node", "doc_id")
    return (docs.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
