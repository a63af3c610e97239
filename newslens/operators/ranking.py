"""Key-sentence ranking: sentence pairs, similarity graph, TextRank, top-k.

Groups (the sentences of one event or article) are split into sub-blocks of
at most ``block`` sentences before pairing, so a very large group becomes
many bounded block pairs instead of one task holding all of its pairs; the
strongest edges are cut per block pair first and then per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.similarity import norm
from newslens.session import checkpoint_root

DEFAULT_BLOCK = 512
LOCAL_RANK_MAX_NODES = 200_000


def number_sentences(rows: DataFrame, group: str, order: str, name: str = "sent_idx") -> DataFrame:
    """Number each group's rows from 0 in ``order``."""
    w = Window.partitionBy(group).orderBy(order)
    return rows.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def group_pairs(nodes: DataFrame, group: str = "group_id", idx: str = "sent_idx",
                payload: list[str] | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """All pairs ``src < dst`` within each group, with ``payload`` columns of
    both ends suffixed ``_src`` / ``_dst``.

    A group of ``n`` sentences is cut into ``ceil(n / block)`` sub-blocks by
    sentence number; each side is copied once per sub-block of the other and
    the equi-join runs on (group, sub-block, sub-block).
    """
    payload = payload or []
    sizes = nodes.groupBy(group).agg(F.count("*").alias("_n"))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block))).cast("int")
    blocked = (nodes.join(sizes, group)
               .withColumn("_nb", nb)
               .withColumn("_sb", F.pmod(F.col(idx), F.col("_nb")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = blocked.select(group, F.col(idx).alias("src"), F.col("_sb").alias("_a"),
                          other.alias("_b"), *[F.col(p).alias(f"{p}_src") for p in payload])
    right = blocked.select(group, F.col(idx).alias("dst"), F.col("_sb").alias("_b"),
                           other.alias("_a"), *[F.col(p).alias(f"{p}_dst") for p in payload])
    return (left.join(right, [group, "_a", "_b"]).filter(F.col("src") < F.col("dst")))


def unit_vector(v: Column) -> Column:
    """``v / |v|``; null for an all-zero vector."""
    n = norm(v)
    return F.when(n > 0, F.transform(v, lambda x: x / n))


def similarity_edges(nodes: DataFrame, group: str = "group_id", block: int = DEFAULT_BLOCK,
                     both_directions: bool = True) -> DataFrame:
    """Cosine of every sentence pair of a group with defined vectors.

    ``nodes`` holds ``(group, sent_idx, vector)``; vectors are normalised
    once per sentence, so each pair costs one dot product.
    """
    unit = nodes.select(group, "sent_idx", unit_vector(F.col("vector")).alias("u")) \
                .filter(F.col("u").isNotNull())
    pairs = group_pairs(unit, group, "sent_idx", ["u"], block)
    sim = F.aggregate(F.zip_with("u_src", "u_dst", lambda x, y: x * y), F.lit(0.0),
                      lambda s, v: s + v)
    edges = pairs.select(group, "src", "dst", "_a", "_b", sim.alias("similarity"))
    if not both_directions:
        return edges
    return edges.select(group, F.inline(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"), "similarity"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), "similarity"))))


def _strongest_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each meeting of one or two sub-blocks of a group, its ``most`` strongest pairs."""
    for batch in batches:
        made = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))]
        for row, (meeting, most) in enumerate(zip(batch.column("members"), batch.column("most").to_pylist())):
            idx, part = (meeting.values.field(name).to_numpy() for name in ("sent_idx", "part"))
            x = meeting.values.field("vector").flatten().to_numpy().reshape(len(idx), -1)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
            if batch.column("pair")[row].as_py() and part.min() == part.max():
                continue  # the other sub-block has no sentence with a vector
            cosine = x[left] @ x[right].T
            # Inside a sub-block each pair is seen from both sides, and taken from one.
            i, j = np.nonzero(idx[left][:, None] < idx[right] if part.min() == part.max() else np.ones(cosine.shape, bool))
            src, dst = np.minimum(idx[left[i]], idx[right[j]]), np.maximum(idx[left[i]], idx[right[j]])
            best = np.lexsort((dst, src, -np.round(cosine[i, j], batch.column("digits")[row].as_py())))[:most]
            made.append((np.full(len(best), row), src[best], dst[best], cosine[i, j][best]))
        row, src, dst, cosine = map(np.concatenate, zip(*made))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(src), pa.array(dst), pa.array(cosine),
                                          batch.column("most").take(pa.array(row))], [batch.schema.names[0], "src", "dst", "similarity", "_k"])


def sentence_graph(nodes: DataFrame, group: str = "group_id", edge_factor: float = 0.5,
                   digits: int = 6, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Keep the ``floor(edge_factor * n)`` strongest pairs of each group of
    ``n`` sentences (cosine rounded to ``digits``, ties by src then dst).

    Sub-blocks of a group meet in one row each, which only their strongest pairs leave;
    so neither vectors nor cosines of all pairs are shuffled.
    """
    sizes = nodes.groupBy(group).agg(F.count("*").alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_other")
    members = (nodes.select(group, F.col("sent_idx").cast("int"), F.col("vector").cast("array<double>")).filter(norm(F.col("vector")) > 0)
               .join(sizes.select(F.col(group).alias("_g"), "_n", blocks.alias("_nb")), F.col(group).eqNullSafe(F.col("_g")))
               .withColumn("part", F.pmod("sent_idx", "_nb")).select("*", other))
    meetings = (members.groupBy(group, F.least("part", "_other").alias("_a"), F.greatest("part", "_other").alias("_b"))
                .agg(F.floor(F.lit(edge_factor) * F.first("_n")).cast("int").alias("most"),
                     F.collect_list(F.struct("sent_idx", "part", "vector")).alias("members"))
                .select(group, "most", "members", (F.col("_a") < F.col("_b")).alias("pair"), F.lit(digits).alias("digits")))
    edges = meetings.mapInArrow(_strongest_pairs, f"{group} {dict(nodes.dtypes)[group]}, src int, dst int, similarity double, _k int")
    per_group = Window.partitionBy(group).orderBy(F.desc(F.round("similarity", digits)), "src", "dst")
    return (edges.withColumn("_r", F.row_number().over(per_group)).filter(F.col("_r") <= F.col("_k"))
            .select(group, "src", "dst", "similarity"))


def _rank_local(iterations: int, damping: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores of all sentences of many groups, which take every round together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            src, dst = (lists.flatten().field(name) for name in ("src", "dst"))
            node = dst.is_null().to_numpy(zero_copy_only=False)
            # A sentence's place follows from its group and number.
            place = lambda at, idx: (at.astype(np.int64) << 32) + idx.to_numpy(zero_copy_only=False).astype(np.int64)
            ids = np.sort(place(row[node], src.filter(pa.array(node))))
            ends = [np.searchsorted(ids, place(row[~node], c.filter(pa.array(~node))), "right") - 1 for c in (src, dst)]
            a, b = np.concatenate(ends), np.concatenate(ends[::-1])
            deg = np.maximum(np.bincount(a, minlength=len(ids)), 1)
            s = np.ones(len(ids))
            for _ in range(iterations):
                s = (1.0 - damping) + damping * np.bincount(b, weights=(s / deg)[a], minlength=len(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids >> 32)), pa.array((ids & 0xFFFFFFFF).astype(np.int32)), pa.array(s)],
                                             [batch.schema.names[0], "sent_idx", "score"])
    return run


def text_rank(nodes: DataFrame, edges: DataFrame, group: str = "group_id",
              iterations: int = 100, damping: float = 0.9,
              max_local_nodes: int = LOCAL_RANK_MAX_NODES) -> DataFrame:
    """Synchronous, unweighted TextRank from 1.0 for a fixed number of rounds:
    ``s(v) = (1 - d) + d * sum(s(u) / deg(u))`` over undirected neighbours.

    Groups up to ``max_local_nodes`` sentences are one row each, and run the rounds
    inside one task, many groups at once; larger groups run them as distributed
    join rounds.
    """
    keyed_nodes = nodes.select(group, "sent_idx")
    keyed_edges = edges.select(F.col(group).alias("_eg"), "src", "dst")
    types = dict(nodes.dtypes)
    schema = f"{group} {types[group]}, sent_idx int, score double"

    def rank_local(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        both = (nodes.select(group, F.col("sent_idx").cast("int").alias("src"), F.lit(None).cast("int").alias("dst"))
                .unionByName(edges.select(F.col("_eg").alias(group), F.col("src").cast("int"), F.col("dst").cast("int"))))
        return (both.groupBy(group).agg(F.collect_list(F.struct("src", "dst")).alias("rows"))
                .mapInArrow(_rank_local(iterations, damping), schema))

    sizes = keyed_nodes.groupBy(group).agg(F.count("*").alias("_n"))
    large = sizes.filter(F.col("_n") > max_local_nodes).select(F.col(group).alias("_g"))
    if large.limit(1).count() == 0:
        return rank_local(keyed_nodes, keyed_edges)
    large = large.persist()

    def part(df: DataFrame, key: str, how: str) -> DataFrame:
        return df.join(large, df[key] == large["_g"], how).select(*df.columns)

    local = rank_local(part(keyed_nodes, group, "left_anti"), part(keyed_edges, "_eg", "left_anti"))
    big_edges = part(keyed_edges, "_eg", "left_semi").withColumnRenamed("_eg", group)
    distributed = text_rank_rounds(part(keyed_nodes, group, "left_semi"), big_edges,
                                   group, iterations, damping)
    return local.unionByName(distributed)


def text_rank_rounds(nodes: DataFrame, edges: DataFrame, group: str = "group_id",
                     iterations: int = 100, damping: float = 0.9,
                     checkpoint_every: int = 10) -> DataFrame:
    """TextRank as join-and-sum rounds, for groups too large for one task.

    Lineage is cut with a reliable checkpoint every ``checkpoint_every``
    rounds, so a lost executor recomputes at most that many rounds.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select(group, "src", "dst").unionByName(
        edges.select(group, F.col("dst").alias("src"), F.col("src").alias("dst")))
    deg = both.groupBy(group, "src").agg(F.count("*").alias("deg"))
    links = both.join(deg, [group, "src"]).persist()
    scores = nodes.select(group, "sent_idx", F.lit(1.0).alias("score"))
    for i in range(iterations):
        incoming = (links.join(scores.withColumnRenamed("sent_idx", "src"), [group, "src"])
                    .groupBy(group, "dst").agg(F.sum(F.col("score") / F.col("deg")).alias("_in")))
        scores = (nodes.select(group, "sent_idx")
                  .join(incoming.withColumnRenamed("dst", "sent_idx"), [group, "sent_idx"], "left")
                  .select(group, "sent_idx",
                          (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                          .alias("score")))
        if (i + 1) % checkpoint_every == 0:
            scores = scores.checkpoint()
    return scores.select(group, F.col("sent_idx").cast("int"), "score")


def top_sentences(scores: DataFrame, group: str = "group_id", k: int = 2,
                  digits: int = 6) -> DataFrame:
    """The ``k`` best scores per group (rounded to ``digits``; ties by index)."""
    w = Window.partitionBy(group).orderBy(F.desc(F.round("score", digits)), "sent_idx")
    return (scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(group, "rank", "sent_idx", "score"))


def key_sentences(nodes: DataFrame, group: str = "group_id", k: int = 2,
                  iterations: int = 100, damping: float = 0.9,
                  edge_factor: float = 0.5, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Graph, rank and top-k for every group in one job.

    ``nodes`` holds ``(group, sent_idx, vector)``.
    """
    graph = sentence_graph(nodes, group, edge_factor, block=block)
    return top_sentences(text_rank(nodes, graph, group, iterations, damping), group, k)
