"""Mix sources, languages and topics to target shares of tokens.

Token weights of all (source, language, topic) cells are raked: scaled to each
dimension's targets in turn, until all hold at once. Every document is then kept
with the probability that its cell's weight calls for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.tables import saved

ROUNDS = 5  # between two looks at the error
MAX_ROUNDS = 100


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text carries: licence terms, credentials, tables, figures, or prose."""
    return (F.when(text.isNull() | (F.trim(text) == ""), "none")
            .when(text.rlike(r"(?i)\blicen[sc]e"), "licence")
            .when(text.contains(" | "), "table")
            .when(text.rlike(r"\d{3}"), "figures").otherwise("prose"))


def flattened_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Targets that lie between the present shares (``power`` 1) and equal ones (0)."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    return sums.withColumn("target", F.col("target") / F.sum("target").over(Window.partitionBy()))


def raked_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``, so that weighted tokens have the target shares.

    Each table of ``targets`` has the dimension's column and ``target``. Values without a
    target, or with a target of 0, get weight 0; cells without tokens keep none. Stops
    when all shares are within ``tolerance``, or after ``MAX_ROUNDS`` if the targets
    contradict each other.
    """
    for name, table in targets.items():
        table = table.select(F.col(name).alias("_value"), F.col("target").cast("double").alias(f"_{name}"))
        cells = (cells.join(table, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
                 .withColumn(f"_{name}", F.coalesce(f"_{name}", F.lit(0.0))))
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(0, MAX_ROUNDS, ROUNDS):
        for _ in range(ROUNDS):
            for name in targets:
                mass = F.sum(F.col("weight") * F.col("tokens")).over(Window.partitionBy(name))
                cells = cells.withColumn("weight", F.when(mass > 0, F.col("weight") * F.col(f"_{name}") / mass).otherwise(0.0))
        cells = saved(cells, "weights")
        total = cells.agg(F.sum(F.col("weight") * F.col("tokens"))).first()[0] or 1.0
        errors = [cells.groupBy(name).agg(F.abs(F.sum(F.col("weight") * F.col("tokens")) / total - F.max(f"_{name}")).alias("e"))
                  .agg(F.max("e")).first()[0] or 0.0 for name in targets]
        if max(errors, default=0.0) <= tolerance:
            break
    return cells.drop(*(f"_{name}" for name in targets))


def mix_documents(documents: DataFrame, targets: dict[str, DataFrame] | None = None, power: float = 0.95,
                  seed: int = 7) -> DataFrame:
    """Sample documents so that tokens have target shares by ``source``, ``lang`` and topic.

    Tokens are counted as runs of non-space characters. Without ``targets``, each
    dimension's present shares are raised to ``power`` and scaled to 1. The cell that
    needs most is kept whole and others in proportion, so the sample is the largest that
    meets the targets without repeating a document. Returns the kept rows and all
    columns of ``documents`` with ``topic`` and the probability ``keep_rate``, which
    replace columns of these names. The draw depends on doc_id and text alone. Null
    sources and languages are values of their own. Texts without tokens have no weight
    to calibrate and stay, at rate 1.
    """
    names = ["source", "lang", "topic"]
    rows = (documents.drop("topic", "keep_rate").withColumn("topic", topic_of(F.col("text")))
            .withColumn("_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))))
    cells = saved(rows.groupBy(*names).agg(F.sum("_tokens").alias("tokens")).where("tokens > 0"), "cells")
    weights = raked_weights(cells, targets or {n: flattened_targets(cells, n, power) for n in names})
    rates = weights.select(*(F.col(n).alias(f"_{n}") for n in names),
                           (F.col("weight") / F.max("weight").over(Window.partitionBy())).alias("_rate"))
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(rates, same[0] & same[1] & same[2], "left")
            .withColumn("keep_rate", F.when(F.col("_tokens") == 0, 1.0).otherwise(F.coalesce("_rate", F.lit(0.0))))
            .where(draw < F.col("keep_rate")).drop("_tokens", "_rate", *(f"_{n}" for n in names)))
