"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch holds signed changes: documents inserted, deleted, or counted anew. It adds
one small table of sums to the store; totals are the sum over all committed batches.
Each attempt at a batch writes to a folder of its own, and counts once that folder is
committed with the batch's name. So neither a batch that is sent again nor what a failed
attempt left behind changes anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.tokens import load_encoding, token_ids

GROUP = ["source", "lang", "tokenizer_version"]


def count_tokens(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``source, lang, tokenizer_version, tokens`` of every document; a null text has 0 tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            n = np.fromiter((len(token_ids(encoding, t.as_py())) for t in batch.column(2)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n)], ["source", "lang", "tokens"])

    return (documents.select(F.col("source").cast("string"), F.col("lang").cast("string"), "text")
            .mapInArrow(count, "source string, lang string, tokens long")
            .withColumn("tokenizer_version", F.lit(version)))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add these documents."""
    return counts.select(*GROUP, F.lit(1).cast("long").alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take these documents out again."""
    return counts.select(*GROUP, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(counts: DataFrame) -> DataFrame:
    """Changes for documents whose count was ``old_tokens`` and is now ``tokens``."""
    return counts.select(*GROUP, F.lit(0).cast("long").alias("documents"),
                         (F.col("tokens") - F.col("old_tokens")).alias("tokens"))


class TokenTotals:
    """Additive totals in a folder that driver and executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.deltas, self.commits = spark, f"{folder}/deltas", f"{folder}/commits"

    def _committed(self) -> DataFrame:
        try:
            return self.spark.read.schema("batch string, attempt string").parquet(self.commits)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "batch string, attempt string")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; returns False if a batch of that name is committed already."""
        if not self._committed().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        (changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
         .write.parquet(f"{self.deltas}/attempt={attempt}"))
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer_version, documents, tokens``; null sources and languages are groups too.

        Groups whose documents have all been deleted are left out.
        """
        names = self._committed().select("attempt")
        if names.isEmpty():
            return self.spark.createDataFrame([], "source string, lang string, tokenizer_version string, documents long, tokens long")
        deltas = self.spark.read.schema("source string, lang string, tokenizer_version string, documents long, tokens long, attempt string").parquet(self.deltas)
        return (deltas.join(names, "attempt", "left_semi").groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))
