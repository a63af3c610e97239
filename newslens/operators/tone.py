"""A tone classifier for whole articles, learned from labelled ones.

Features are the characters and pairs of neighbouring characters that a text holds, so
no dictionary limits what can be learned. Those that depend most on the label are kept.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, UnivariateFeatureSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ("neg", "neutral", "pos")
SLOTS = 1 << 16  # hashed characters and pairs
KEPT = 1000  # features that the classifier weighs


def train_tone(articles: DataFrame, slots: int = SLOTS, kept: int = KEPT) -> PipelineModel:
    """Learn from ``text`` and ``label``, one of ``LABELS``. The model can be saved and loaded."""
    rows = articles.select("text", (F.array_position(F.lit(list(LABELS)), F.col("label")) - 1).cast("double").alias("target"))
    selector = UnivariateFeatureSelector(featuresCol="shown", outputCol="features", labelCol="target", selectionMode="numTopFeatures")
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="characters", pattern=r"\S", gaps=False, toLowercase=False),
        NGram(inputCol="characters", outputCol="pairs", n=2),
        SQLTransformer(statement="SELECT *, concat(characters, pairs) AS pieces FROM __THIS__"),
        HashingTF(inputCol="pieces", outputCol="shown", numFeatures=slots, binary=True),
        selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(kept),
        NaiveBayes(labelCol="target", modelType="bernoulli"),
    ]).fit(rows)


def label_tone(articles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted``, one of ``LABELS``, to articles with ``text``."""
    return (model.transform(articles).withColumn("predicted", F.get(F.lit(list(LABELS)), F.col("prediction").cast("int")))
            .select(*articles.columns, "predicted"))


def label_scores(labelled: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each of ``LABELS``, from the columns ``label`` and ``predicted``.

    Always one row per label; a share of nothing is null.
    """
    def row(of: str) -> Column:
        gold, given = F.col("label") == of, F.col("predicted") == of
        return F.struct(F.lit(of).alias("label"), F.count_if(gold).alias("n_gold"),
                        F.count_if(given).alias("n_predicted"), F.count_if(gold & given).alias("n_correct"))

    correct, predicted, gold = F.col("n_correct"), F.col("n_predicted"), F.col("n_gold")
    return labelled.agg(F.array(*map(row, LABELS)).alias("rows")).select(F.inline("rows")).select(
        "*", F.try_divide(correct, predicted).alias("precision"), F.try_divide(correct, gold).alias("recall"),
        F.try_divide(2 * correct, gold + predicted).alias("f1"))
