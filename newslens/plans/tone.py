"""Learn the tone of news from editors' labels, and compare the result with the word lists."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import sentiment as S
from newslens.operators.tone import label_scores, label_tone, train_tone
from newslens.plans import text as TP
from newslens.session import work_dir
from newslens.sources.tables import read_table


def labelled_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text, label)`` of articles that editors labelled, one for each url."""
    label = F.when(F.col("sentiment") == 1, "pos").when(F.col("sentiment") == -1, "neg").when(F.col("sentiment") == 0, "neutral")
    rows = (read_table(spark, folder, "news_info").where(F.col("content").isNotNull())
            .select(F.col("news_id").alias("doc_id"), "url", F.col("content").alias("text"), label.alias("label"))
            .where(F.col("label").isNotNull()))
    # Only ids are grouped; texts stay where they are until the join.
    first = rows.groupBy("url").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return rows.join(first, "doc_id", "left_semi").select("doc_id", "text", "label")


def learned_sentiment_f1(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Precision, recall and F1 of the word lists and of a trained classifier on unseen articles.

    A fifth of the editors' labels is held out. The classifier is saved at ``model_path``
    and labels new articles with :func:`newslens.operators.tone.label_tone`.
    """
    model_path = model_path or work_dir(spark, "tone_model")
    articles = labelled_articles(spark, folder)
    held_out = F.col("doc_id") % 5 == 0
    train_tone(articles.where(~held_out)).write().overwrite().save(model_path)
    unseen = articles.where(held_out)
    listed = (S.text_sentiment(unseen.withColumnRenamed("label", "gold"), ["gold"], "text", S.sentiment_segmenter(TP.lexicon(spark, folder), TP.aliases(spark, folder)))
              .select(F.col("gold").alias("label"), F.coalesce("label", F.lit("neutral")).alias("predicted")))
    learned = label_tone(unseen, PipelineModel.load(model_path))
    return (label_scores(listed).select(F.lit("lexicon").alias("method"), "*")
            .unionByName(label_scores(learned).select(F.lit("model").alias("method"), "*")))
