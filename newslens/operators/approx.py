"""Approximate answers with bounded memory or sub-quadratic cost."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.embeddings import is_nonzero
from newslens.operators.neighbours import related_rows
from newslens.session import stored


def approx_daily_distinct_urls(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct urls per day (relative error ``rsd``)."""
    return visits.groupBy("day").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("distinct_urls"))


def approx_visit_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-url daily totals per day, from
    Spark's mergeable quantile summaries (rank error ``1/accuracy``)."""
    q = F.percentile_approx("visits", [0.5, 0.9, 0.99], accuracy)
    out = daily.groupBy("day").agg(F.count("*").alias("urls"), q.alias("q"))
    return out.select("day", "urls", *[F.get("q", i).cast("long").alias(n)
                                       for i, n in enumerate(["p50", "p90", "p99"])])


def _mg_reduce(pdf: pd.DataFrame, counters: int) -> pd.DataFrame:
    """Misra-Gries reduction per day: keep the ``counters`` counts that are
    farthest from zero, each moved towards zero by the next one's size. Counts
    that reach zero stay, so a day of equal urls keeps its urls."""
    out = []
    for _, g in pdf.groupby("day", sort=False):
        if len(g) > counters:
            size = g["count"].abs().to_numpy()
            order = np.argpartition(-size, counters)
            g, cut = g.iloc[order[:counters]], size[order[counters]]
            g = g.assign(count=np.sign(g["count"]) * (g["count"].abs() - cut))
        out.append(g)
    return pd.concat(out, ignore_index=True) if out else pdf


def approx_top_urls(visits: DataFrame, k: int = 10, counters: int = 4000) -> DataFrame:
    """Heavy hitters per day from mergeable Misra-Gries summaries.

    Each task folds its rows into at most ``counters`` counters per day, and the
    summaries are added up per (day, url). With ``T`` the sum of a day's absolute
    counts, an estimate is within ``T / (counters + 1)`` of the url's total. Every
    day has ``k`` rows, or one per url if it has fewer; zero and negative totals
    rank like any other. Spark cuts each task's rows to ``k`` per day before they
    meet, so no task sees all urls of a day.
    """
    def summarise(batches):
        acc = None
        for pdf in batches:
            part = pdf.rename(columns={"visits": "count"})
            acc = part if acc is None else pd.concat([acc, part])
            acc = acc.groupby(["day", "url"], sort=False)["count"].sum().reset_index()
            if len(acc) > 4 * counters:
                acc = _mg_reduce(acc, counters)
        if acc is not None and len(acc):
            yield _mg_reduce(acc, counters)

    local = visits.select("day", "url", "visits").mapInPandas(
        summarise, "day date, url string, count long")
    merged = local.groupBy("day", "url").agg(F.sum("count").alias("est"))
    top = Window.partitionBy("day").orderBy(F.desc("est"), "url")
    return (merged.withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= k)
            .select("day", "rank", "url", F.col("est").cast("double").alias("visits_est")))


def approx_nearest_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Approximate ``k`` nearest words by cosine.

    Words are cut into cells of near ones, and each word is compared with those of the cells
    nearest to it. So the share of all pairs that is compared falls as the vocabulary grows.
    Reported cosines are exact.
    """
    # Numbered in the order of words, so that equal cosines rank by word.
    words = stored(vectors.filter(is_nonzero("vector")).orderBy("word")
                   .select(F.monotonically_increasing_id().alias("id"), "word", "vector"), "words")
    near = (related_rows(words.select("id", "vector"), k)
            .join(words.select("id", "word"), "id")
            .join(words.select(F.col("id").alias("other"), F.col("word").alias("neighbor")), "other"))
    w = Window.partitionBy("word").orderBy(F.desc(F.round("cosine", 9)), "neighbor")
    return near.select("word", F.row_number().over(w).alias("rank"), "neighbor", "cosine")
