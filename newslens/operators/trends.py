"""What stands out: words and stocks that are suddenly frequent, and words that mark a tone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newslens.operators.readership import rank_within
from newslens.operators.text import clean_token_array


def article_words(articles: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of each article with every word of its ``tokens``, each word once."""
    return articles.select(*keep, F.explode(F.array_distinct(clean_token_array("tokens"))).alias("word"))


def days_before(key: str, days: int) -> WindowSpec:
    """The rows of the same ``key`` whose ``day`` lies 1 to ``days`` calendar days earlier."""
    return Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-days, -1)


def daily_hot_words(articles: DataFrame, days: int = 7, min_articles: int = 3, k: int = 10) -> DataFrame:
    """Per day, the ``k`` words that far more of its articles hold than in the ``days`` before.

    ``articles`` has ``day`` and ``tokens``. ``score`` says by how many standard errors a
    word's share of the day's articles exceeds its share before. Words are counted per day
    before anything is compared, so later steps see one row per word and day.
    """
    per_day = articles.groupBy("day").agg(F.count("*").alias("n"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda i: F.date_add("day", i)))
    before = per_day.select(later.alias("day"), "n").groupBy("day").agg(F.sum("n").alias("m"))
    words = (article_words(articles, ["day"]).groupBy("day", "word").agg(F.count("*").alias("articles"))
             .withColumn("b", F.coalesce(F.sum("articles").over(days_before("word", days)), F.lit(0)))
             .where(F.col("articles") >= min_articles))
    pooled = (F.col("articles") + F.col("b")) / (F.col("n") + F.col("m"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / F.col("m")))
    scored = (words.join(per_day.join(before, "day"), "day")
              .withColumn("share", F.col("articles") / F.col("n")).withColumn("usual", F.col("b") / F.col("m"))
              .where(F.col("share") > F.col("usual"))
              .withColumn("score", F.try_divide(F.col("share") - F.col("usual"), error)))
    return rank_within(scored, ["day"], [F.desc(F.round("score", 6)), "word"], k).select(
        "day", "rank", "word", "articles", "share", "usual", "score")


def telling_words(articles: DataFrame, known: DataFrame, min_articles: int = 10, min_score: float = 2.0) -> DataFrame:
    """Words that mark good or bad news and are missing from the table ``known``.

    ``articles`` has ``tokens`` and the boolean ``is_good``. ``score`` is the log-odds ratio of
    a word between good and bad articles over its standard error.
    """
    def count(good: bool) -> Column:
        return F.count_if(F.col("is_good") == good)

    totals = articles.agg(count(True).alias("good"), count(False).alias("bad"))
    words = (article_words(articles, ["is_good"]).groupBy("word").agg(count(True).alias("good"), count(False).alias("bad"))
             .where(F.col("good") + F.col("bad") >= min_articles).join(known.select("word"), "word", "left_anti"))
    a, b = F.col("good") + 0.5, F.col("bad") + 0.5
    c = totals.select("good").scalar() - F.col("good") + 0.5
    d = totals.select("bad").scalar() - F.col("bad") + 0.5
    # Logarithms are subtracted in pairs, so that swapping good and bad only turns the sign.
    score = ((F.log(a) - F.log(b)) - (F.log(c) - F.log(d))) / F.sqrt((1 / a + 1 / b) + (1 / c + 1 / d))
    return (words.withColumn("score", score).where(F.abs("score") >= min_score)
            .select("word", F.when(F.col("score") > 0, "pos").otherwise("neg").alias("list"), "good", "bad", "score"))


def attention_alerts(visits: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Per day, the ``k`` stocks whose visits exceed their usual number most.

    ``visits`` has one row per ``day`` and ``stock``. ``usual`` is the mean of the ``days``
    before, where missing days count 0; ``surge`` is the excess over the root of ``usual + 1``.
    """
    usual = F.greatest(F.coalesce(F.sum("visits").over(days_before("stock", days)), F.lit(0)) / days, F.lit(0.0))
    rows = (visits.select("day", "stock", "visits", usual.alias("usual"))
            .withColumn("surge", (F.col("visits") - F.col("usual")) / F.sqrt(F.col("usual") + 1)).where("surge > 0"))
    return rank_within(rows, ["day"], [F.desc(F.round("surge", 6)), "stock"], k)
