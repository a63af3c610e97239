"""Removal of repeated runs of lines, across and within documents.

Lines are numbered by content, and every document is a sequence of such numbers. A
suffix array over all sequences is built by prefix doubling: ranks of runs of 1, 2,
4, ... lines, each from pairs of the ranks before, in sorted order. Suffixes that
share a prefix form an interval of that array. For every line, the shortest run of
at least ``min_words`` words that starts there, and the one that ends there, are
looked up; where its interval holds an earlier place, the run is a later copy. These
runs together cover exactly the maximal repeated runs of that many words. As a line
with words has at least one, no run needs more lines than ``min_words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.tables import saved

DOC = ["doc_id", "copy"]  # "copy" tells apart rows that repeat a doc_id with another text


def _lines(documents: DataFrame) -> DataFrame:
    """One light row per line that has words, and one behind the last of each document."""
    # One letter for each word with the space around it is cheaper than a list of all words.
    words = lambda x: F.when(x.rlike(r"\S"), F.length(F.regexp_replace(x, r"\s*+\S++\s*+", "a"))).otherwise(0)
    line = lambda x, i: F.struct(i.alias("pos"), words(x).alias("words"), F.xxhash64(x).alias("h1"),
                                 F.xxhash64(F.lit(1), x).alias("h2"))
    end = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(0).alias("words"), F.lit(None).cast("long").alias("h1"),
                           F.lit(None).cast("long").alias("h2")))
    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["words"] > 0)
    return (documents.where("doc_id is not null and text is not null")
            .select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.concat(lines, end)).alias("at", "line"))
            .select(*DOC, "at", "line.*"))


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Number the values of ``by`` that occur more than once, in sorted order, and keep their rows."""
    # Sorted partitions have rising numbers, so these ids follow the order of the values.
    ranks = saved(rows.groupBy(*by).count().where("count > 1").orderBy(*by)
                  .select(*by, F.monotonically_increasing_id().alias("rank")), "ranks")
    return rows.join(ranks, by)


def repeated_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, copy`` and the sorted positions ``gone`` of all lines in later copies."""
    lines = saved(_lines(documents), "lines")
    # Every row has one end, so documents in several rows show by theirs.
    if not lines.where("pos < 0").groupBy(*DOC).count().where("count > 1").isEmpty():
        lines = saved(lines.dropDuplicates([*DOC, "at"]), "lines")
    order = Window.partitionBy(*DOC).orderBy("before")
    runs = (lines.withColumn("before", F.sum("words").over(Window.partitionBy(*DOC).orderBy("at")) - F.col("words"))
            .withColumns({"to": F.min("at").over(order.rangeBetween(min_words, Window.unboundedFollowing)),
                          "from": F.max("at").over(order.rangeBetween(Window.unboundedPreceding, -min_words))})
            .select(*DOC, F.explode(F.array(F.struct(F.col("at").alias("start"), (F.col("to") - F.col("at")).alias("n")),
                                            F.struct(F.col("from").alias("start"), (F.col("at") - F.col("from")).alias("n")))).alias("run"))
            .select(*DOC, "run.*").where("n > 0").distinct()
            .withColumn("level", F.floor(F.log2("n")).cast("int")))

    level = saved(_ranked(lines.where("pos >= 0"), ["h1", "h2"]).select(*DOC, "at", "pos", "rank"), "level")
    places, levels, size = level, level.withColumn("level", F.lit(0)), 1
    while 2 * size <= min_words:
        ahead = Window.partitionBy(*DOC).orderBy("at").rangeBetween(size, size)
        pairs = level.withColumn("next", F.min("rank").over(ahead)).where("next is not null").withColumnRenamed("rank", "first")
        level = saved(_ranked(pairs, ["first", "next"]).select(*DOC, "at", "pos", "rank"), "level")
        size *= 2
        if level.isEmpty():
            break
        levels = levels.unionByName(level.withColumn("level", F.lit(size.bit_length() - 1)))

    head = levels.select(*DOC, F.col("at").alias("start"), "level", F.col("rank").alias("head"))
    tail = levels.select(*DOC, F.col("at").alias("last"), "level", F.col("rank").alias("tail"))
    runs = (runs.join(head, [*DOC, "start", "level"])
            .withColumn("last", (F.col("start") + F.col("n") - F.pow(F.lit(2), "level")).cast("int"))
            .join(tail, [*DOC, "last", "level"]).withColumn("place", F.struct(*DOC, "start")))
    runs = saved(runs.select("place", "n", "head", "tail"), "runs")
    # Saved before the join, so that Spark can split a run that very many documents hold.
    firsts = saved(runs.groupBy("n", "head", "tail").agg(F.min("place").alias("first"), F.count("*").alias("places"))
                   .where("places > 1").drop("places"), "firsts")
    copies = (runs.join(firsts, ["n", "head", "tail"]).where("place > first")
              .select("place.*", F.explode(F.expr("sequence(place.start, place.start + n - 1)")).alias("at")))
    return (copies.select(*DOC, "at").join(places.select(*DOC, "at", "pos"), [*DOC, "at"])
            .groupBy(*DOC).agg(F.sort_array(F.collect_set("pos")).alias("gone")))


def remove_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of repeated runs of lines that have ``min_words`` words or more.

    A run is a later copy if the same lines, blank ones aside, follow each other at an
    earlier place: in a document of smaller doc_id, or further up in the same one.
    Returns all rows and columns of ``documents`` with the shortened ``text``, and the
    number of ``removed_lines``, which replaces a column of that name. A document that
    is a later copy as a whole keeps its row, with an empty text or its blank lines.
    Rows with a null doc_id or text stay as they are. Rows that repeat a doc_id and
    text are one document; with different texts they are ordered by a hash of these.
    """
    # The operator's own names start with a mark, so that other columns can't clash.
    gone = repeated_lines(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_words)
    gone = gone.select(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), F.col("gone").alias("_gone"))
    # A flag per line up to the last one that goes, so that long texts take linear time.
    flags = F.split(F.array_join(F.transform("_gone", lambda g, i: F.concat(
        F.repeat(F.lit("0"), g - F.when(i == 0, -1).otherwise(F.get("_gone", i - 1)) - 1), F.lit("1"))), ""), "")
    kept = F.filter(F.split("text", "\n"), lambda x, i: F.coalesce(F.get("_flags", i) != "1", F.lit(True)))
    rows = documents.drop("removed_lines").join(
        gone, (F.col("doc_id").cast("long") == F.col("_doc")) & (F.xxhash64("text") == F.col("_copy")), "left")
    return (rows.withColumn("_flags", flags)
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed_lines", F.coalesce(F.size("_gone"), F.lit(0)))
            .drop("_doc", "_copy", "_gone", "_flags"))
