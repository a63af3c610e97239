"""Stock aliases, sentiment lexicons and the entity gazetteer.

Dictionaries arrive as raw lines (a ``line`` column, plus ``list`` for the
lexicon). Each reader validates the line shape and returns a deduplicated
table; callers join against these tables, never against Python collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.strings import strip_space

BOM = "﻿"


def read_stock_aliases(lines: DataFrame) -> DataFrame:
    """``<key><TAB><code>,<name>`` lines as ``(alias, entity_id, kind)``.

    Both the code and the name are match strings for the stock; the name is
    kept literally (``*`` and Latin letters included).
    """
    tabs = F.split("line", "\t", -1)
    pair = F.split(F.get(tabs, 1), ",", -1)
    parsed = (lines.select(tabs.alias("tabs"), pair.alias("pair"))
              .filter((F.size("tabs") == 2) & (F.size("pair") == 2))
              .select(F.get("pair", 0).alias("code"), F.get("pair", 1).alias("name"))
              .filter((F.col("code") != "") & (F.col("name") != "")))
    rows = F.inline(F.array(
        F.struct(F.col("code").alias("alias"), F.col("code").alias("entity_id"),
                 F.lit("code").alias("kind")),
        F.struct(F.col("name").alias("alias"), F.col("code").alias("entity_id"),
                 F.lit("name").alias("kind"))))
    return parsed.select(rows).dropDuplicates(["alias"])


def read_lexicon(lines: DataFrame) -> DataFrame:
    """Rows ``(list, line)`` with list ``pos``, ``neg`` or ``fou`` (negators)
    as one row per word with three membership flags."""
    word = strip_space(F.regexp_replace("line", f"\\A{BOM}", ""))
    words = lines.select(F.col("list"), word.alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(
        F.bool_or(F.col("list") == "pos").alias("is_pos"),
        F.bool_or(F.col("list") == "neg").alias("is_neg"),
        F.bool_or(F.col("list") == "fou").alias("is_negator"),
    )


def read_gazetteer(lines: DataFrame) -> DataFrame:
    """``word,tag`` lines as distinct ``(word, tag)``; malformed lines dropped."""
    fields = F.split("line", ",", -1)
    return (lines.select(fields.alias("f"))
            .filter(F.size("f") == 2)
            .select(strip_space(F.get("f", 0)).alias("word"),
                    strip_space(F.get("f", 1)).alias("tag"))
            .filter((F.col("word") != "") & (F.col("tag") != ""))
            .distinct())


def segmentation_dictionary(lexicon: DataFrame, aliases: DataFrame) -> DataFrame:
    """Words the segmenter must keep whole: lexicon words and stock aliases."""
    return (lexicon.select("word")
            .unionByName(aliases.select(F.col("alias").alias("word")))
            .distinct())
