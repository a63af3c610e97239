"""Literal substring matching of a dictionary against texts.

``contained_words`` reads each text once, with the dictionary in every executor's
memory. A dictionary too large for that is matched by an equi-join:

a theta join on ``text.contains(word)`` plans as a nested loop. Instead each
text is cut into one short window per character position (as long as the
longest word), the window's first ``Lmin`` characters (the shortest word
length) form an equi-join key against each word's prefix, and ``startswith``
confirms the match. Work grows with the number of characters, not with
texts times words, and each window row is a few characters wide.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.segment import word_lister

MAX_BROADCAST_ROWS = 2_000_000
MAX_WORDS = 500_000  # of a dictionary that every Python process holds
PIECE = 256


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``max_rows``; larger
    tables are left to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def word_lengths(dictionary: DataFrame, word: str = "word") -> tuple[int, int]:
    row = dictionary.agg(F.min(F.length(word)), F.max(F.length(word))).first()
    if row is None or row[0] is None:
        return 1, 1
    return max(1, int(row[0])), max(1, int(row[1]))


def text_windows(texts: DataFrame, keys: list[str], text: str, lmin: int, lmax: int,
                 carry: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per start position: ``(keys..., pos, window)``.

    ``carry`` columns are kept only on the first row of each text (null on
    the others) so they can be recovered by an aggregate without copying them
    to every window row.
    """
    # Finding a position in a text takes time in proportion to it, so texts are first cut
    # into pieces, each with the beginning of the next one.
    size = max(PIECE, lmax)
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{size + lmax - 1}}})).{{1,{size}}}"), F.lit(1))
    cut, each = (F.posexplode_outer, F.explode_outer) if outer else (F.posexplode, F.explode)
    carry = carry or []
    parts = texts.select(*keys, *carry, cut(F.filter(pieces, lambda p: F.length(p) >= lmin)).alias("_piece", "_part"))
    starts = F.when(F.col("_part").isNotNull(),
                    F.sequence(F.lit(1), F.least(F.lit(size), F.length("_part") - lmin + 1)))
    first = F.coalesce(F.col("_piece"), F.lit(0)) == 0
    w = parts.select(*keys, *[F.when(first, F.col(c)).alias(c) for c in carry], "_piece", "_part",
                     each(starts).alias("_at"))
    return w.select(*keys, (F.col("_piece") * size + F.col("_at")).alias("pos"),
                    F.substring("_part", F.col("_at"), lmax).alias("window"),
                    *[F.when(F.coalesce(F.col("_at"), F.lit(1)) == 1, F.col(c)).alias(c) for c in carry])


def substring_matches(texts: DataFrame, keys: list[str], text: str, dictionary: DataFrame,
                      payload: list[str], word: str = "word", carry: list[str] | None = None,
                      outer: bool = False) -> DataFrame:
    """Every occurrence of a dictionary word in a text.

    Returns ``(keys..., pos, word, payload..., carry...)``; with ``outer`` a
    window without a match (and a text too short to hold any word) is kept
    with null ``word``.
    """
    lmin, lmax = word_lengths(dictionary, word)
    windows = text_windows(texts, keys, text, lmin, lmax, carry, outer)
    words = dictionary.select(F.substring(word, 1, lmin).alias("_prefix"),
                              F.col(word).alias("_word"), *payload)
    cond = (F.substring(windows["window"], 1, lmin) == words["_prefix"]) & \
        F.startswith(windows["window"], words["_word"])
    joined = windows.join(bounded_broadcast(words), cond, "left" if outer else "inner")
    return joined.select(*keys, "pos", F.col("_word").alias(word), *payload, *(carry or []))


def contained_words(texts: DataFrame, keys: list[str], text: str, dictionary: DataFrame, value: str,
                    max_words: int = MAX_WORDS) -> DataFrame:
    """Add ``hits``: the distinct ``(word, value)`` of all words that ``text`` contains.

    ``dictionary`` holds ``word`` and one row per value of it. ``keys`` identify a text
    if the dictionary has more than ``max_words`` rows; a text is then matched by a join.
    """
    rows = dictionary.select("word", F.col(value).cast("string").alias("value")).where("word <> ''")
    known = rows.limit(max_words + 1).collect()
    if len(known) <= max_words:
        words = defaultdict(list)
        for word, meaning in set(map(tuple, known)):
            words[word].append(meaning)
        return texts.withColumn("hits", word_lister(dict(words))(text))
    found = (substring_matches(texts.select(*keys, text), keys, text, rows, ["value"])
             .groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct("word", "value"))).alias("hits")))
    none = F.when(F.col(text).isNotNull(), F.array().cast("array<struct<word:string,value:string>>"))
    return texts.join(found, keys, "left").withColumn("hits", F.coalesce("hits", none))
