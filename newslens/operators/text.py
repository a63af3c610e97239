"""Corpus preparation: sentences, clauses, words and characters.

Splitting keeps each document in its own row (arrays), so no step here
shuffles; rows are exploded only where a result needs one row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.strings import chars, split_drop_trailing, strip_control

SENTENCE_STOP = "。"
CLAUSE_DELIMITERS = "[,。\t\n，：]"


def documents(news: DataFrame, text: str = "content") -> DataFrame:
    """Catalog rows with a body, as ``(doc_id, text)``."""
    return (news.filter(F.col(text).isNotNull())
            .select(F.col("news_id").alias("doc_id"), F.col(text).alias("text")))


def sentence_array(text: str | Column, stop: str = SENTENCE_STOP, min_len: int = 2) -> Column:
    """Trimmed text split at ``stop``, pieces shorter than ``min_len`` dropped."""
    pieces = F.split(strip_control(text), stop, -1)
    return F.filter(pieces, lambda s: F.length(s) >= min_len)


def split_sentences(docs: DataFrame, stop: str = SENTENCE_STOP, min_len: int = 2) -> DataFrame:
    """One row per kept sentence, numbered from 0 after the short ones are dropped."""
    return docs.select("doc_id", F.posexplode(sentence_array("text", stop, min_len))
                       .alias("sent_idx", "sentence"))


def clause_array(text: str | Column, delimiters: str = CLAUSE_DELIMITERS) -> Column:
    """Clauses of a text: trailing empty pieces removed, inner ones kept, and
    an empty text giving one empty clause."""
    return split_drop_trailing(text, delimiters)


def split_clauses(docs: DataFrame, keys: list[str] | None = None,
                  delimiters: str = CLAUSE_DELIMITERS) -> DataFrame:
    keys = keys or ["doc_id"]
    return docs.select(*keys, F.posexplode(clause_array("text", delimiters))
                       .alias("clause_idx", "clause"))


def clean_token_array(tokens: str | Column) -> Column:
    """Drop empty tokens, purely Latin ones (letters, ``.``, ``'``, space) and
    any token that contains an ASCII digit."""
    return F.filter(tokens, lambda t: (t != "") & ~t.rlike(r"\A[a-zA-Z.' ]+\z")
                    & ~t.rlike("[0-9]"))


def clean_tokens(texts: DataFrame, column: str = "tokens") -> DataFrame:
    return texts.withColumn(column, clean_token_array(column))


def corpus_tokens(tokens: str | Column) -> Column:
    """Tokens that a segmented corpus keeps: no white space or punctuation, and
    nothing that would break the lines or fields it is written in."""
    return F.filter(tokens, lambda t: ~t.rlike(r"\A\p{IsWhite_Space}*\z") & ~t.isin("，", "。") & ~t.rlike("[,\t\n\r]"))


def tagged_words(tagged: str | Column) -> Column:
    """Kept ``word/pos`` tokens of a space-joined tagged sentence as structs.

    A kept token has exactly one ``/`` with text on both sides.
    """
    toks = F.split(tagged if isinstance(tagged, Column) else F.col(tagged), " ", -1)
    kept = F.filter(toks, lambda t: t.rlike(r"\A[^/]+/[^/]+\z"))
    return F.transform(kept, lambda t: F.struct(
        F.substring_index(t, "/", 1).alias("word"),
        F.substring_index(t, "/", -1).alias("pos")))


def word_chars(words: Column) -> Column:
    """Flatten words into characters, each with its word index, position in
    the word and word length."""
    return F.flatten(F.transform(words, lambda w, i: F.transform(
        chars(w["word"]), lambda c, j: F.struct(
            c.alias("ch"), w["pos"].alias("pos"), w["word"].alias("word"),
            i.alias("tok_idx"), j.alias("char_in_word"),
            F.length(w["word"]).alias("word_len")))))


def explode_chars(sentences: DataFrame) -> DataFrame:
    """Segmenter output ``(news_id, sent_idx, tagged)`` as one row per character
    with its word's part of speech; ``char_idx`` runs across kept words."""
    return (sentences.select(F.col("news_id").alias("doc_id"), "sent_idx",
                             F.posexplode(word_chars(tagged_words("tagged")))
                             .alias("char_idx", "c"))
            .select("doc_id", "sent_idx", "char_idx", "c.ch", "c.pos"))
