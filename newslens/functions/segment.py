"""Dictionary words in texts, found by an automaton in Arrow-batched functions.

An Aho-Corasick automaton reads each text once and reports every word of the dictionary
where it ends, however many words there are and however they overlap. Cutting a text
into words and listing the words it contains both start from these matches. The
dictionary is broadcast once, and each Python process builds its automaton from it.
"""

from __future__ import annotations

from functools import cached_property

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENTS_TYPE = "struct<tokens:array<array<string>>,flags:array<array<int>>>"
TEXTS = 128  # cut at once


class WordFinder:
    """Finds the words of a dictionary, each with a value, in texts."""

    def __init__(self, words: dict):
        self.words = words

    def __getstate__(self) -> dict:
        return {"words": self.words}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        made = ahocorasick.Automaton()
        for word in filter(None, self.words):
            made.add_word(word, word)
        made.make_automaton()
        return made if len(made) else None

    def found(self, text: str) -> set[str]:
        """All distinct words that the text contains."""
        return {word for _, word in self.automaton.iter(text)} if self.automaton else set()

    def cut(self, text: str) -> tuple[list[str], list[int]]:
        """Cut ``text`` at the longest word from each position, or one character where
        none starts. Returns the tokens and their values (0 for all that aren't words)."""
        longest = {}
        if self.automaton:
            for end, word in self.automaton.iter(text):
                longest[end - len(word) + 1] = word  # of equal start, the longer ends later
        tokens, values, at = [], [], 0
        for start in sorted(longest):
            if start >= at:
                word = longest[start]
                tokens += text[at:start]
                values += [0] * (start - at)
                tokens.append(word)
                values.append(self.words[word])
                at = start + len(word)
        tokens += text[at:]
        return tokens, values + [0] * (len(text) - at)


def load_dictionary(words: DataFrame, value: Column | None = None) -> dict[str, int]:
    """Collect a ``word`` table (with an optional integer value per word).

    Every executor holds the whole dictionary, so it has to fit its memory;
    word lists do, whatever the size of the corpus.
    """
    val = value if value is not None else F.lit(0)
    return {r[0]: int(r[1] or 0) for r in words.select("word", val.alias("v")).collect()}


def segmenter(words: dict[str, int]):
    """An Arrow UDF mapping ``array<string>`` clauses to per-clause tokens and
    dictionary values.

    Python strings exist for a few texts at a time only, as they take many times the memory of a column.
    """
    shared = SparkSession.active().sparkContext.broadcast(WordFinder(words))
    made = pa.struct([("tokens", pa.list_(pa.list_(pa.string()))), ("flags", pa.list_(pa.list_(pa.int32())))])

    @F.arrow_udf(SEGMENTS_TYPE)
    def segment(clauses: pa.Array) -> pa.Array:
        cut, done = shared.value.cut, []
        for at in range(0, max(1, len(clauses)), TEXTS):
            rows = [(None, None) if row is None else tuple(zip(*(cut(c or "") for c in row))) or ((), ())
                    for row in clauses.slice(at, TEXTS).to_pylist()]
            columns = [pa.array([row[i] for row in rows], made.field(i).type) for i in range(2)]
            done.append(pa.StructArray.from_arrays(columns, fields=list(made)))
        return pa.concat_arrays(done)

    return segment


def word_lister(words: dict[str, list[str]]):
    """A pandas UDF that lists the distinct ``(word, value)`` of all words a text contains.

    Each word has a list of values; the result is sorted, and null for a null text.
    """
    shared = SparkSession.active().sparkContext.broadcast(WordFinder(words))

    @F.pandas_udf("array<struct<word:string,value:string>>")
    def contained(texts: pd.Series) -> pd.Series:
        finder = shared.value
        return pd.Series([None if text is None else sorted((w, v) for w in finder.found(text) for v in finder.words[w])
                          for text in texts], dtype=object)

    return contained
