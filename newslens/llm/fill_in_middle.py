"""Turn texts into fill-in-the-middle examples: a language model learns to write the part taken out.

Cuts are drawn in code points, as the draw must not depend on an encoding, but texts are
cut as UTF-8 bytes. A character of one byte takes as much room in both, so only the
others are recorded: where each stands, and how many bytes the ones before it have too
many. A binary search among these exceptions converts a place; all between is arithmetic.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.words import chunks, text_buffers

#: What stands before the prefix, the suffix and the middle of an example.
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
_MARK = "|".join(map(re.escape, MARKS.values()))
_RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text binary"


class CharacterIndex:
    """Converts places in UTF-8 text between code points and bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)  # first bytes of characters with more than one
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.chars = self.bytes - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.bytes, at)]


def _draws(doc_id: int | None, seed: str) -> np.ndarray:
    """Four whole numbers below 2**32 that depend on the document and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest, dtype=">u4")[:4].astype(np.int64)


def fill_in_middle(documents: DataFrame, rate: int = 90, suffix_first: int = 20, seed: str = "1") -> DataFrame:
    """Cut texts in three at random places and move the middle to the end.

    Reads ``doc_id`` and ``text``. Of 100 texts about ``rate`` are cut, and of 100 cut
    ones about ``suffix_first`` begin with the suffix (form ``spm``), the others with
    the prefix (``psm``). Empty and null texts, and those that spell out one of the
    marks, stay as they are (``plain``). Returns one row per document: ``doc_id``, its
    code points ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain)
    and the new ``text``. The draw depends on doc_id, so rows that repeat get equal
    results; a null doc_id is drawn for like any other. Other columns are ignored.
    """
    prefix, suffix, middle = (m.encode() for m in MARKS.values())
    mark = re.compile(_MARK.encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, starts = text_buffers(batch.column(1))
            for at, to in chunks(starts):
                edges = starts[at:to + 1] - starts[at]
                part = data[starts[at]:starts[to]]
                index, raw = CharacterIndex(part), part.tobytes()
                first = index.to_chars(edges)
                n = np.diff(first)
                draws = np.array([_draws(i, seed) for i in ids[at:to]])
                places = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
                cuts = index.to_bytes(first[:-1, None] + places)
                rows = []
                for i, (s, e) in enumerate(zip(edges[:-1], edges[1:])):
                    if s == e or draws[i, 2] % 100 >= rate or mark.search(raw, s, e):
                        rows.append((ids[at + i], n[i], "plain", None, None, raw[s:e]))
                        continue
                    a, b = cuts[i]
                    before, after = prefix + raw[s:a], suffix + raw[b:e]
                    form = "spm" if draws[i, 3] % 100 < suffix_first else "psm"
                    text = b"".join((after, before) if form == "spm" else (before, after)) + middle + raw[a:b]
                    rows.append((ids[at + i], n[i], form, places[i, 0], places[i, 1] - places[i, 0], text))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _RESULT)
            .withColumn("text", F.col("text").cast("string")))


def restored_text() -> F.Column:
    """The text before the cut, from the columns ``text`` and ``form`` of an example."""
    part = F.split("text", _MARK, -1)  # nothing, then the three parts in the order of the form
    return (F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col("text")))
