"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each slot of the filter holds one bit per language, so a look-up returns all
languages that know an n-gram at once. A text's n-grams are counted per language;
each count is corrected for the share of unknown n-grams that its filter lets pass,
and for the share of its own n-grams that the filter doesn't hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.words import chunks, text_buffers

WIDTH = 5  # bytes of an n-gram
HASHES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)
PER_LANGUAGE = 2000  # labelled documents of each language to learn from, on average
LEAST_COUNT = 3
LEAST_SHARE = 0.2  # of an n-gram's frequency in the language where it is most frequent
LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


@dataclass
class LanguageModel:
    """Languages, one byte of filter per slot and eight languages, and each filter's rates."""

    languages: list[str]
    bits: int
    filters: np.ndarray
    passes: np.ndarray  # share of unknown n-grams let pass
    holds: np.ndarray  # share of the language's own n-grams held


def _ngrams(data: np.ndarray) -> np.ndarray:
    """All n-grams of some bytes, as numbers; A-Z count as a-z."""
    low, n = _LOWER[data], max(len(data) - WIDTH + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(WIDTH):
        out = (out << np.uint64(8)) | low[k:k + n]
    return out


def _slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(grams * h) >> np.uint64(64 - bits) for h in HASHES]


def learn_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id, text, lang``: a hashed sample of about ``per_language`` rows of each language."""
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], 1, np.zeros((0, 2), np.uint8), np.zeros(0), np.ones(0))
    keep = F.create_map(*[F.lit(x) for n in languages for x in (n, min(1.0, per_language / sizes[n]))])
    number = {n: i for i, n in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffers(batch.column(0))
            langs = np.array([number[n] for n in batch.column(1).to_pylist()])
            for lang in np.unique(langs):
                grams = np.concatenate([_ngrams(data[starts[i]:starts[i + 1]]) for i in np.flatnonzero(langs == lang)])
                grams, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), lang, np.int64)), pa.array(grams.view(np.int64)),
                                                  pa.array(n)], ["lang", "gram", "n"])

    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < keep[F.col("lang")] * (1 << 30))
    grams = sample.select("text", "lang").mapInArrow(count, "lang long, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams = (grams.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
             .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
             .where((F.col("n") >= LEAST_COUNT) & (F.col("share") >= LEAST_SHARE * F.col("most")))
             .select("lang", "gram", "share").toArrow())
    lang, gram, share = (grams[c].to_numpy() for c in ("lang", "gram", "share"))
    bits = max(16, int(np.ceil(np.log2(8 * (len(gram) + 1)))))
    filters = np.zeros((-(-len(languages) // 8), len(HASHES), 1 << bits), dtype=np.uint8)
    passes = np.ones(len(languages))
    for i in range(len(languages)):
        for k, slots in enumerate(_slots(gram[lang == i].view(np.uint64), bits)):
            filters[i // 8, k, slots] |= np.uint8(1 << i % 8)
            passes[i] *= len(np.unique(slots)) / (1 << bits)
    holds = np.array([max(share[lang == i].sum(), 1e-9) for i in range(len(languages))])
    return LanguageModel(languages, bits, filters, passes, holds)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``documents``, from ``text`` alone.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or if
    no language was learned. Ties, and texts without a known n-gram, go to the first
    language in alphabetical order. Columns of the same two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify(column: pa.Array) -> pa.Array:
        m = shared.value
        names, scores = [], np.zeros(len(column))
        data, starts = text_buffers(column)
        known = (np.arange(256)[:, None] >> np.arange(8)) & 1
        for at, to in chunks(starts):
            grams = _ngrams(data[starts[at]:starts[to]])
            masks = [np.bitwise_and.reduce([f[k][s] for k, s in enumerate(_slots(grams, m.bits))]) for f in m.filters]
            for i in range(at, to):
                s, e = starts[i] - starts[at], max(starts[i + 1] - starts[at] - WIDTH + 1, starts[i] - starts[at])
                if not m.languages or not LETTER.search(data[starts[i]:starts[i + 1]].tobytes().decode("utf-8", "replace")):
                    names.append("und")
                    continue
                hits = np.concatenate([np.bincount(x[s:e], minlength=256) @ known for x in masks])[:len(m.languages)]
                rate = np.clip((hits / max(e - s, 1) - m.passes) / (1 - m.passes) / m.holds, 0, 1)
                names.append(m.languages[int(rate.argmax())])
                scores[i] = rate.max()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    found = documents.drop("lang_pred", "score").withColumn("_found", identify("text"))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")
