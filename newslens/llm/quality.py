"""Text quality from overlapping heuristics, without labelled documents.

Each heuristic either calls a text poor (or, one of them, ordinary) or says nothing.
Expectation-maximisation over the counts of all vote patterns estimates how often each is right,
and so how probably a document is poor given its votes. Those probabilities train a
linear scorer on hashed words and word shapes, which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from newslens.llm.tables import saved
from newslens.llm.words import chunks, mix, text_buffers, word_hashes, word_spans

BITS = 18  # hashed features
SAMPLE = 10_000  # documents that the scorer learns from, on average
ROUNDS, STEP = 60, 0.3
PRIOR = 20  # documents' worth of belief that a word is as frequent in poor texts as in others
#: Insults that make a text unfit for training, as whole words.
INSULTS = ("bastard", "bitch", "clown", "disgusting", "dumb", "filthy", "fool", "garbage", "idiot", "imbecile", "jerk",
           "loser", "moron", "pathetic", "scum", "shit", "stupid", "trash", "ugly", "vermin", "worthless")
SHAPES = ("separator", "capitals", "symbols", "repeat", "insult")

#: Share of a text's words of each shape above which the heuristic of that shape calls the text poor.
CALLS = np.array([0.05, 0.20, 0.05, 0.10, 0.0])
#: Shares up to which a text looks ordinary; they overlap with the calls, so that the two can disagree.
ORDINARY = np.array([0.10, 0.30, 0.10, 0.20, 0.0])

REVIEWED_POOR, REVIEWED_SOUND = 1 << len(SHAPES) + 1, 1 << len(SHAPES) + 2  # reviewers' votes

_COUNT = (1 << 21) - 1
_KIND = np.zeros(256, dtype=np.int64)  # counters of letters and digits, symbols, and capitals, in one number
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[[ord(c) for c in "#$%&*@\\^`{|}~!"]] = 1 << 21
_KIND[65:91] += 1 << 42
_LETTERS = np.where(_KIND & 1, np.arange(1, 257), 0).astype(np.uint64)
_LETTERS[65:91] += np.uint64(32)


def word_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words' letters, whether they have each shape, and the first word of each text."""
    (begins, ends), first = word_spans(data, starts)
    words, _ = word_hashes(data, starts, _LETTERS)
    part = data[starts[0]:starts[-1]]
    total = np.zeros(len(part) + 1, dtype=np.int64)
    np.cumsum(_KIND[part], out=total[1:])
    kinds = total[ends] - total[begins]
    letter, symbol, capital = kinds & _COUNT, kinds >> 21 & _COUNT, kinds >> 42
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (letter[1:] > 0)
    same[first[:-1][first[:-1] < len(same)]] = False
    return words, np.stack([letter == 0, (capital > 1) & (capital == letter), (symbol > 0) & (letter > 0), same,
                            np.isin(words, _insults())]), first


@cache
def _insults() -> np.ndarray:
    text = " ".join(INSULTS).encode()
    return word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]), _LETTERS)[0]


def _shares(shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of each text's words that have each shape."""
    total = np.zeros((len(shapes), shapes.shape[1] + 1), dtype=np.int32)
    np.cumsum(shapes, axis=1, out=total[:, 1:])
    return ((total[:, first[1:]] - total[:, first[:-1]]) / np.maximum(np.diff(first), 1)).T


def _votes(share: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which heuristics speak, as bits: a call of poor for each shape, then one that the text is ordinary."""
    ordinary = (share <= ORDINARY).all(axis=1) & (words > 0)
    return np.column_stack([share > CALLS, ordinary]) @ (1 << np.arange(len(SHAPES) + 1))


def _texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, shapes and first words of successive runs of texts."""
    data, starts = text_buffers(column)
    for at, to in chunks(starts):
        yield word_features(data, starts[at:to + 1])


@F.arrow_udf(IntegerType())
def vote_pattern(text: pa.Array) -> pa.Array:
    """All votes on a text as one number, a bit for each heuristic."""
    out = [_votes(_shares(shapes, first), np.diff(first)) for _, shapes, first in _texts(text)]
    return pa.array(np.concatenate(out) if out else [], pa.int32())


def poor_by_votes(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a document with each vote pattern is poor, by expectation-maximisation.

    Each heuristic is right with a probability of its own whenever it speaks; silence
    says nothing. All start at 0.9, and each round sets them to how often they agree
    with what all votes together make probable. Neither side is favoured beforehand:
    most texts are ordinary, and that must not outvote a heuristic that speaks rarely.
    """
    spoke = (patterns[:, None] >> np.arange(len(SHAPES) + 3) & 1).astype(float)
    side = np.array([1.0] * len(SHAPES) + [-1.0, 1.0, -1.0])  # two speak for the text
    # Reviewers speak in two columns, as their calls of poor and of sound can differ in worth.
    right = np.full(len(side), 0.9)
    for _ in range(ROUNDS):
        poor = 1 / (1 + np.exp(-spoke @ (side * np.log(right / (1 - right)))))
        agreed = np.where(side > 0, poor[:, None], 1 - poor[:, None]) * spoke
        right = np.clip((counts @ agreed + 9) / (counts @ spoke + 10), 0.5, 0.999)
    return poor


@dataclass
class QualityModel:
    """Weights of the hashed features, and the intercept; higher is poorer."""

    weights: np.ndarray
    intercept: float


def _features(words: np.ndarray, shapes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and values of each text: root shares of its shapes, then its distinct words."""
    share = _shares(shapes, first)
    slots = len(SHAPES) + (mix(words) & np.uint64((1 << BITS) - 1)).astype(np.int64)
    for i, (s, e) in enumerate(zip(first[:-1], first[1:])):
        own = np.unique(slots[s:e])
        yield (np.concatenate([np.arange(len(SHAPES)), own]),
               np.concatenate([4 * np.sqrt(share[i]), np.full(len(own), max(len(own), 1) ** -0.25)]))


def learn_quality(documents: DataFrame, reviews: DataFrame | None = None, sample: int = SAMPLE) -> QualityModel:
    """Learn from ``doc_id`` and ``text``: votes are counted over all documents.

    ``reviews`` (``doc_id, quality, toxic``, each 0 or 1 or null) may cover some of them:
    reviewers then vote like one more heuristic, against texts of quality 0 or toxic 1.
    The scorer fits about ``sample`` documents: reviewed ones first, then others.
    """
    votes = documents.select(F.col("doc_id").cast("long").alias("doc_id"), vote_pattern("text").alias("votes"))
    if reviews is not None:
        poor = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
        said = (reviews.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                .agg(F.when(F.bool_or(poor), REVIEWED_POOR).otherwise(REVIEWED_SOUND).alias("said")))
        votes = (votes.join(said, "doc_id", "left")
                 .select("doc_id", (F.col("votes") + F.coalesce("said", F.lit(0))).alias("votes")))
    votes = saved(votes, "votes")
    table = votes.groupBy("votes").count().toArrow()
    patterns, counts = table["votes"].to_numpy(), table["count"].to_numpy()
    weights = np.zeros(len(SHAPES) + (1 << BITS))
    if not len(patterns):
        return QualityModel(weights, 0.0)
    poor = dict(zip(patterns.tolist(), poor_by_votes(patterns, counts).tolist()))

    reviewed = counts[patterns >= REVIEWED_POOR].sum()
    others = counts.sum() - reviewed
    share = F.when(F.col("votes") >= REVIEWED_POOR, min(1.0, sample / max(reviewed, 1))).otherwise(
        min(1.0, max(sample - reviewed, 0) / max(others, 1)))
    chosen = votes.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["doc_id"])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [f for x in _texts(batch.column(0)) for f in _features(*x)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                              pa.array([r[1] for r in rows], pa.list_(pa.float32())), batch.column(1)],
                                             ["slots", "values", "votes"])

    # The sample's size is bounded, so its ids can go to every executor.
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "votes").mapInArrow(examples, "slots array<int>, values array<float>, votes int").toArrow())
    slots, values = rows["slots"].combine_chunks(), rows["values"].combine_chunks()
    size = np.diff(np.asarray(slots.offsets)) if len(slots) else np.zeros(0, int)
    row, slots, values = np.repeat(np.arange(len(size)), size), slots.flatten().to_numpy(), values.flatten().to_numpy()
    target = np.array([poor[v] for v in rows["votes"].to_pylist()])
    return _fit(row, slots, values, target, weights)


def _fit(row: np.ndarray, slots: np.ndarray, values: np.ndarray, target: np.ndarray, weights: np.ndarray) -> QualityModel:
    """Logistic regression on soft labels, with words scaled by their log-odds of being in a poor text.

    The scaling lets few words that only poor texts hold outweigh many ordinary ones.
    """
    size, n, share = len(weights), len(target), float(np.clip(target.mean(), 0.01, 0.99)) if len(target) else 0.5
    poor = np.bincount(slots, target[row], minlength=size)
    sound = np.bincount(slots, minlength=size) - poor
    scale = np.log((poor + PRIOR * share) / (sound + PRIOR * (1 - share)) * (1 - share) / share)
    scale[:len(SHAPES)] = 1
    values, intercept = values * scale[slots], 0.0
    slope, spread = np.zeros(size), np.zeros(size)
    for i in range(1, ROUNDS + 1 if n else 1):
        score = np.bincount(row, values * weights[slots], minlength=n) + intercept
        gap = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / n
        now = np.bincount(slots, values * gap[row], minlength=size) + 1e-6 * weights
        slope, spread = 0.9 * slope + 0.1 * now, 0.99 * spread + 0.01 * now ** 2
        weights = weights - STEP * slope / (1 - 0.9 ** i) / (np.sqrt(spread / (1 - 0.99 ** i)) + 1e-7)
        intercept -= STEP * np.clip(20 * gap.sum(), -1, 1)
    return QualityModel((weights * scale).astype(np.float32), float(intercept))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 poor to 1 sound) and ``accepted`` (``quality`` of one half or more).

    Null texts and texts without words count as poor: quality 0. Columns of the same
    two names are replaced, others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(text: pa.Array) -> pa.Array:
        m, out = shared.value, []
        for words, shapes, first in _texts(text):
            out += [0.0 if s == e else 1 / (1 + np.exp(np.clip(v @ m.weights[k] + m.intercept, -30, 30)))
                    for s, e, (k, v) in zip(first[:-1], first[1:], _features(words, shapes, first))]
        return pa.array(out, pa.float64())

    return (documents.drop("quality", "accepted").withColumn("quality", judge("text"))
            .withColumn("accepted", F.col("quality") >= 0.5))
