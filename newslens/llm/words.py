"""Hashes of words and word runs, computed on whole columns of text at once.

A word is a run of characters other than the space and the control characters
from tab to carriage return; letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n of an odd number, modulo 2**64."""
    if base not in _powers or len(_powers[base]) <= n:
        table = np.full(max(n, CHUNK_BYTES) + 1, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base]


def running_hash(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes between any starts and ends."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _power(_BASE, n)[:n], out=total[1:])
    back = _power(pow(_BASE, -1, 1 << 64), n)
    return lambda start, end: mix((total[end] - total[start]) * back[start])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row's text begins; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), starts


def chunks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about CHUNK_BYTES of text; a longer text stands alone."""
    at, n = 0, len(starts) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES, "right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Where the words of some texts begin and end, and the first word of each text."""
    data, starts = data[starts[0]:starts[-1]], starts - starts[0]
    word = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[starts] = True
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | cut[1:-1]
    ends[:-1] &= ~word[1:] | cut[1:-1]
    begins = np.flatnonzero(begins)
    return (begins, np.flatnonzero(ends) + 1), np.searchsorted(begins, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the first word of each text.

    ``values`` gives each byte its part in the hash; bytes of value 0 at a word's end don't count.
    """
    (s, e), first = word_spans(data, starts)
    data = data[starts[0]:starts[-1]]
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power(_BASE, n)[:n], out=total[1:])
    back = _power(pow(_BASE, -1, 1 << 64), n)
    return mix((total[e] - total[s]) * back[s]), first


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one hash, of all its words; one without words none.
    """
    data, starts = text_buffers(column)
    steps = mix(np.arange(1, width + 1, dtype=np.uint64) * _STEPS[1]) | np.uint64(1)
    for at, to in chunks(starts):
        words, first = word_hashes(data, starts[at:to + 1])
        runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            runs += words[k:k + len(runs)] * steps[k]
        runs = mix(runs)
        for b, e in zip(first[:-1], first[1:]):
            if e - b >= width:
                yield np.unique(runs[b:e - width + 1])
            elif e > b:
                yield mix(np.sum(words[b:e] * steps[:e - b], keepdims=True) + _STEPS[e - b - 1])
            else:
                yield np.zeros(0, dtype=np.uint64)
