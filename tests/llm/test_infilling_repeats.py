"""Fill-in-the-middle examples and repeated bytes, against plain versions of both."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from newslens.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored_text
from newslens.llm.queries import documents_without_repeated_bytes
from newslens.llm.repeats import maximal_repeats, remove_repeats

# Most columns beside doc_id and text clash with names that operators use inside.
SCHEMA = "doc_id long, text string, doc int, copy string, key int, spans string, form int, n string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", 2, "y", 3, "z") for i, t in rows], SCHEMA)


def test_character_index_converts_both_ways():
    text = "aé漢😀b" * 50 + "plain" + "ñ"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:c].encode()) for c in chars])
    assert (index.to_bytes(chars) == at).all() and (index.to_chars(at) == chars).all()


def test_examples_match_cuts_of_strings(spark):
    draw = random.Random(5)
    texts = [None, "", "x", "é", "<", "a <S> b", "cut <P", "S>", *("".join(draw.choices("aé漢😀 \n<>PSM", k=draw.randrange(300))) for _ in range(300)),
             "漢a" * 700_000]
    rows = [*enumerate(texts), (None, "no id"), (9, texts[9])]
    want = []
    for i, t in rows:
        t, h = t or "", hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[8 * k:8 * k + 8], 16) for k in range(4))
        a, b = sorted((h1 % (len(t) + 1), h2 % (len(t) + 1)))
        if not t or any(m in t for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
            want.append((i, len(t), "plain", None, None, t, t))
        elif h4 % 100 < 20:
            want.append((i, len(t), "spm", a, b - a, f"<S>{t[b:]}<P>{t[:a]}<M>{t[a:b]}", t))
        else:
            want.append((i, len(t), "psm", a, b - a, f"<P>{t[:a]}<S>{t[b:]}<M>{t[a:b]}", t))
    got = fill_in_middle(table(spark, rows))
    assert sorted(map(tuple, got.withColumn("restored", restored_text()).collect()), key=str) == sorted(want, key=str)
    assert {r[2] for r in want} == {"plain", "spm", "psm"}
    assert fill_in_middle(table(spark, [])).count() == 0


def repeated_bytes(rows, size):
    """Sizes, removed bytes and runs, and what is left, from a count of all strings of ``size`` bytes."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(b[k:k + size] for _, b in texts for k in range(len(b) - size + 1))
    out = []
    for i, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - size + 1):
            if count[b[k:k + size]] > 1:
                gone[k:k + size] = True
        out.append((i, len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size, limit", [(9, 1000), (24, 1000), (24, 3), (13, 2)])
def test_repeats_match_counted_strings(spark, size, limit):
    draw = random.Random(size)
    base = ["".join(draw.choices("ab", k=60)) for _ in range(4)]
    part = lambda: draw.choice(base)[draw.randrange(20):draw.randrange(25, 60)] if draw.random() < 0.7 else "".join(draw.choices("abc é", k=draw.randrange(1, 30)))
    rows = [(k, "".join(part() for _ in range(draw.randrange(8)))) for k in range(60)]
    rows += [(70, None), (71, ""), (72, "a" * 200), (73, "ab" * 90), (None, base[0]), (None, "é" * 40), (5, rows[5][1]), (80, rows[6][1])]
    got = remove_repeats(table(spark, rows), size, limit).collect()
    assert sorted((tuple(r[:4]) + (bytes(r[4]),) for r in got), key=str) == repeated_bytes(rows, size)


def test_long_texts_are_read_in_segments(spark):
    draw = np.random.default_rng(6)
    text = lambda n: draw.integers(97, 123, n).astype(np.uint8).tobytes().decode()
    shared, a, b = text(3000), text(1_200_000), text(900_000)
    cut = (1 << 20) - 1500  # the passage lies across the end of the first segment
    rows = [(1, a[:cut] + shared + a[cut:]), (2, b + shared), (3, shared[:399]), (4, " " * 1_500_000)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, len(r.kept)) for r in remove_repeats(table(spark, rows)).collect()}
    assert got == {1: (1_203_000, 3000, 1, 1_200_000), 2: (903_000, 3000, 1, 900_000), 3: (399, 0, 0, 399), 4: (1_500_000, 1_500_000, 1, 0)}
    assert remove_repeats(table(spark, [])).count() == 0


def test_repeats_reach_as_far_as_any_partner_agrees():
    # All share "KK"; the first agrees with the second to the right and with the third to the left.
    texts, before = [b"abcdKKwxyz", b"--..KKwxy-", b"xbcdKK,,..", b"abcdKK----"], [4] * 4
    left, right = maximal_repeats([7, 7, 7, 8], texts, before, 5)
    assert left.tolist() == [3, 0, 3, 0] and right.tolist() == [5, 5, 2, 0]


def test_query_returns_the_text_that_is_left(spark, tmp_path):
    shared = "".join(random.Random(4).choices("abcdefgh ", k=450))
    table(spark, [(1, "é one " + shared), (2, shared + " two"), (3, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in documents_without_repeated_bytes(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "é one ", 2: " two", 3: ""}
    assert all(r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in got.values())
