"""Vector codes against a plain search through all codebook entries."""

import numpy as np

from newslens.llm.vector_codes import encode_vectors, learn_codebooks, nearest_entries, whole_vectors, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, x int, code string, of int"


def table(spark, rows):
    return spark.createDataFrame([(i, x, label, 1, "c", 2) for i, x, label in rows], SCHEMA)


def encoded(spark, rows, **sizes):
    vectors = whole_vectors(table(spark, rows), parts=4, scale=1024)
    books = learn_codebooks(vectors, **sizes)
    return books, {r.vec_id: r for r in with_label_errors(encode_vectors(vectors, books)).collect()}


def test_nearest_entries_take_the_lower_index_of_ties():
    draw = np.random.default_rng(1)
    x, entries = draw.integers(-9, 9, (3000, 3)).astype(float), draw.integers(-9, 9, (200, 3)).astype(float)
    entries[150:] = entries[:50]
    far = ((x[:, None] - entries) ** 2).sum(axis=2)
    code, error = nearest_entries(x, entries)
    assert (code == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_codes_match_plain_rounds(spark):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(400, 8)) * 0.3).astype(np.float32)
    x[200:260] = x[0]
    label = [None if i % 7 == 0 else i % 3 for i in range(400)]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1), (901, [nan] * 8, 1), (902, [inf] * 8, 1), (903, [None] * 8, 1)]
    books, got = encoded(spark, [*((i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))), *odd], entries=32, rounds=3)

    whole = np.floor(1024 * x.astype(float)).astype(np.int64).reshape(400, 4, 2).swapaxes(0, 1)
    want = whole[:, :32].copy()
    far = lambda: ((whole[:, :, None] - want[:, None]) ** 2).sum(axis=3)
    for _ in range(3):
        for book, part, code in zip(want, whole, far().argmin(axis=2)):
            for e in set(code.tolist()):
                book[e] = part[code == e].sum(axis=0) // (code == e).sum()
    codes, errors = far().argmin(axis=2).T, far().min(axis=2).sum(axis=0)
    assert (books == want).all() and set(got) == set(range(400))
    assert all(got[i].code == bytes(codes[i].tolist()).hex() and got[i].error == errors[i] for i in range(400))
    assert all(got[i].label_error == sum(e for e, k in zip(errors, label) if k == label[i]) for i in range(400))


def test_odd_vectors(spark):
    books, got = encoded(spark, [])
    assert books.shape == (4, 0, 0) and got == {}
    books, got = encoded(spark, [(1, [], None), (2, [1.0], 5), (3, [0.0] * 5, 5), (None, [3e38] * 5, 5)])
    assert books.shape == (4, 4, 2) and [got[i].error for i in (1, 2, 3, None)] == [0] * 4
