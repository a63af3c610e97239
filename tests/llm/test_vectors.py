"""Vector search and near-duplicate vectors against brute force."""

import numpy as np

from newslens.llm.top_products import largest_products
from newslens.llm.vector_dedup import _cells, _compare, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int, cell int"


def table(spark, rows):
    return spark.createDataFrame([(i, x, label, "x", 1, 2) for i, x, label in rows], SCHEMA)


def odd_rows():
    nan, inf = float("nan"), float("inf")
    return [(900, None, 1), (901, [], 1), (902, [nan] * 16, 1), (903, [inf] * 16, 1), (904, [None] * 16, 1), (None, [1.0] * 16, 1)]


def test_largest_products(spark):
    x = np.random.default_rng(1).normal(size=(300, 16)).astype(np.float32)
    x[100:150] = x[0]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    whole = np.floor(64 * x.astype(float))
    want = []
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
        want += [(q, r + 1, int(i), int(score[i])) for r, i in enumerate(best)]
    got = largest_products(table(spark, [*rows, rows[5], *odd_rows()[:1], *odd_rows()[2:]]), "vec_id % 20 = 0")
    assert sorted(map(tuple, got.collect())) == want
    assert largest_products(table(spark, [])).count() == 0
    assert len(largest_products(table(spark, rows[:3]), k=20).collect()) == 6


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(2)
    x = np.repeat(draw.normal(size=(60, 16)), 5, axis=0)
    x += draw.normal(size=x.shape) * np.tile([0, 0, 0.05, 0.1, 0.15], 60)[:, None]
    x, label = x.astype(np.float32), np.arange(300) // 5 % 3
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + [(990, x[0].tolist(), None), (991, [0.0] * 16, 1)]
    unit = x / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    got = {r.vec_id: r for r in near_duplicate_vectors(table(spark, [*rows, *odd_rows()])).collect()}
    links = np.array([got[i].n_links for i in range(300)])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.95 * linked.sum() > 0
    assert all(got[i].component_id // 5 == i // 5 and got[i].kept == (got[i].component_id == i) for i in range(300))
    assert all(got[i].n_links == 0 and got[i].kept for i in (990, 991, 900, 901, 902, 903, 904, None))
    assert near_duplicate_vectors(table(spark, [])).count() == 0


def test_links_count_once_in_any_order():
    draw = np.random.default_rng(4)
    x = np.repeat(draw.normal(size=(100, 16)), 4, axis=0) + 0.08 * draw.normal(size=(400, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    cells, ids, links = _cells(x, np.zeros(400, dtype=np.int64), 7), np.arange(400), np.zeros(400, dtype=np.int64)
    for cell in np.unique(cells[:, :, 0]):
        members = draw.permutation(np.flatnonzero((cells == cell).any(axis=(1, 2))))
        ones = np.ones(len(members), dtype=np.int64)
        links[members] += _compare(cell, ones == 1, ids[members], ones, cells[members], x[members], 0.98)[0]
    meet = np.array([[(a[:, :1] == b).any() or (b[:, :1] == a).any() for b in cells] for a in cells])
    assert (links == ((x @ x.T >= 0.98) & meet & ~np.eye(400, dtype=bool)).sum(axis=1)).all() and links.sum() > 0
