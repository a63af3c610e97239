"""Whole jobs against what their inputs add up to."""

import math
from collections import Counter, defaultdict

from newslens.operators import similarity
from newslens.plans import readership, sentiment
from tests.helpers import data_dir, duck


def test_one_far_id_leaves_ranges_even(spark):
    ids = spark.range(1000).unionByName(spark.createDataFrame([(1 << 62,)], "id long"))
    pairs = sorted(tuple(r) for r in similarity.next_pairs(ids, "id", partitions=4).collect())
    assert pairs == [(i, i + 1) for i in range(999)] + [(999, 1 << 62)]
    assert similarity.next_pairs(ids.limit(0), "id").count() == 0


def test_visit_quantiles_are_near_their_ranks(spark):
    folder = data_dir("sf0.01")
    totals = defaultdict(list)
    for day, _, visits in duck(folder).execute(readership.DAILY_VISITS_SQL).fetchall():
        totals[day].append(visits)
    got = readership.approx_visit_quantiles(spark, folder).collect()
    assert {r.day for r in got} == set(totals)
    for r in got:
        values = sorted(totals[r.day])
        assert r.urls == len(values)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            near = 0.01 * len(values)
            low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
            assert low - near <= math.ceil(share * len(values)) <= high + near


def test_stock_report_sums_up_its_passages(spark):
    folder = data_dir("sf0.001")
    labels, texts = defaultdict(Counter), defaultdict(list)
    for r in sentiment.doc_entity_sentiment(spark, folder).collect():
        labels[r.entity_id][r.label] += 1
    for r in sentiment.entity_passages(spark, folder).orderBy("doc_id").collect():
        texts[r.entity_id].append(r.passage)

    def verdict(n):
        return "pos" if n["pos"] > n["neg"] else "neg" if n["neg"] > n["pos"] else "neutral" if n["pos"] else None

    want = {e: (verdict(n), n["pos"], n["neg"]) for e, n in labels.items()}
    votes = sentiment.entity_sentiment(spark, folder).collect()
    assert len(votes) == len(want) > 10 and {r.entity_id: (r.label, r.n_pos, r.n_neg) for r in votes} == want
    report = sentiment.stock_sentiment_report(spark, folder).collect()
    assert {r.entity_id: (r.label, r.n_pos, r.n_neg) for r in report} == want
    assert {r.entity_id: r.passages for r in report} == {e: "\t".join(t) for e, t in texts.items()}
