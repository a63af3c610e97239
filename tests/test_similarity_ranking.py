import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.operators import embeddings as E
from newslens.operators import ranking as K
from newslens.operators import similarity as M
from newslens.plans import similarity as SP
from newslens.plans import text as TP
from newslens.streaming.merge import merge_daily_visits
from newslens.plans import readership as RP
from newslens.sources.tables import read_table

from .helpers import assert_same, data_dir, duck


def _vectors(spark):
    return spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [1.0, 1.0])],
                                 "word string, vector array<double>")


def test_mean_vectors_count_unknown_words(spark):
    texts = spark.createDataFrame([(1, ["a", "z"]), (2, [])], "id long, toks array<string>")
    got = {r.id: r.vector for r in E.mean_text_vectors(texts, ["id"], "toks", _vectors(spark), 2).collect()}
    assert got == {1: [0.5, 0.0], 2: [0.0, 0.0]}


def test_profiles_and_profile_cosine(spark):
    texts = spark.createDataFrame([(1, ["a"]), (2, ["b"]), (3, ["z"])], "id long, toks array<string>")
    prof = {r.key: r.value for r in M.similarity_profiles(texts, ["id"], "toks", _vectors(spark))
            .filter("id = 1").collect()}
    assert prof["a"] == pytest.approx(1) and prof["b"] == pytest.approx(0)
    assert prof["c"] == pytest.approx(0.707107, abs=1e-6)
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "left_id long, right_id long")
    sim = {r.right_id: r.similarity for r in M.profile_pair_similarity(
        texts, ["id"], "toks", _vectors(spark), pairs, ["left_id"], ["right_id"]).collect()}
    assert sim[2] == pytest.approx(1 / 3, abs=1e-6) and sim[3] is None


def test_dense_and_keyed_measures(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0]), ([1.0, 0.0], [0.0, 0.0]), ([1.0, 0.0], [0.0, 1.0])],
                               "a array<double>, b array<double>")
    rows = df.select(M.dense_cosine(F.col("a"), F.col("b")), M.dense_distance(F.col("a"), F.col("b"))).collect()
    assert rows[0][0] == pytest.approx(0.707107, abs=1e-6) and rows[1][0] is None
    assert rows[2][1] == pytest.approx(math.sqrt(2))
    counts = spark.createDataFrame([(1, "x", 3.0), (1, "y", 4.0), (2, "x", 1.0)], "id long, key string, value double")
    pairs = spark.createDataFrame([(1, 2)], "left_id long, right_id long")
    assert M.keyed_cosine(counts, pairs).first().cosine == pytest.approx(0.6)
    assert M.keyed_distance(counts, pairs).first().distance == pytest.approx(2.0)


def test_next_pairs_across_ranges(spark):
    ids = spark.range(0, 200, 3).withColumnRenamed("id", "news_id")
    got = sorted(tuple(r) for r in M.next_pairs(ids, "news_id", partitions=7).collect())
    assert got == [(i, i + 3) for i in range(0, 197, 3)]


def test_nearest_words_match_brute_force(spark):
    folder = data_dir("sf0.01")
    vec = TP.word_vectors(spark, folder).toPandas()
    words = np.array([w for w, v in zip(vec.word, vec.vector) if np.any(np.asarray(v) != 0)], dtype=object)
    mat = np.stack([np.asarray(v) for v in vec.vector if np.any(np.asarray(v) != 0)])
    unit = mat / np.linalg.norm(mat, axis=1)[:, None]
    sims = unit @ unit.T
    got = SP.nearest_words(spark, folder).toPandas()
    sample = sorted(words)[:50]
    index = {w: i for i, w in enumerate(words)}
    for w in sample:
        i = index[w]
        order = sorted((j for j in range(len(words)) if j != i), key=lambda j: (-round(sims[i, j], 9), words[j]))[:10]
        mine = got[got.word == w].sort_values("rank")
        assert list(mine.neighbor) == [words[j] for j in order]
    approx = SP.approx_nearest_words(spark, folder).toPandas()
    exact = got.groupby("word").neighbor.apply(set)
    found = approx.groupby("word").neighbor.apply(set)
    recall = np.mean([len(exact[w] & found.get(w, set())) / len(exact[w]) for w in exact.index])
    assert recall >= 0.9


def test_text_rank_path_graph(spark):
    nodes = spark.createDataFrame([(1, i) for i in range(4)], "group_id long, sent_idx int")
    edges = spark.createDataFrame([(1, 0, 1), (1, 1, 2)], "group_id long, src int, dst int")
    local = {r.sent_idx: r.score for r in K.text_rank(nodes, edges).collect()}
    rounds = {r.sent_idx: r.score for r in K.text_rank(nodes, edges, max_local_nodes=1).collect()}
    for scores in (local, rounds):
        assert [round(scores[i], 4) for i in range(4)] == [0.7632, 1.4737, 0.7632, 0.1]


def test_key_sentence_picks_central_one(spark):
    nodes = spark.createDataFrame([(1, 0, [1.0, 0.0]), (1, 1, [1.0, 1.0]), (1, 2, [0.0, 1.0]), (1, 3, [0.0, 0.0])],
                                  "group_id long, sent_idx int, vector array<double>")
    top = K.key_sentences(nodes, k=1).first()
    assert top.sent_idx == 1


def test_group_pairs_split_large_groups(spark):
    nodes = spark.createDataFrame([(1, i) for i in range(23)] + [(2, 0)], "group_id long, sent_idx int")
    got = sorted((r.group_id, r.src, r.dst) for r in K.group_pairs(nodes, block=4).collect())
    assert got == [(1, i, j) for i in range(23) for j in range(i + 1, 23)]


def test_merge_equals_daily_totals_and_reruns_add_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = str(tmp_path / "target")
    con = duck(folder)
    first = merge_daily_visits(spark, read_table(spark, folder, "visit_log"), target)
    assert_same(first, con, RP.DAILY_VISITS_SQL)
    again = merge_daily_visits(spark, read_table(spark, folder, "visit_log"), target)
    assert_same(again, con, RP.DAILY_VISITS_SQL)


def test_approximate_visit_queries(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    exact = dict(con.execute(RP.APPROX_DAILY_DISTINCT_URLS_SQL).fetchall())
    for r in RP.approx_daily_distinct_urls(spark, folder).collect():
        assert abs(r.distinct_urls - exact[r.day]) <= 0.05 * exact[r.day]
    daily = con.execute(RP.DAILY_VISITS_SQL).df()
    daily["day"] = daily["day"].astype(str).str[:10]
    top = RP.approx_top_urls(spark, folder).toPandas()
    top["day"] = top["day"].astype(str)
    assert set(top.day) == set(daily.day)
    for day, g in daily.groupby("day"):
        total = g.visits.sum()
        v10 = g.visits.nlargest(10).iloc[-1] if len(g) >= 10 else g.visits.min()
        mine = top[top.day == day]
        truth = dict(zip(g.url, g.visits))
        assert all(truth[u] >= v10 - 0.001 * total for u in mine.url)
        assert all(abs(e - truth[u]) <= 0.001 * total for u, e in zip(mine.url, mine.visits_est))
        assert set(g[g.visits > v10 + 0.001 * total].url) <= set(mine.url)


def test_vectors_held_by_processes_and_joined_give_the_same(spark):
    words = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 1.0]), ("b", [0.0, 2.0]), ("z", [0.0, 0.0])], "word string, vector array<double>")
    texts = spark.createDataFrame([(1, ["a", "b", "x"]), (2, ["a", None, "z"]), (3, []), (4, None), (1, ["b", "a"]), (5, ["x"])],
                                  "id long, toks array<string>")
    means = [{r.id: (r.n_tokens, r.n_known, r.vector) for r in E.mean_text_vectors(texts, ["id"], "toks", words, 2, most).collect()} for most in (9, 0)]
    assert means[0] == means[1] and len(means[0]) == 5
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (4, 1), (5, 2)], "l long, r long")
    scores = [{(r.l, r.r): r.similarity for r in M.profile_pair_similarity(texts, ["id"], "toks", words, pairs, ["l"], ["r"], max_words=most).collect()}
              for most in (9, 0)]
    assert scores[0].keys() == scores[1].keys() and len(scores[0]) == 5
    assert all((v is None) == (scores[1][k] is None) and (v is None or abs(v - scores[1][k]) < 1e-12) for k, v in scores[0].items())


def test_pairs_are_scored_without_moving_vectors(spark):
    plan = M.profile_pair_similarity(
        spark.createDataFrame([(1, ["a"]), (2, ["a"])], "id long, toks array<string>"), ["id"], "toks", _vectors(spark),
        spark.createDataFrame([(1, 2)], "l long, r long"), ["l"], ["r"])._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" not in plan


def test_strongest_pairs_leave_their_sub_blocks(spark):
    rng = np.random.default_rng(4)
    vectors = {(g, i): rng.integers(-3, 4, 3).astype(float) for g, n in ((1, 23), (2, 1), (None, 6)) for i in range(n)}
    vectors[1, 5] = np.zeros(3)
    nodes = spark.createDataFrame([(g, i, v.tolist()) for (g, i), v in vectors.items()], "group_id long, sent_idx int, vector array<double>")
    cosine = {(g, i, j): round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 6)
              for (g, i), v in vectors.items() for (h, j), w in vectors.items() if g == h and i < j and v.any() and w.any()}
    want = {x for g, k in ((1, 11), (None, 3)) for x in sorted((x for x in cosine if x[0] == g), key=lambda x: (-cosine[x], x[1:]))[:k]}
    for block in (4, 512):
        graph = K.sentence_graph(nodes, block=block)
        assert {(r.group_id, r.src, r.dst) for r in graph.collect()} == want
        # Cosines of all pairs would be rows of a join of a group's sentences with themselves.
        assert "dst" not in "".join(x for x in graph._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x)
    ranked = K.text_rank(nodes, graph)
    assert ranked.count() == len(vectors) and "CoGroup" not in ranked._jdf.queryExecution().optimizedPlan().toString()


def test_keyed_vectors_are_compared_a_row_per_pair(spark):
    counts = spark.createDataFrame([(1, "a", 2.0), (1, "b", 1.0), (2, "a", 1.0), (2, "c", 1.0), (4, "d", 1.0)], "id long, key string, value double")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (2, 4)], "left_id long, right_id long")
    cosine, distance = M.keyed_cosine(counts, pairs), M.keyed_distance(counts, pairs)
    got = {r.left_id * 10 + r.right_id: r.cosine for r in cosine.collect()}
    assert got == {12: pytest.approx(2 / 10 ** 0.5), 23: None, 34: None, 24: 0.0}
    assert {r.left_id * 10 + r.right_id: r.distance for r in distance.collect()} == {12: 1.0, 23: None, 34: None, 24: None}
    joins = [x for x in cosine._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x]
    assert joins and not any("key#" in x for x in joins)


def test_article_vectors_are_computed_once(spark):
    # Pairs, left and right sides are read from saved vectors; the texts are not read again for each.
    assert not [f for f in SP.dense_distance(spark, data_dir("sf0.001")).inputFiles() if "seg_news" in f]


def test_conflicting_lines_drop_an_article_and_equal_ones_collapse(spark, tmp_path):
    # Made-up lines.
    lines = ["1\t2026-03-02\tt\ta,,b", "1\t2026-03-02\tt\ta,,b", "2\t2026-03-02\tt\ta", "2\t2026-03-02\tt\tb", "3\t2026-03-02\tt\tc"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{tmp_path}/seg_news.parquet")
    assert sorted((r.news_id, r.tokens) for r in SP.articles(spark, str(tmp_path)).collect()) == [(1, ["a", "b"]), (3, ["c"])]
