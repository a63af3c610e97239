"""Similarity of neighbouring articles and of headlines, against profiles computed whole."""

import numpy as np

from newslens.plans import similarity as P
from newslens.plans import text as TP
from tests.helpers import data_dir


def profiles(texts, vectors):
    """Per text, the best cosine of every vocabulary word with its known tokens; None if none is known."""
    unit = {w: np.array(v) / np.linalg.norm(v) for w, v in vectors if any(v)}
    all_words = np.stack([unit[w] for w in sorted(unit)])
    return {k: (all_words @ np.stack([unit[t] for t in known]).T).max(axis=1) if (known := [t for t in set(toks) if t in unit]) else None
            for k, toks in texts.items()}


def similarity(a, b):
    return None if a is None or b is None else a @ b / np.linalg.norm(a) / np.linalg.norm(b)


def check(got, want):
    assert got.keys() == want.keys() and got
    assert all((v is None) == (want[k] is None) and (v is None or abs(v - want[k]) < 1e-9) for k, v in got.items())


def test_article_and_headline_similarity(spark):
    folder = data_dir("sf0.001")
    vectors = TP.word_vectors(spark, folder).collect()
    arts = profiles({r.news_id: r.tokens for r in P.articles(spark, folder).collect()}, vectors)
    ids = sorted(arts)
    got = {(r.left_id, r.right_id): r.similarity for r in P.text_similarity(spark, folder).collect()}
    check(got, {(a, b): similarity(arts[a], arts[b]) for a, b in zip(ids, ids[1:])})

    titles = profiles({(r.event_id, r.news_id): r.toks for r in P.titles(spark, folder).collect()}, vectors)
    rows = P.event_title_similarity(spark, folder).collect()
    check({(r.event_id, r.left_id, r.right_id): r.similarity for r in rows},
          {(e, a, b): similarity(titles[e, a], titles[e, b]) for e, a in titles for f, b in titles if e == f and a < b})

    wide = {(r.event_id, r.news_id, r.key): r.value for r in P.similarity_profiles(spark, folder).collect()}
    words = sorted(w for w, v in vectors if any(v))
    want = {(*k, w): x for k, p in titles.items() if p is not None for w, x in zip(words, p)}
    assert wide.keys() == want.keys() and all(abs(x - want[k]) < 1e-9 for k, x in wide.items())
