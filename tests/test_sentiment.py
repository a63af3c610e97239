import re

import pytest
from pyspark.sql import functions as F

from newslens.functions.segment import segmenter
from newslens.operators import sentiment as S
from newslens.plans import sentiment as P

from .helpers import assert_same, data_dir, duck

CASES = [
    (P.sentence_mentions, P.SENTENCE_MENTIONS_SQL),
    (P.attribute_sentences, P.ATTRIBUTE_SENTENCES_SQL),
    (P.merge_entity_sentences, P.MERGE_ENTITY_SENTENCES_SQL),
    (P.entity_passages, P.ENTITY_PASSAGES_SQL),
    (P.stock_mention_counts, P.STOCK_MENTION_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)


# One-letter words, invented for the tests: G positive, B negative, N negator.
WORDS = {"G": S.POS, "B": S.NEG, "N": S.NEGATOR}


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _space_seg(spark):
    return segmenter(WORDS)


@pytest.mark.parametrize("compat", [False, True])
def test_clause_polarity_rules(spark, compat):
    texts = ["XNG", "GXN", "XNNG", "GXXN", "GB", "NG"]
    pol = S.clause_polarity(_texts(spark, texts), ["doc_id"], "text", _space_seg(spark), compat)
    got = [r.polarity for r in pol.orderBy("doc_id").collect()]
    assert got == [-1, -1, -1, 1, 0, 1 if compat else -1]


def test_text_label_rule(spark):
    p, n = F.col("p"), F.col("n")
    df = spark.createDataFrame([(2, 0), (2, 2), (1, 2), (1, 0), (1, 1), (0, 2)], "p int, n int")
    got = [r[0] for r in df.select(S.label_from_counts(p, n)).collect()]
    assert got == ["pos", "pos", "neg", None, None, "neg"]


def test_vote_rule(spark):
    df = spark.createDataFrame([(2, 1), (0, 1), (1, 1), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(S.vote_label(F.col("a"), F.col("b"))).collect()]
    assert got == ["pos", "neg", "neutral", None]


def test_titled_sentiment(spark):
    body = "G,G," + "x" * 200
    docs = spark.createDataFrame([(1, "G", "x" * 200), (2, "G", "B," + "x" * 200),
                                  (3, "G", "G,B,B," + "x" * 200), (4, "G", "x" * 199),
                                  (5, "B", body)],
                                 "doc_id long, title string, text string")
    got = {r.doc_id: (r.score, r.label) for r in S.titled_sentiment(docs, _space_seg(spark)).collect()}
    assert got[1] == (0.25, "pos") and got[2] == (-0.5, "neg")
    assert got[3][1] is None and got[4] == (None, None) and got[5] == (0.5, "pos")


def test_attribution_fill_and_compat(spark):
    rows = [(1, i, s, [e] if e else [], bool(e)) for i, (s, e) in
            enumerate([("-", None), ("A", "A"), ("-", None), ("B", "B"), ("-", None),
                       ("C", "C"), ("-", None)])]
    m = spark.createDataFrame(rows, "doc_id long, sent_idx int, sentence string, "
                                    "entities array<string>, is_anchor boolean")
    fixed = [r.entities[0] for r in S.attribute_sentences(m).orderBy("sent_idx").collect()]
    compat = [r.entities[0] for r in S.attribute_sentences(m, compat=True).orderBy("sent_idx").collect()]
    assert "".join(fixed) == "AAABBCC" and "".join(compat) == "BBBBBCC"


def test_code_and_name_in_one_sentence(spark):
    docs = _texts(spark, ["甲乙涨停000001。平盘。丙丁跌000002。"])
    aliases = spark.createDataFrame([("000001", "000001"), ("甲乙", "000001"), ("000002", "000002"),
                                     ("丙丁", "000002")], "alias string, entity_id string")
    m = S.sentence_mentions(docs, aliases)
    fixed = S.merge_entity_sentences(S.attribute_sentences(m))
    compat = S.merge_entity_sentences(S.attribute_sentences(m, True, "aliases"), aliases, True)
    assert {r.entity_id: r.n_sentences for r in fixed.collect()} == {"000001": 2, "000002": 1}
    # compat: the opening stretch takes the second anchor's stock, and each of
    # that stock's sentences enters once per alias it names.
    assert {r.entity_id: r.n_sentences for r in compat.collect()} == {"000002": 6}


def test_passage_branches(spark):
    docs = _texts(spark, ["只有000001一次。无关。", "没有股票。", ""])
    aliases = spark.createDataFrame([("000001", "000001"), ("甲乙", "000001")],
                                    "alias string, entity_id string")
    out = S.entity_passages(docs, S.sentence_mentions(docs, aliases), aliases)
    got = sorted(((r.doc_id, r.entity_id, r.passage) for r in out.collect()), key=repr)
    assert got == sorted([(0, "000001", "只有000001一次。无关。"), (1, None, "没有股票。"), (2, None, "")],
                         key=repr)


def test_nested_and_starred_names_match(spark):
    docs = _texts(spark, ["*ST甲乙丙停牌。"])
    aliases = spark.createDataFrame([("*ST甲乙丙", "000001"), ("甲乙", "000002")],
                                    "alias string, entity_id string")
    row = S.sentence_mentions(docs, aliases).first()
    assert row.aliases == ["*ST甲乙丙", "甲乙"] and row.entities == ["000001", "000002"]


def _brute_text_sentiment(con):
    lex = {}
    for lst, line in con.execute("SELECT list, line FROM sentiment_words").fetchall():
        w = line.lstrip("﻿").strip(" \t\n\r\f\v")
        if w:
            lex.setdefault(w, set()).add(lst)
    words = set(lex)
    for (line,) in con.execute("SELECT line FROM stock_words").fetchall():
        t = line.split("\t")
        if len(t) == 2 and len(t[1].split(",")) == 2:
            code, name = t[1].split(",")
            if code and name:
                words.update([code, name])
    longest = max(len(w) for w in words)
    out = {}
    for doc_id, text in con.execute("SELECT news_id, content FROM news_info WHERE content IS NOT NULL").fetchall():
        clauses = re.split("[,。\t\n，：]", text)
        while clauses and clauses[-1] == "" and len(clauses) > 1:
            clauses.pop()
        if text and clauses == [""]:
            clauses = []
        p = n = 0
        for clause in clauses:
            toks, i = [], 0
            while i < len(clause):
                for L in range(min(longest, len(clause) - i), 0, -1):
                    if L == 1 or clause[i:i + L] in words:
                        toks.append(clause[i:i + L])
                        i += L
                        break
            neg_at = [("fou" in lex.get(t, ())) for t in toks]
            total = 0
            for k, t in enumerate(toks):
                v = ("pos" in lex.get(t, ())) - ("neg" in lex.get(t, ()))
                if any(0 <= k + d < len(toks) and neg_at[k + d] for d in (-2, -1, 1, 2)):
                    v = -v
                total += v
            p += total > 0
            n += total < 0
        label = "pos" if p >= 2 and p >= n else ("neg" if n >= 2 and n > p else None)
        out[doc_id] = (p, n, label)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_text_sentiment_matches_brute_force(spark, sf):
    folder = data_dir(sf)
    want = _brute_text_sentiment(duck(folder))
    got = {r.doc_id: (r.p, r.n, r.label) for r in P.text_sentiment(spark, folder).collect()}
    assert got == want


def test_clauses_are_scored_once_for_both_counts(spark):
    plan = S.text_sentiment(_texts(spark, ["G,G,B"]), ["doc_id"], "text", _space_seg(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?i)\bsign(?:um)?\(", plan)) == 1
