import pytest
from pyspark.sql import functions as F

from newslens.functions.segment import WordFinder
from newslens.operators import text as T
from newslens.plans import text as P

from .helpers import assert_same, data_dir, duck

CASES = [
    (P.read_stock_aliases, P.READ_STOCK_ALIASES_SQL),
    (P.read_lexicon, P.READ_LEXICON_SQL),
    (P.read_gazetteer, P.READ_GAZETTEER_SQL),
    (P.read_token_corpus, P.READ_TOKEN_CORPUS_SQL),
    (P.clean_tokens, P.CLEAN_TOKENS_SQL),
    (P.read_word_vectors, P.READ_WORD_VECTORS_SQL),
    (P.write_word_vectors, P.WRITE_WORD_VECTORS_SQL),
    (P.split_sentences, P.SPLIT_SENTENCES_SQL),
    (P.split_clauses, P.SPLIT_CLAUSES_SQL),
    (P.explode_chars, P.EXPLODE_CHARS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql, digits=12)


def test_sentences_drop_short_pieces_before_numbering(spark):
    docs = spark.createDataFrame([(1, "  甲乙。丙。丁戊。\n")], "doc_id long, text string")
    got = [(r.sent_idx, r.sentence) for r in T.split_sentences(docs).collect()]
    assert got == [(0, "甲乙"), (1, "丁戊")]


def test_clauses_keep_inner_empty_pieces(spark):
    docs = spark.createDataFrame([(1, "a,,b：c\n"), (2, ""), (3, ",，")], "doc_id long, text string")
    got = sorted((r.doc_id, r.clause_idx, r.clause) for r in T.split_clauses(docs).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, "c"), (2, 0, "")]


def test_clean_tokens(spark):
    df = spark.createDataFrame([(1, ["", "U.S.", "5年", "A股", "市场", "it's", "3.50%"])],
                               "news_id long, tokens array<string>")
    assert T.clean_tokens(df).first().tokens == ["A股", "市场"]


def test_longest_match_segmentation():
    words = {"甲乙": 0, "甲乙丙": 0, "丙丁": 0}
    toks, _ = WordFinder(words).cut("甲乙丙丁戊甲乙")
    assert toks == ["甲乙丙", "丁", "戊", "甲乙"]
    assert WordFinder({}).cut("a 𠀀b")[0] == ["a", " ", "𠀀", "b"]


def test_explode_chars_skips_malformed_tokens(spark):
    df = spark.createDataFrame([(7, 0, "甲乙/nr  /x //w 丙 丁/v")],
                               "news_id long, sent_idx int, tagged string")
    got = [(r.char_idx, r.ch, r.pos) for r in T.explode_chars(df).orderBy("char_idx").collect()]
    assert got == [(0, "甲", "nr"), (1, "乙", "nr"), (2, "丁", "v")]
