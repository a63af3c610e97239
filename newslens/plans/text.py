"""Dictionary loading and corpus preparation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import text as T
from newslens.session import work_dir
from newslens.sources import corpus, dictionaries
from newslens.sources.tables import read_table


def aliases(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.read_stock_aliases(read_table(spark, folder, "stock_words"))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.read_lexicon(read_table(spark, folder, "sentiment_words"))


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return dictionaries.read_gazetteer(read_table(spark, folder, "entity_dict"))


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_token_corpus(read_table(spark, folder, "seg_news"))


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_word_vectors(read_table(spark, folder, "word_vectors"))


def docs(spark: SparkSession, folder: str) -> DataFrame:
    return T.documents(read_table(spark, folder, "news_info"))


# -- queries -----------------------------------------------------------------

def read_stock_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return aliases(spark, folder)


def read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon(spark, folder)


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return gazetteer(spark, folder)


def read_token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return token_corpus(spark, folder)


def read_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return word_vectors(spark, folder)


def write_word_vectors(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the parsed vectors as text lines, then read that folder back."""
    out_path = out_path or work_dir(spark, "word_vectors")
    corpus.write_word_vectors(word_vectors(spark, folder), out_path)
    return corpus.load_word_vectors(spark, out_path)


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return T.split_sentences(docs(spark, folder))


def split_clauses(spark: SparkSession, folder: str) -> DataFrame:
    return T.split_clauses(docs(spark, folder))


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean_tokens(token_corpus(spark, folder))


def explode_chars(spark: SparkSession, folder: str) -> DataFrame:
    return T.explode_chars(read_table(spark, folder, "pos_sentences"))


# -- the same results as SQL (DuckDB) ---------------------------------------------

READ_STOCK_ALIASES_SQL = r"""
WITH p AS (
  SELECT string_split(line, chr(9)) AS t FROM stock_words
), q AS (
  SELECT string_split(t[2], ',') AS c FROM p WHERE len(t) = 2
), r AS (
  SELECT c[1] AS code, c[2] AS name FROM q WHERE len(c) = 2 AND c[1] <> '' AND c[2] <> ''
)
SELECT code AS alias, code AS entity_id, 'code' AS kind FROM r
UNION ALL
SELECT name AS alias, code AS entity_id, 'name' AS kind FROM r"""

READ_LEXICON_SQL = r"""
WITH w AS (
  SELECT list, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g') AS word
  FROM sentiment_words
)
SELECT word, bool_or(list = 'pos') AS is_pos, bool_or(list = 'neg') AS is_neg,
       bool_or(list = 'fou') AS is_negator
FROM w WHERE word <> '' GROUP BY word"""

READ_GAZETTEER_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM entity_dict)
SELECT DISTINCT regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS word,
                regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS tag
FROM f WHERE len(f) = 2
  AND regexp_replace(f[1], '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(f[2], '^\s+|\s+$', '', 'g') <> ''"""

TOKEN_CORPUS_SQL_CTE = r"""
fields AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f, line
  FROM seg_news
), corpus AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS news_id,
         CASE WHEN f[4] = '' THEN [''] WHEN regexp_replace(f[4], ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(f[4], ',+$', ''), ',') END AS tokens
  FROM fields WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)"""

READ_TOKEN_CORPUS_SQL = "WITH " + TOKEN_CORPUS_SQL_CTE + " SELECT news_id, tokens FROM corpus"

CLEAN_TOKENS_SQL = ("WITH " + TOKEN_CORPUS_SQL_CTE + r"""
SELECT news_id, list_filter(tokens, lambda t: t <> '' AND NOT regexp_full_match(t, '[a-zA-Z.'' ]+')
                                        AND NOT regexp_matches(t, '[0-9]')) AS tokens
FROM corpus""")

READ_WORD_VECTORS_SQL = r"""
WITH t AS (SELECT string_split(line, chr(9)) AS t FROM word_vectors),
v AS (SELECT t[1] AS word, string_split(t[2], ',') AS v FROM t WHERE len(t) = 2 AND t[1] <> '')
SELECT word, list_transform(v, lambda x: CAST(x AS DOUBLE)) AS vector FROM v
WHERE len(v) = 100
  AND len(list_filter(v, lambda x: NOT regexp_full_match(x,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0"""

WRITE_WORD_VECTORS_SQL = READ_WORD_VECTORS_SQL

SPLIT_SENTENCES_SQL = r"""
WITH d AS (
  SELECT news_id AS doc_id,
         regexp_replace(content, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM news_info WHERE content IS NOT NULL
), k AS (
  SELECT doc_id, list_filter(string_split(t, '。'), lambda s: length(s) >= 2) AS s FROM d
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS sent_idx, s[i] AS sentence
FROM k, range(1, len(s) + 1) AS r(i)"""

SPLIT_CLAUSES_SQL = r"""
WITH d AS (
  SELECT news_id AS doc_id, content AS c,
         regexp_replace(content, '[,。\t\n，：]+$', '') AS stripped
  FROM news_info WHERE content IS NOT NULL
), k AS (
  SELECT doc_id,
         CASE WHEN c = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(stripped, '[,。\t\n，：]') END AS parts
  FROM d
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS clause_idx, parts[i] AS clause
FROM k, range(1, len(parts) + 1) AS r(i)"""

KEPT_WORDS_SQL_CTE = r"""
toks AS (
  SELECT news_id, sent_idx, list_filter(string_split(tagged, ' '),
         lambda t: regexp_full_match(t, '[^/]+/[^/]+')) AS kept
  FROM pos_sentences
), words AS (
  SELECT news_id AS doc_id, sent_idx, CAST(i - 1 AS INTEGER) AS tok_idx,
         split_part(kept[i], '/', 1) AS word, split_part(kept[i], '/', 2) AS pos
  FROM toks, range(1, len(kept) + 1) AS r(i)
), word_chars AS (
  SELECT w.*, CAST(j - 1 AS INTEGER) AS char_in_word, length(word) AS word_len,
         substr(word, CAST(j AS INTEGER), 1) AS ch
  FROM words w, range(1, length(word) + 1) AS r(j)
), chars AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id, sent_idx ORDER BY tok_idx, char_in_word) - 1
                 AS INTEGER) AS char_idx
  FROM word_chars
)"""

EXPLODE_CHARS_SQL = "WITH " + KEPT_WORDS_SQL_CTE + " SELECT doc_id, sent_idx, char_idx, ch, pos FROM chars"
