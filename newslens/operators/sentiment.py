"""Lexicon sentiment per clause, per text, per stock.

Texts are cut into clauses and words inside their own rows; each word
carries its lexicon flags as bits (1 positive, 2 negative, 4 negator), so
negation, clause polarity and the text label are array expressions that need
no shuffle. Only the stock attribution (a per-document window) and the
corpus votes (group-bys) move data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.segment import load_dictionary, segmenter
from newslens.operators.matching import bounded_broadcast, contained_words
from newslens.operators.text import clause_array, sentence_array

POS, NEG, NEGATOR = 1, 2, 4


def lexicon_bits(lexicon: DataFrame) -> Column:
    return (F.when(F.col("is_pos"), POS).otherwise(0)
            + F.when(F.col("is_neg"), NEG).otherwise(0)
            + F.when(F.col("is_negator"), NEGATOR).otherwise(0))


def sentiment_segmenter(lexicon: DataFrame, aliases: DataFrame):
    """Segmenter over lexicon words and stock aliases, valued by lexicon bits."""
    words = (lexicon.select("word", lexicon_bits(lexicon).alias("bits"))
             .unionByName(aliases.select(F.col("alias").alias("word"), F.lit(0).alias("bits")))
             .groupBy("word").agg(F.max("bits").alias("bits")))
    return segmenter(load_dictionary(words, F.col("bits")))


def _has(bits: Column, flag: int) -> Column:
    return bits.bitwiseAND(F.lit(flag)) != 0


def _negated(bits: Column, i: Column, compat: bool) -> Column:
    """A negator sits 1 or 2 tokens before or after token ``i``."""
    first = 1 if compat else 0

    def negator_at(j: Column) -> Column:
        return F.coalesce((j >= first) & (j < F.size(bits)) & _has(F.get(bits, j), NEGATOR), F.lit(False))

    return negator_at(i - 2) | negator_at(i - 1) | negator_at(i + 1) | negator_at(i + 2)


def negated_array(bits: Column, compat: bool = False) -> Column:
    """Per token: a negator sits 1 or 2 tokens before or after it.

    ``compat`` ignores a negator in the first position of the clause.
    """
    return F.transform(bits, lambda b, i: _negated(bits, i, compat))


def clause_score(bits: Column, compat: bool = False) -> Column:
    """Sign of the clause's summed word polarity, each word flipped when negated.

    Negators are looked for only around words that are positive or negative, but not both.
    """
    polarity = F.transform(bits, lambda b, i: F.when(
        _has(b, POS) != _has(b, NEG), F.when(_has(b, POS) != _negated(bits, i, compat), 1).otherwise(-1)).otherwise(0))
    return F.signum(F.aggregate(polarity, F.lit(0), lambda a, v: a + v)).cast("int")


def polarity_array(flags: Column, compat: bool = False) -> Column:
    return F.transform(flags, lambda bits: clause_score(bits, compat))


def label_from_counts(p: Column, n: Column) -> Column:
    return (F.when((p >= 2) & (p >= n), F.lit("pos"))
            .when((n >= 2) & (n > p), F.lit("neg")))


def segment_texts(texts: DataFrame, text: str, segment) -> DataFrame:
    """Add ``clauses`` and their ``seg`` (tokens and bits per clause)."""
    return (texts.withColumn("clauses", clause_array(text))
            .withColumn("seg", segment(F.col("clauses"))))


def count_clauses(texts: DataFrame, text: str, segment, compat: bool = False) -> DataFrame:
    """Add the numbers ``p`` of positive and ``n`` of negative clauses.

    Clauses are scored in a column of their own, so that Spark does it once for both.
    """
    scored = segment_texts(texts, text, segment).withColumn("_pol", polarity_array(F.col("seg.flags"), compat))
    return scored.withColumns({name: F.size(F.filter("_pol", lambda x: x == sign)) for name, sign in (("p", 1), ("n", -1))})


def segment_words(texts: DataFrame, keys: list[str], text: str, segment) -> DataFrame:
    """One row per (keys, clause_idx, tok_idx, token)."""
    seg = segment_texts(texts, text, segment)
    per_clause = seg.select(*keys, F.posexplode("seg.tokens").alias("clause_idx", "toks"))
    return per_clause.select(*keys, "clause_idx",
                             F.posexplode("toks").alias("tok_idx", "token"))


def negation_scope(texts: DataFrame, keys: list[str], text: str, segment,
                   compat: bool = False) -> DataFrame:
    """One row per token with its lexicon flags and whether it is negated."""
    seg = segment_texts(texts, text, segment)
    per_clause = seg.select(*keys, F.posexplode(F.arrays_zip(
        F.col("seg.tokens").alias("t"), F.col("seg.flags").alias("f"))).alias("clause_idx", "c"))
    per_clause = per_clause.select(*keys, "clause_idx", F.col("c.t").alias("t"),
                                   F.col("c.f").alias("f"),
                                   negated_array(F.col("c.f"), compat).alias("neg"))
    tok = per_clause.select(*keys, "clause_idx", F.posexplode(F.arrays_zip(
        F.col("t").alias("token"), F.col("f").alias("bits"), F.col("neg").alias("negated")))
        .alias("tok_idx", "x"))
    return tok.select(*keys, "clause_idx", "tok_idx", F.col("x.token").alias("token"),
                      _has(F.col("x.bits"), POS).alias("is_pos"),
                      _has(F.col("x.bits"), NEG).alias("is_neg"),
                      _has(F.col("x.bits"), NEGATOR).alias("is_negator"),
                      F.col("x.negated").alias("negated"))


def clause_polarity(texts: DataFrame, keys: list[str], text: str, segment,
                    compat: bool = False) -> DataFrame:
    """One row per clause with polarity 1, 0 or -1."""
    seg = segment_texts(texts, text, segment)
    return seg.select(*keys, F.posexplode(polarity_array(F.col("seg.flags"), compat))
                      .alias("clause_idx", "polarity"))


def text_sentiment(texts: DataFrame, keys: list[str], text: str, segment,
                   compat: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Per text: ``p`` positive and ``n`` negative clauses, and the label."""
    out = count_clauses(texts, text, segment, compat).select(*keys, *(keep or []), "p", "n")
    return out.withColumn("label", label_from_counts(F.col("p"), F.col("n")))


def titled_sentiment(docs: DataFrame, segment, title_weight: float = 0.25,
                     min_chars: int = 200, compat: bool = False) -> DataFrame:
    """Sign of ``w*title + (1-w)*(p-n)/(p+n)``; null for bodies under ``min_chars``."""
    p, n = F.col("p"), F.col("n")
    title_seg = segment(F.array(F.col("title")))
    t = F.get(polarity_array(title_seg["flags"], compat), 0)
    b = F.coalesce(F.try_divide((p - n).cast("double"), (p + n).cast("double")), F.lit(0.0))
    score = F.when(F.length("text") >= min_chars,
                   F.lit(title_weight) * t + F.lit(1.0 - title_weight) * b)
    out = count_clauses(docs, "text", segment, compat).select("doc_id", score.alias("score"))
    return out.withColumn("label", F.when(F.col("score") > 0, F.lit("pos"))
                          .when(F.col("score") < 0, F.lit("neg")))


# -- stock attribution -----------------------------------------------------------

def sentence_mentions(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every sentence with the aliases it contains and their stock codes."""
    sentences = docs.select("doc_id", F.posexplode(sentence_array("text")).alias("sent_idx", "sentence"))
    words = aliases.select(F.col("alias").alias("word"), "entity_id")
    out = contained_words(sentences, ["doc_id", "sent_idx"], "sentence", words, "entity_id")
    return out.select("doc_id", "sent_idx", "sentence", F.array_distinct("hits.word").alias("aliases"),
                      F.array_sort(F.array_distinct("hits.value")).alias("entities"),
                      (F.size("hits") > 0).alias("is_anchor"))


def attribute_sentences(mentions: DataFrame, compat: bool = False,
                        column: str = "entities") -> DataFrame:
    """In documents with two or more anchors, give every sentence the entities
    of the last anchor at or before it; the opening stretch takes the first
    anchor's. ``compat`` gives every sentence before the second anchor (the
    first anchor included) the second anchor's entities."""
    by_doc = Window.partitionBy("doc_id").orderBy("sent_idx")
    whole = by_doc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = by_doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchor_vals = F.when(F.col("is_anchor"), F.col(column))
    filled = F.last(anchor_vals, ignorenulls=True).over(running)
    n_anchors = F.count_if(F.col("is_anchor")).over(whole)
    if compat:
        seen = F.count_if(F.col("is_anchor")).over(running)
        second = F.nth_value(anchor_vals, 2, ignoreNulls=True).over(whole)
        value = F.when(seen < 2, second).otherwise(filled)
    else:
        value = F.coalesce(filled, F.first(anchor_vals, ignorenulls=True).over(whole))
    out = mentions.select("doc_id", "sent_idx", "sentence", value.alias(column),
                          n_anchors.alias("_n"))
    return out.filter(F.col("_n") >= 2).drop("_n")


def merge_entity_sentences(attributed: DataFrame, aliases: DataFrame | None = None,
                           compat: bool = False, stop: str = "。") -> DataFrame:
    """One passage per (document, stock): its sentences joined with ``stop`` in order.

    With ``compat`` the attributed column holds aliases and a sentence enters
    a passage once per alias of the stock it names.
    """
    if compat:
        per = (attributed.select("doc_id", "sent_idx", "sentence",
                                 F.explode("aliases").alias("alias"))
               .join(bounded_broadcast(aliases.select("alias", "entity_id")), "alias", "left")
               .withColumn("entity_id", F.coalesce("entity_id", "alias")))
    else:
        per = attributed.select("doc_id", "sent_idx", "sentence",
                                F.explode("entities").alias("entity_id"))
    parts = F.array_sort(F.collect_list(F.struct("sent_idx", "sentence")))
    return (per.groupBy("doc_id", "entity_id")
            .agg(F.array_join(F.transform(parts, lambda x: x["sentence"]), stop).alias("passage"),
                 F.count("*").cast("int").alias("n_sentences")))


def entity_passages(docs: DataFrame, mentions: DataFrame, aliases: DataFrame | None = None,
                    compat: bool = False) -> DataFrame:
    """Every document's passages: per stock with 2+ anchors, the whole text
    for each stock of a single anchor, one stock-less row without anchors."""
    summary = mentions.groupBy("doc_id").agg(
        F.count_if("is_anchor").alias("n_anchors"),
        F.first(F.when(F.col("is_anchor"), F.col("entities")), ignorenulls=True).alias("first_entities"))
    per_doc = docs.join(summary, "doc_id", "left").withColumn(
        "n_anchors", F.coalesce("n_anchors", F.lit(0)))
    one = per_doc.filter(F.col("n_anchors") == 1).select(
        "doc_id", F.explode("first_entities").alias("entity_id"), F.col("text").alias("passage"))
    none = per_doc.filter(F.col("n_anchors") == 0).select(
        "doc_id", F.lit(None).cast("string").alias("entity_id"), F.col("text").alias("passage"))
    column = "aliases" if compat else "entities"
    many = merge_entity_sentences(attribute_sentences(mentions, compat, column), aliases,
                                  compat).select("doc_id", "entity_id", "passage")
    return reduce(DataFrame.unionByName, [many, one, none])


def vote_label(n_pos: Column, n_neg: Column) -> Column:
    return (F.when(n_pos > n_neg, F.lit("pos")).when(n_neg > n_pos, F.lit("neg"))
            .when(n_pos > 0, F.lit("neutral")))


def entity_sentiment(labels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Vote of passage labels per entity (the null entity is its own group)."""
    keys = keys or ["entity_id"]
    out = labels.groupBy(*keys).agg(F.count_if(F.col("label") == "pos").alias("n_pos"),
                                    F.count_if(F.col("label") == "neg").alias("n_neg"))
    return out.withColumn("label", vote_label(F.col("n_pos"), F.col("n_neg")))
