"""Each operator over its whole table: functions of a session and a folder of tables."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.fill_in_middle import fill_in_middle, restored_text
from newslens.llm.language_id import identify_languages, learn_languages
from newslens.llm.line_dedup import remove_repeated_lines
from newslens.llm.mixing import mix_documents
from newslens.llm.ngram_join import similar_documents
from newslens.llm.packing import pack_documents
from newslens.llm.quality import learn_quality, score_quality
from newslens.llm.repeats import remove_repeats
from newslens.llm.surrogates import replace_entities
from newslens.llm.token_counts import TokenTotals, count_tokens, inserted
from newslens.llm.top_products import largest_products
from newslens.llm.vector_codes import encode_vectors, learn_codebooks, whole_vectors, with_label_errors
from newslens.llm.vector_dedup import near_duplicate_vectors
from newslens.session import work_dir
from newslens.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR, which every machine has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = learn_languages(documents.where(~held_out))
    return (identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return largest_products(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20, scale=64)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without later copies of repeated line runs."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(read_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, committed as one batch to a new store."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file(), "byte_bpe_50k")
    totals = TokenTotals(spark, work_dir(spark, "token_totals"))
    totals.commit("documents", inserted(counts))
    return totals.totals()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of documents with evened-out shares of sources, languages and topics."""
    return mix_documents(read_table(spark, folder, "documents"))


def documents_with_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced.

    Runs with the same secret ``key`` give the same surrogates; without one, each run draws its own.
    """
    return replace_entities(read_table(spark, folder, "documents"), key or secrets.token_hex(32))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of equal label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    documents = read_table(spark, folder, "documents")
    model = learn_quality(documents, read_table(spark, folder, "labels"))
    return score_quality(documents.select("doc_id", "text"), model).drop("text")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, and what it loses."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), parts=4, scale=1024)
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.flat).encode()).hexdigest()
    return (with_label_errors(encode_vectors(vectors, books))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents as fill-in-the-middle examples, and of the texts restored from these."""
    rows = fill_in_middle(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored_text(), 256).alias("restored_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that occur more than once."""
    return (remove_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                    # A cut inside a character leaves bytes that are no text.
                    F.make_valid_utf8(F.col("kept").cast("string")).alias("text")))
