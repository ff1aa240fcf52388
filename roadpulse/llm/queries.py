"""The text operators applied to a folder of tables, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (bpe, decontamination, exact_dedup, jaccard_join, language, licenses, line_dedup, passages, sharding,
                           token_counts, toxicity)

SHARDS = 40
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share runs of words with benchmark items, and how much."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into shards of equal row counts."""
    return (sharding.shard_rows(_table(spark, data_dir, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded documents."""
    coded = bpe.encode_and_decode(_table(spark, data_dir, "documents"), _vocabulary(WORD_VOCABULARY), ["doc_id"])
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents equal up to white space, and the one of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"), ["doc_id"])


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    pages = language.page_columns(_table(spark, data_dir, "pages"))
    model = language.learn_trigrams(_table(spark, data_dir, "documents"))
    found = language.identify(pages, model, "page_text", "page_host", "page_suffix", "page_declared")
    return found.select("doc.page_id", F.col("doc.page_host").alias("host"), F.col("doc.page_declared").alias("declared"),
                        "language", "confidence")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.learn_pieces(docs, _vocabulary(PIECE_VOCABULARY)), ["doc_id"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity.train(docs.join(labels.filter(~held_out).select("doc_id", "toxic"), "doc_id"))
    return toxicity.score(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and what remains."""
    cut = passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc.doc_id", "n_sentences", "n_removed", (F.col("n_removed") > 0).alias("has_repeats"),
                      F.sha2(F.coalesce("remaining_text", F.lit("")).cast("binary"), 256).alias("remaining_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a shingle similarity of 0.8 or more."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document many others share, and what remains without them."""
    cut = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"))
    return cut.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("remaining_text").cast("binary"), 256).alias("kept_sha256"))
