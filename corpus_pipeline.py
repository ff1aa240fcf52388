"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir), works on every document that the
stage before it kept, and returns the documents that go on, with the columns
of the `documents` table; the last returns their tokens. A stage's result is
written to shared storage and read again, so a lost executor or a failed stage
never repeats the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, decontamination, exact_dedup, jaccard_join, language
from roadpulse.llm.texts import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: those without letters,
    and those for which no language is more likely than all others together.
    Where no document has a `lang` to learn from, all that have letters stay."""
    model = language.learn_trigrams(docs)
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, host="source")
    return found.filter("confidence > 0.5").select("doc.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard_join.keep_one_of_similar(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["doc_id"])


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_distinct_texts),
    ("near copies", keep_dissimilar_texts),
    ("benchmark passages", keep_uncontaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of all documents that pass every stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
