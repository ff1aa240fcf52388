"""Exact deduplication by content-defined chunk recipes.

A text is cut where a rolling hash of its bytes says so, so equal passages
are cut alike wherever they stand. Each chunk is replaced by its identifier,
128 bits of its SHA-256, which stands for its bytes; a text becomes the short
ordered list of its chunk identifiers, and only these lists are shuffled and
compared. Texts are equal when they agree after every run of white space is
read as one space.

Defined cases: a null text is empty; empty texts form one group; among equal
texts the smallest id stays, nulls last; repeated rows count as copies; an
empty table gives an empty result; other columns are never looked at.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_texts, strings, written

CHUNK_BYTES = 1024
ID_BYTES = 16
_WHITE = b" \t\n\v\f\r"
_GEAR = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:8] for b in range(256)), np.uint64)


def one_spaced(text: bytes) -> bytes:
    """The text with every run of ASCII white space as one space."""
    body = b" ".join(text.split())
    if not text or not body:
        return b" " if text else b""
    return b" " * (text[0] in _WHITE) + body + b" " * (text[-1] in _WHITE)


def chunks(text: bytes, average: int = CHUNK_BYTES) -> list[bytes]:
    """Cuts the text after each byte where the hash of the last 16 bytes has
    its top bits clear: about every `average` bytes (a power of two)."""
    rolled = _GEAR[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8):
        older = rolled[:-width] << np.uint64(width)
        rolled = rolled.copy()
        rolled[width:] += older
    cuts = (np.flatnonzero(rolled >> np.uint64(65 - average.bit_length()) == 0) + 1).tolist()
    edges = [0, *cuts] if cuts and cuts[-1] == len(text) else [0, *cuts, len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def recipe(text: bytes) -> bytes:
    """The ordered identifiers of the text's chunks, joined."""
    return b"".join(hashlib.sha256(c).digest()[:ID_BYTES] for c in chunks(text)) if text else b""


def recipes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, its recipe and the SHA-256 of the normalised text."""
    def compute(texts: list[bytes]) -> list:
        texts = [one_spaced(t) for t in texts]
        return [pa.array(map(recipe, texts), pa.binary()), strings(hashlib.sha256(t).hexdigest() for t in texts)]

    return map_texts(docs, [id_column], text_column, "recipe binary, text_sha256 string", compute)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, keep_id (the id that stays), group_size,
    kept and text_sha256. Groups are counted with map-side partial sums; only
    groups of several rows are joined back, so a group that holds most of the
    table is spread over tasks like any other rows."""
    rows = written(recipes(docs, id_column, text_column), "recipes")
    groups = rows.groupBy("recipe").agg(F.min(id_column).alias("keep_id"), F.count("*").alias("group_size"))
    repeated = written(groups.filter("group_size > 1"), "copies")
    own = F.col(id_column)
    return (rows.join(repeated, "recipe", "left")
            .select(own, F.when(F.col("group_size").isNull(), own).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .withColumn("kept", own.eqNullSafe(F.col("keep_id")))
            .select(id_column, "keep_id", "group_size", "kept", "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input rows that stay, one for each distinct text, with all their
    columns. Decisions are made on recipes; the rows are then filtered by id
    and digest, so that rows which share an id but not a text are told apart."""
    labels = exact_duplicates(docs, id_column, text_column).select(
        F.col(id_column).alias("__id"), F.col("text_sha256").alias("__digest"), "kept")
    rows = docs.select(F.struct("*").alias("__row"), F.col(id_column).alias("__own"), F.sha2(F.regexp_replace(
        F.coalesce(text_column, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256).alias("__text"))
    same = F.col("__own").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__digest"))
    # Rows and decisions meet by sort and merge at any size, so that what is shuffled grows evenly with the input.
    dropped = written(labels.filter("not kept").distinct(), "dropped").hint("merge")
    full_copies = written(labels.filter("kept").groupBy("__id", "__digest").count().filter("count > 1"), "full-copies")
    kept = rows.join(dropped, same, "left_anti")
    if not full_copies.isEmpty():
        kept = kept.join(full_copies, same, "left_anti").unionByName(
            kept.join(full_copies, same, "left_semi").groupBy("__own", "__text")
            .agg(F.first("__row").alias("__row")).select("__row", "__own", "__text"))
    return kept.select("__row.*")
