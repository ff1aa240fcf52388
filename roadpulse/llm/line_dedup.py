"""Removal of lines that many documents share, such as menus and notices.

Every line has a key: the line without white space at its ends, in lower case
(A-Z). Keys are hashed, and the documents that hold each hash are counted over
the whole table. The lines of a key that too many documents hold go, except in
the one document of largest id; the others are put together again by position.

Only hashes and positions are shuffled, one for each distinct key of a document,
and counts start before the shuffle, so a line that a third of all documents
share costs each task one row. Texts move once, to meet their dropped positions.

Defined cases: a null or empty text is one empty line; keys under `min_length`
characters always stay; repeated rows and rows that share an id count as one
document; the lines of a row without an id neither count nor go; an empty table
gives an empty result; all columns come back unchanged, as struct `doc`.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """What two lines have in common when they count as the same."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """(doc, n_lines, n_dropped, remaining_text) for every row of `docs`, without
    the lines of at least `min_length` characters in at least `min_documents`
    documents."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"),
                       F.xxhash64(text_column).alias("version"),
                       F.split(F.coalesce(text_column, F.lit("")), "\n", -1).alias("lines"))
    # Rows that share an id may hold different texts: positions belong to one version of it.
    keyed = rows.filter(F.col("id").isNotNull()).select("id", "version", F.posexplode(
        F.transform("lines", line_key)).alias("place", "key"))
    keyed = (keyed.filter(F.length("key") >= min_length)
             .select("id", "version", "place", F.unhex(F.md5(F.col("key").cast("binary"))).alias("key")))
    shared = (keyed.select("key", "id").distinct().groupBy("key")
              .agg(F.count("*").alias("holders"), F.max("id").alias("keeper"))
              .filter(F.col("holders") >= min_documents).select("key", "keeper"))
    dropped = (keyed.join(shared, "key").filter(F.col("id") != F.col("keeper"))
               .groupBy("id", "version").agg(F.collect_set("place").alias("dropped")))
    joined = rows.join(dropped, ["id", "version"], "left")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(places, F.col("dropped")), lambda place: F.get("lines", place))
    return joined.select("doc", F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                         F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n")
                         .alias("remaining_text"))
