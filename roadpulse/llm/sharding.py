"""Reproducible shuffle and sharding by a keyed permutation of row numbers.

Rows are numbered in id order. A four-round Feistel network over the smallest
even number of bits that holds all row numbers permutes them; a result beyond
the last row is fed through the network again until it falls inside (cycle
walking), which keeps the map one-to-one. Position p goes to shard p mod S at
slot p div S, so a row's place, and the row at a place, can both be computed
from the number of rows and the key alone, without the table.

The law held is `rows`: shard sizes differ by at most one row.

Defined cases: a null text has no bytes and checksum 0; null ids are numbered
first; rows equal in id are numbered by checksum and size, so full copies are
interchangeable; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import written

ROUNDS = 4
ROW_OVERHEAD = 16


def _round(half: np.ndarray, key: int, number: int, mask: np.uint64) -> np.ndarray:
    seed = np.uint64((key * 0x9E3779B97F4A7C15 + number * 0xD1B54A32D192ED03 + 1) % 2**64)
    mixed = (half + seed) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(29))) & mask


def permute(numbers: np.ndarray, count: int, key: int, inverse: bool = False) -> np.ndarray:
    """The keyed permutation of 0..count-1, or its inverse, applied to `numbers`."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64(2**half - 1)
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for number in (reversed(range(ROUNDS)) if inverse else range(ROUNDS)):
            if inverse:
                left, right = right ^ _round(left, key, number, mask), left
            else:
                left, right = right, left ^ _round(right, key, number, mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """The rows with `row_number` 0, 1, ... in the given order, and their count.

    A range shuffle puts each stretch of the order into one partition; the
    position inside it is added to the sizes of the partitions before it. The
    sizes table has one row per partition, so it is small at any input size."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(ranged.withColumn("__place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).count().orderBy("__part").collect()
    starts, total = {}, 0
    for part_id, size in sizes:
        starts[part_id], total = total, total + size
    offsets = rows.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "__part long, __start long")
    joined = placed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    number = F.col("__start") + F.col("__place").bitwiseAND(F.lit(2**33 - 1))
    return joined.withColumn("row_number", number).drop("__part", "__start", "__place"), total


def shard_rows(docs: DataFrame, shards: int, key: int = 0, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Per row: id, size (UTF-8 bytes plus a fixed overhead), text_crc32,
    shard and slot (gapless from 0 in each shard)."""
    slim = docs.select(id_column,
                       (F.coalesce(F.octet_length(text_column), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.coalesce(F.crc32(F.col(text_column).cast("binary")), F.lit(0)).alias("text_crc32"))
    rows, count = numbered(slim, [id_column, "text_crc32", "size"])

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), count, key))

    placed = rows.withColumn("__position", position("row_number").cast("long"))
    return placed.select(id_column, "size", "text_crc32", (F.col("__position") % shards).cast("int").alias("shard"),
                         F.expr(f"__position div {shards}").alias("slot"))


def rows_of_shard(shard: int, shards: int, count: int, key: int = 0) -> np.ndarray:
    """The row numbers of one shard in slot order, computed without the table."""
    return permute(np.arange(shard, count, shards), count, key, inverse=True)
