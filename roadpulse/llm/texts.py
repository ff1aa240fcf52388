"""Shared plumbing of the text operators: Arrow batches of whole texts, word
and window hashes, and tables written to shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roadpulse.workspace import work_dir

WORD_CACHE = 100_000
SLICE_ROWS = 1000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(docs: DataFrame, keep: Sequence[str], text: str, columns: str,
              compute: Callable[[list[bytes]], list]) -> DataFrame:
    """The `keep` columns of every row with the `columns` (a DDL string) that
    `compute` derives from a batch of texts in UTF-8. A null text is empty."""
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    added = StructType.fromDDL(columns)
    schema = StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In slices, so that what is derived from a batch of long texts never lies in memory whole.
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = compute(part.column(part.num_columns - 1).to_pylist())
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back:
    later steps start from files that outlive any executor."""
    path = work_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count]
    for shift in range(1, length):
        out = mixed(out) + hashes[shift:shift + count]
    return mixed(out)


def strings(values: Iterable[str]) -> pa.Array:
    return pa.array(values, pa.string())


def from_texts(text: str, columns: str, compute: Callable[[list[bytes]], list]) -> Column:
    """A struct of `columns` (a DDL string) that `compute` derives from texts in
    UTF-8, as in `map_texts`. Only the text goes to Python; a null one is empty."""
    fields = StructType.fromDDL(columns)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made = []
            for start in range(0, max(len(batch), 1), SLICE_ROWS):
                arrays = compute(batch[start:start + SLICE_ROWS].to_pylist())
                arrays = [pa.array(a, to_arrow_type(f.dataType)) if not isinstance(a, pa.Array) else a for a, f in zip(arrays, fields)]
                made.append(pa.StructArray.from_arrays(arrays, names=fields.names))
            yield pa.concat_arrays(made)

    return F.arrow_udf(run, fields)(F.coalesce(F.col(text), F.lit("")).cast("binary"))
