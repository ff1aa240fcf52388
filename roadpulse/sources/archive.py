"""A table archived as one CSV file, and restored from it without loss.

The file has a header and standard quoting, so any CSV reader opens it. Two
conventions keep what plain CSV loses: NULL is an empty field and empty text is a
quoted one, and every value is written as text in full, times to the microsecond
and doubles to the last digit. Many tasks write the file side by side, and
restoring reads it in parallel parts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.sources import csv_files
from roadpulse.workspace import path_exists

FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_archive(table: DataFrame, path: str) -> None:
    """Writes `table`, whose columns are text, numbers, booleans and times, as one
    CSV file in the new folder `path`.

    Where `path` is a mounted folder that the driver and all executors share, every
    task writes its rows at their own place in the file. Other stores take a file
    only from start to end, and a table whose rows may move between tasks from one
    reading to the next has no fixed places; there one task writes, row by row."""
    text = table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])
    if not _write_side_by_side(text, path):
        text.coalesce(1).write.options(header=True, **FORMAT).csv(path)


def _write_side_by_side(text: DataFrame, path: str) -> bool:
    """Whether the archive could be written by many tasks; if not, nothing is left of it."""
    folder = re.sub(r"^file:(//)?(?=/)", "", path)
    if re.match(r"\w+:", folder):
        return False
    os.makedirs(folder)
    if not path_exists(text.sparkSession, path):
        os.rmdir(folder)
        return False
    unfinished = os.path.join(folder, "_unfinished")
    names = F.to_csv(F.struct(*[F.lit(c) for c in text.columns]), FORMAT)
    header = text.sparkSession.range(1).select(names).first()[0].encode() + b"\n"
    lines = text.select(F.to_csv(F.struct(*text.columns), FORMAT).cast("binary").alias("line"))
    sizes = dict(lines.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("line") + 1)).collect())
    starts, end = {}, len(header)
    for part, size in sorted(sizes.items()):
        starts[part], end = end, end + size
    with open(unfinished, "wb") as file:
        file.write(header)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        with open(unfinished, "r+b") as file:
            file.seek(starts.get(part, end))
            for batch in batches:
                rows = b"".join(line + b"\n" for line in batch.column(0).to_pylist())
                written += len(rows)
                if written <= sizes.get(part, 0):
                    file.write(rows)
        yield pa.RecordBatch.from_pydict({"part": [part], "size": [written]}, pa.schema({"part": pa.int32(), "size": pa.int64()}))

    written = {part: size for part, size in lines.mapInArrow(write, "part int, size long").collect() if size}
    if written != sizes:
        os.remove(unfinished)
        os.rmdir(folder)
        return False
    os.rename(unfinished, os.path.join(folder, "part-00000.csv"))
    return True


def restore_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of an archive with the declared columns and types. A header that
    names other columns, or a value that is not of its type, is an error."""
    lines = csv_files.file_lines(spark, path)
    header = lines.filter("line_no = 1").select("line").first()
    if header is not None and header["line"].split(",") != schema.names:
        raise ValueError(f"the archive has the columns {header['line']}")
    records = csv_files.assemble_records(lines, keep_returns=True).filter("line_no > 1")
    values = F.transform(csv_files.split_fields(F.col("text")), lambda field: csv_files.unquote(field, keep_empty=True))
    return records.select(values.alias("values")).select(
        *[F.col("values")[i].cast(field.dataType).alias(field.name) for i, field in enumerate(schema)])
