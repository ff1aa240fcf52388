"""Every version of each report, with the time it was valid.

The stored history is a table of arrivals: each report row once per landed file,
including those that only confirm what was known. Versions are derived from it,
so a file that lands late, between two others, still gets its proper place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.workspace import path_exists

ARRIVAL_KEY = ["id", "source_key"]


def merge_arrivals(spark: SparkSession, reports: DataFrame, folder: str) -> DataFrame:
    """Adds to the history stored in `folder` the rows of `reports` that it lacks
    and returns the stored table. Rows of an id and file already stored are left
    out, so files merge in any order, and a file merged again or a merge repeated
    after a failure changes nothing. Only new rows are written. Merges into one
    folder must not run at the same time."""
    new = reports.select(*schema.RAW_COLUMNS).dropDuplicates(ARRIVAL_KEY)
    if path_exists(spark, folder):
        stored = spark.read.schema(schema.RAW_SCHEMA).parquet(folder).select(*ARRIVAL_KEY)
        new = new.join(stored, ARRIVAL_KEY, "left_anti")
    new.write.mode("append").parquet(folder)
    return spark.read.schema(schema.RAW_SCHEMA).parquet(folder)


def report_versions(arrivals: DataFrame) -> DataFrame:
    """The columns of `arrivals` with version (from 1 within the id), valid_to (when
    the next version landed, NULL for the last) and changed (names of the columns
    that differ from the version before).

    `arrivals` has one row per id and file. An id's rows are ordered by received_at,
    then source_key; one that brings no change is left out. NULL equals NULL and NaN
    equals NaN."""
    in_order = Window.partitionBy("id").orderBy("received_at", "source_key")
    compared = [c for c in arrivals.columns if c not in ("id", "source_key", "received_at")]
    before = F.lag(F.struct(*compared)).over(in_order)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]
    marked = (arrivals.withColumn("_before", before)
              .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>"))
                          .otherwise(F.array_compact(F.array(*differs)))))
    versions = marked.filter(F.col("_before").isNull() | (F.size("changed") > 0))
    return versions.select(*arrivals.columns, F.row_number().over(in_order).alias("version"),
                           F.lead("received_at").over(in_order).alias("valid_to"), "changed")


def as_of(versions: DataFrame, moment: str) -> DataFrame:
    """The reports as they stood at a wall-clock time such as '2021-03-01 00:00:00'."""
    at = F.lit(moment).cast("timestamp_ntz")
    return (versions.filter((F.col("received_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .drop("version", "valid_to", "changed"))
