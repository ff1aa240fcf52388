"""Keeps the seven published datasets current as report files land.

Distinct raw rows (over the 31 columns cleaning keeps) are found by
streaming deduplication, whose state spans every batch: a row repeating one
from an earlier file is dropped exactly as the batch job's distinct would
drop it, and cleaning sees all landed rows together. Each batch then:

1. keeps its new distinct rows raw, before defaults are filled,
   under landed/batch_id=N;
2. cleans and derives them into master_clean/batch_id=N and
   ml_ready/batch_id=N (rows are never deduplicated again, so appending is
   exact);
3. adds the batch's partial measures per report key (rows, severity sum
   and count, clearance seconds) to a running table, kept in two versions
   that take turns, and finishes the five reports from them, so the work per arrival
   grows with the batch and the number of groups, not with all rows landed;
4. commits the reports with a manifest listing the batch reached.

Every write replaces its batch folder, so a replayed batch changes nothing,
and readers only see batches up to the last committed manifest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schema
from roadpulse.config import CLEANING
from roadpulse.functions import canonical_double
from roadpulse.ml.dataset import content_key
from roadpulse.operators import cleaning, features, reports
from roadpulse.sources import sinks
from roadpulse.streaming.arrivals import batch_folder

CLEAN_DOUBLES = [c for c in schema.CLEAN_COLUMNS if c in schema.DOUBLE_COLUMNS]


def distinct_raw(stream: DataFrame) -> DataFrame:
    """The stream's rows over the kept columns, each distinct row once across
    all batches. Doubles are made canonical so NaN equals NaN. Rows are
    deduplicated on a SHA-256 key of their values, so the state store keeps
    32 bytes per distinct row instead of the row itself."""
    kept = stream.select(*[canonical_double(c).alias(c) if c in CLEAN_DOUBLES else F.col(c)
                           for c in schema.CLEAN_COLUMNS])
    keyed = kept.withColumn("_content", content_key(kept, schema.CLEAN_COLUMNS))
    return keyed.dropDuplicates(["_content"]).drop("_content")


def _through(df: DataFrame, batch_id: int) -> DataFrame:
    return df.filter(F.col("batch_id") <= batch_id).drop("batch_id")


def published_table(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """master_clean or ml_ready as of the last committed batch."""
    through = (sinks.read_manifest_with(spark, os.path.join(output_root, "reports"))
               .agg(F.max("through_batch")).first()[0])
    return _through(spark.read.parquet(os.path.join(output_root, name)), through)


# Group keys of all published reports, side by side in one running table;
# a report's rows leave the keys it does not use empty.
RUNNING_KEYS = [("state", "string"), ("city", "string"), ("weather_condition", "string"),
                ("is_rush_hour", "int"), ("traffic_signal", "boolean")]
ALL_ROWS = "rows"


def batch_partials(master: DataFrame) -> DataFrame:
    """Partial measures of one batch for every published report, plus the
    row total, in one table tagged by report name."""
    parts = []
    for name, keys in [(ALL_ROWS, []), *reports.PUBLISHED_KEYS.items()]:
        p = reports.report_partials(master, keys)
        parts.append(p.select(F.lit(name).alias("report"),
                              *[(F.col(k) if k in keys else F.lit(None)).cast(t).alias(k) for k, t in RUNNING_KEYS],
                              *reports.PARTIAL_MEASURES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fold(spark: SparkSession, root: str, batch_id: int, fresh: DataFrame) -> DataFrame:
    """Running partial measures as of `batch_id`: those of the batch before it
    plus this batch's. Two versions take turns, so a replayed batch still finds
    the one it started from and rewrites the same result."""
    before, own = (os.path.join(root, f"version_{n % 2}") for n in (batch_id - 1, batch_id))
    parts = spark.read.parquet(before).unionByName(fresh) if batch_id else fresh
    keys = ["report", *[k for k, _ in RUNNING_KEYS]]
    reports.merge_partials(parts, keys).write.mode("overwrite").parquet(own)
    return spark.read.parquet(own)


def _process(spark: SparkSession, output_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        landed_dir = os.path.join(output_root, "landed")
        batch.write.mode("overwrite").parquet(batch_folder(landed_dir, batch_id))
        fresh = spark.read.parquet(batch_folder(landed_dir, batch_id))
        clean = cleaning.fill_defaults(cleaning.require_fields(fresh, CLEANING.required), CLEANING.fill)
        master = features.add_features(clean).select(*schema.MASTER_COLUMNS)
        master_dir = batch_folder(os.path.join(output_root, "master_clean"), batch_id)
        master.write.mode("overwrite").parquet(master_dir)
        new_master = spark.read.parquet(master_dir)
        features.ml_ready(new_master).write.mode("overwrite").parquet(
            batch_folder(os.path.join(output_root, "ml_ready"), batch_id))
        running = _fold(spark, os.path.join(output_root, "running"), batch_id, batch_partials(new_master))
        total = running.filter(F.col("report") == ALL_ROWS).select("n").first()
        rows = int(total["n"]) if total is not None and total["n"] is not None else 0
        csv_reports = {
            name: reports.finish_report(
                name, running.filter(F.col("report") == name).select(*keys, *reports.PARTIAL_MEASURES))
            for name, keys in reports.PUBLISHED_KEYS.items()}
        sinks.publish(spark, os.path.join(output_root, "reports"), {}, csv_reports,
                      extra=[("master_clean", "parquet", rows), ("ml_ready", "parquet", rows)],
                      through_batch=batch_id)
    return run


def refresh_on_arrival(spark: SparkSession, stream: DataFrame, output_root: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the refresh query over `stream` (raw report rows)."""
    writer = (distinct_raw(stream).writeStream
              .foreachBatch(_process(spark, output_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def manifest(spark: SparkSession, output_root: str) -> DataFrame:
    """(dataset, rows) of the last committed refresh."""
    return sinks.read_manifest(spark, os.path.join(output_root, "reports"))
