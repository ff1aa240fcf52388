"""Takes back the rows of report files that senders removed from the landing bucket."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import workspace
from roadpulse.operators import features, reports
from roadpulse.plans import batch
from roadpulse.sources.uploads import removed_files


def dataset_counts(master: DataFrame) -> DataFrame:
    """(dataset, rows) that a publication of the feature table `master` would have."""
    datasets = {"master_clean": master, "ml_ready": features.ml_ready(master),
                **{name: build(master) for name, build in reports.PUBLISHED_REPORTS.items()}}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name, df in datasets.items()]
    total = counts[0]
    for count in counts[1:]:
        total = total.unionByName(count)
    return total


def publish_without_removed(spark: SparkSession, raw: DataFrame, events: DataFrame, output_root: str) -> DataFrame:
    """Publishes the seven datasets under `output_root` from the rows of all files
    that were not removed, and returns (dataset, rows_before, rows). A report that
    another file also holds stays. The files taken back, with their row counts, are
    listed in `withdrawn_files` there.

    Cleaning runs once: each clean row knows whether a file that stays holds it."""
    removed = removed_files(events)
    marked = raw.join(removed.select(F.col("object_key").alias("source_key"), F.lit(True).alias("removed")), "source_key", "left")
    (marked.filter("removed").groupBy("source_key").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(os.path.join(output_root, "withdrawn_files")))
    path = workspace.work_dir(spark, "marked-features", uuid.uuid4().hex)
    features.master_with(marked, F.max(F.col("removed").isNull()).alias("stays")).write.parquet(path)
    master = spark.read.parquet(path)
    published = batch.publish_master(spark, master.filter("stays").drop("stays"), output_root)
    return (dataset_counts(master.drop("stays")).withColumnRenamed("rows", "rows_before")
            .join(published, "dataset").select("dataset", "rows_before", "rows"))
