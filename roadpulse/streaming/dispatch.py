"""Starts processing runs from landing-bucket notifications as they arrive.

Notifications are filtered to report-file creations and deduplicated on
event_id in the state store, so a redelivered notification never passes
twice. The run log keeps two records of each micro-batch: that its run started,
written before the handler is called, and that it was completed, written after.
A replayed batch is skipped only if it was completed; a run that failed or was
cut off is repeated, so handlers must write their results under the batch id.

`land_uploaded_files` is the handler for report files: their rows land where
`refresh_on_arrival` reads, so an upload ends in refreshed datasets.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schema
from roadpulse.sources import csv_files, tables, uploads
from roadpulse.streaming.arrivals import batch_folder
from roadpulse.workspace import path_exists


STARTED, COMPLETED = "started", "completed"


def notifications(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Notification rows landing as Parquet files in `folder`, as a stream."""
    return (spark.readStream.schema(tables.UPLOAD_EVENTS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", "36500d")
            .parquet(folder))


def land_uploaded_files(lines_path: str, landing: str, quarantine: str,
                        reports_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """A handler that takes in the files named by a batch of notifications.
    `lines_path` holds the text lines of CSV files and `reports_path` the reports of
    files already parsed; only rows of the named files are read. Typed rows land as
    report files in `landing`, records that fail parsing in `quarantine` with the
    reason. Rows from CSV text arrived when their file was announced, so a repeated
    run lands the same rows. A file announced again lands again, and the refresh
    drops its rows as repeats."""
    def handle(accepted: DataFrame, batch_id: int) -> None:
        spark = accepted.sparkSession
        files = accepted.groupBy(F.col("object_key").alias("source_key")).agg(F.min("event_time").alias("received_at"))
        lines = tables.read_csv_lines(spark, lines_path).join(files, "source_key", "left_semi")
        valid, failed = csv_files.ingest_csv_lines(lines)
        failed.write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        rows = valid.join(files, "source_key").select(*schema.RAW_COLUMNS)
        if reports_path is not None:
            rows = rows.unionByName(tables.read_reports(spark, reports_path).join(files, "source_key", "left_semi"))
        rows.write.mode("overwrite").parquet(batch_folder(landing, batch_id))
    return handle


def start_dispatch(spark: SparkSession, stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   log_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Calls `handler(accepted, batch_id)` for each micro-batch of newly accepted
    notifications (event_id, object_key, event_time), again if it failed."""
    accepted = uploads.accepted_notifications(stream)

    def run(batch: DataFrame, batch_id: int) -> None:
        started, completed = (batch_folder(os.path.join(log_root, part), batch_id) for part in (STARTED, COMPLETED))
        if path_exists(spark, os.path.join(completed, "_SUCCESS")):
            return
        batch.write.mode("overwrite").parquet(started)
        handler(spark.read.parquet(started), batch_id)
        spark.read.parquet(started).write.mode("overwrite").parquet(completed)

    writer = accepted.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dispatched(spark: SparkSession, log_root: str) -> DataFrame:
    """Every notification whose run was completed, with the batch that did it."""
    return spark.read.parquet(os.path.join(log_root, COMPLETED))


def run_log(spark: SparkSession, log_root: str) -> DataFrame:
    """(event_id, object_key, outcome) of every accepted notification: completed, or
    interrupted if its run has yet to be repeated."""
    started = spark.read.parquet(os.path.join(log_root, STARTED))
    path = os.path.join(log_root, COMPLETED)
    done = dispatched(spark, log_root) if path_exists(spark, path) else started.limit(0)
    return (started.join(done.select("event_id", F.lit("completed").alias("outcome")), "event_id", "left")
            .select("event_id", "object_key", F.coalesce("outcome", F.lit("interrupted")).alias("outcome")))
