"""The arriving-report stream and the sinks the streaming jobs share.

Report files land as Parquet in a folder. Spark's file source takes them
oldest first, `files_per_trigger` at a time, and records in the checkpoint
which files each batch read, so a restarted query resumes after the last
completed batch.

Stateful jobs write their updated rows to a changelog: one folder per batch
id, replaced whole when a batch is replayed, so a replay changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schema

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrivals(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed report rows as a stream, in file arrival order."""
    return (spark.readStream.schema(schema.RAW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", "36500d")
            .parquet(landing))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps operator state in RocksDB (on local disk, checkpointed to the
    shared folder) instead of executor memory, for state that grows with the
    number of reports. A query keeps the provider it was started with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_changelog(root: str):
    """foreachBatch function appending a batch's rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(root, batch_id))
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
