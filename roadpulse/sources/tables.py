"""Readers of the landed tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schema
from roadpulse.sources import csv_files

REPORTS_TABLE = "accident_reports"
CSV_LINES_TABLE = "csv_lines"
UPLOAD_EVENTS_TABLE = "upload_events"

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

UPLOAD_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object", T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("sequencer", T.StringType()),
    ])),
])


def table_path(data_dir: str, table: str) -> str:
    """Location of a table stored as `<data_dir>/<table>.parquet`."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Landed reports (46 report columns plus source_key and received_at)
    from Parquet, bound by name to the declared schema."""
    return spark.read.schema(schema.RAW_SCHEMA).parquet(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of landed CSV files: (source_key, line_no, line)."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(path)


def read_upload_events(spark: SparkSession, path: str) -> DataFrame:
    """Bucket notifications, one row per delivery."""
    return spark.read.schema(UPLOAD_EVENTS_SCHEMA).parquet(path)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reports(spark, table_path(data_dir, REPORTS_TABLE))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_lines(spark, table_path(data_dir, CSV_LINES_TABLE))


def upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_upload_events(spark, table_path(data_dir, UPLOAD_EVENTS_TABLE))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """The valid reports of headered CSV files, typed by the same strict rules as
    landed CSV lines and bound by header name. A quoted field may span lines, and
    a large file is read by many tasks. `csv_files.ingest_csv_lines` on the same
    `file_lines` also gives the records that fail."""
    valid, _ = csv_files.ingest_csv_lines(csv_files.file_lines(spark, path))
    return valid.select(*schema.REPORT_COLUMNS)
