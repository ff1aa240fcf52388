"""Stateful streaming jobs: per-report first arrivals, per-state counts,
hourly landing windows and daily severity counts on incident time.

Each keeps its running aggregate in Spark's state store, checkpointed with
the query, so a restart resumes exactly. Aggregates are order-free (minimum
of a struct, counts), so the answer does not depend on how rows are grouped
into batches. Updated rows go to a changelog; the final state is the last
value of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import hour_floor
from roadpulse.streaming.arrivals import write_changelog

ARRIVAL_ORDER = ("received_at", "source_key")


def _start(df: DataFrame, changelog: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update")
              .foreachBatch(write_changelog(changelog))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def first_arrivals(stream: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Per id, the earliest-landed version (smallest received_at, then
    source_key) with its `payload` columns, as a running minimum."""
    first = F.min(F.struct(*[F.col(c) for c in (*ARRIVAL_ORDER, *payload)]))
    return stream.groupBy("id").agg(first.alias("first"))


def start_first_arrivals(stream: DataFrame, payload: Sequence[str], changelog: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    return _start(first_arrivals(stream, payload), changelog, checkpoint, available_now)


def read_first_arrivals(spark: SparkSession, changelog: str) -> DataFrame:
    """Final first-arrival row per id: the minimum over every update."""
    log = spark.read.parquet(changelog)
    return log.groupBy("id").agg(F.min("first").alias("first"))


def dedupe_by_id(spark: SparkSession, changelog: str) -> DataFrame:
    """(id, source_key, received_at, start_time, severity) of each id's first version."""
    return read_first_arrivals(spark, changelog).select(
        "id", "first.source_key", "first.received_at", "first.start_time", "first.severity")


def state_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """Reports (distinct ids) per state of each id's first version."""
    return (read_first_arrivals(spark, changelog)
            .groupBy(F.col("first.state").alias("state"))
            .agg(F.count(F.lit(1)).alias("reports")))


def hourly_windows(stream: DataFrame, late_days: int = 30) -> DataFrame:
    """Running rows and late rows per (hour of arrival, file). Files per hour
    are counted from these keys afterwards, since a distinct count cannot be
    kept as streaming state. There is no watermark: the state is two counters
    per file and hour, and files may land in any order without losing rows."""
    late = F.col("start_time") < F.col("received_at") - F.make_dt_interval(F.lit(late_days))
    return (stream.groupBy(hour_floor(F.col("received_at")).alias("window_start"), "source_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows")))


def start_hourly_windows(stream: DataFrame, changelog: str, checkpoint: str,
                         available_now: bool = True, late_days: int = 30) -> StreamingQuery:
    return _start(hourly_windows(stream, late_days), changelog, checkpoint, available_now)


def read_hourly_windows(spark: SparkSession, changelog: str) -> DataFrame:
    """(window_start, window_end, rows, files, late_rows) per arrival hour,
    as wall-clock times. Running counts only grow, so a key's last value is
    its largest."""
    log = spark.read.parquet(changelog)
    per_file = log.groupBy("window_start", "source_key").agg(F.max("rows").alias("rows"),
                                                             F.max("late_rows").alias("late_rows"))
    per_hour = per_file.groupBy("window_start").agg(F.sum("rows").cast("long").alias("rows"),
                                                    F.count(F.lit(1)).alias("files"),
                                                    F.sum("late_rows").cast("long").alias("late_rows"))
    return per_hour.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                           "rows", "files", "late_rows")


def daily_severity(stream: DataFrame, lag_days: int = 30) -> DataFrame:
    """Rows per (day of start_time, severity), without reports that arrived
    more than `lag_days` after their start time. The bound looks at each report
    alone, so neither batching nor another report's wrong clock changes a
    count. The state is one counter per day and severity."""
    in_time = F.col("start_time") >= F.col("received_at") - F.make_dt_interval(F.lit(lag_days))
    return (stream.filter(in_time).groupBy(F.to_date("start_time").alias("day"), "severity")
            .agg(F.count(F.lit(1)).alias("accidents")))


def start_daily_severity(stream: DataFrame, changelog: str, checkpoint: str,
                         available_now: bool = True, lag_days: int = 30) -> StreamingQuery:
    return _start(daily_severity(stream, lag_days), changelog, checkpoint, available_now)


def read_daily_severity(spark: SparkSession, changelog: str) -> DataFrame:
    """(day, severity, accidents): the last count of each day and severity."""
    log = spark.read.parquet(changelog)
    return log.groupBy("day", "severity").agg(F.max("accidents").alias("accidents"))
