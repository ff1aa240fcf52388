"""Landing-bucket notifications: which ones start a processing run, and how
announced files reconcile with the rows that landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_PREFIX = "raw_data/"
REPORT_SUFFIX = ".csv"
CREATED_PREFIX = "ObjectCreated:"
REMOVED_PREFIX = "ObjectRemoved:"


def is_report_key(key: Column) -> Column:
    """Report files live under raw_data/ and end in .csv (case-sensitive);
    folder markers, _SUCCESS, manifests, .tmp files, .CSV names and the job's
    own outputs under processed_data/ are not reports."""
    return key.startswith(REPORT_PREFIX) & key.endswith(REPORT_SUFFIX)


def accepted_notifications(events: DataFrame) -> DataFrame:
    """Creation notifications for report files, one per event_id however often
    it was delivered: (event_id, object_key, event_time)."""
    key = F.col("object.key")
    accepted = events.filter(F.col("event_name").startswith(CREATED_PREFIX) & is_report_key(key))
    return (accepted.select("event_id", key.alias("object_key"), "event_time")
            .dropDuplicates(["event_id"]))


def upload_reconciliation(events: DataFrame, *landed: DataFrame) -> DataFrame:
    """One row per report-file key seen in notifications or in landed rows:
    announced, removed, has_rows and a status (ok, unannounced, empty, other).

    Each input contributes (key, flags) rows to a single grouped max, so the
    three sources meet in one shuffle instead of two outer joins."""
    key = F.col("object.key")
    from_events = events.filter(is_report_key(key)).select(
        key.alias("object_key"),
        F.col("event_name").startswith(CREATED_PREFIX).alias("announced"),
        F.col("event_name").startswith(REMOVED_PREFIX).alias("removed"),
        F.lit(False).alias("has_rows"))
    parts = [from_events]
    for df in landed:
        parts.append(df.select(F.col("source_key").alias("object_key"))
                     .filter(is_report_key(F.col("object_key")))
                     .distinct()
                     .select("object_key", F.lit(False).alias("announced"), F.lit(False).alias("removed"),
                             F.lit(True).alias("has_rows")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    flags = union.groupBy("object_key").agg(
        F.max("announced").alias("announced"), F.max("removed").alias("removed"),
        F.max("has_rows").alias("has_rows"))
    status = (F.when(F.col("announced") & F.col("has_rows"), F.lit("ok"))
              .when(F.col("has_rows"), F.lit("unannounced"))
              .when(F.col("announced"), F.lit("empty"))
              .otherwise(F.lit("other")))
    return flags.select("object_key", "announced", "removed", "has_rows", status.alias("status"))


def removed_files(events: DataFrame) -> DataFrame:
    """(object_key) of the files whose last notification is a removal. The greatest
    sequencer is the last, compared as text; at equal sequencers a removal wins.
    Delivery order and repeated deliveries make no difference, and notifications
    without a key or sequencer are ignored."""
    is_removal = F.coalesce(F.col("event_name").startswith(REMOVED_PREFIX), F.lit(False))
    last = (events.filter(F.col("object.key").isNotNull() & F.col("object.sequencer").isNotNull())
            .groupBy(F.col("object.key").alias("object_key"))
            .agg(F.max(F.struct(F.col("object.sequencer").alias("sequencer"), is_removal.alias("removal"))).alias("last")))
    return last.filter("last.removal").select("object_key")
