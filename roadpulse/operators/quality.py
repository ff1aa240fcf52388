"""Feed-quality operators over raw landed reports: validation, profiling,
duplicate analysis and per-file ingestion statistics."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schema
from roadpulse.config import CLEANING, REPORTS
from roadpulse.functions import epoch_seconds, is_missing

# Validation rules: name and the condition under which a raw row breaks it.
def validation_rules(required: Sequence[str] = CLEANING.required) -> list[tuple[str, Column]]:
    types = dict(schema.RAW_FIELDS)
    missing = None
    for c in required:
        m = is_missing(c, types[c])
        missing = m if missing is None else (missing | m)
    sev = F.col("severity")
    start, end = F.col("start_time"), F.col("end_time")
    return [
        ("missing_required", missing),
        ("missing_severity", sev.isNull()),
        ("bad_severity", sev.isNotNull() & ~sev.between(1, 4)),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("zero_position", (F.col("start_lat") == 0.0) & (F.col("start_lng") == 0.0)),
    ]


def with_violations(raw: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Adds `violations`, the array of rule names a row breaks (empty if none)."""
    rules = validation_rules() if rules is None else rules
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return raw.withColumn("violations", F.filter(tagged, lambda x: x.isNotNull()))


def split_valid(raw: DataFrame, rules: list[tuple[str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with one `reason` per broken rule).
    Both are narrow transformations of the input: no shuffle."""
    tagged = with_violations(raw, rules)
    valid = tagged.filter(F.size("violations") == 0).drop("violations")
    bad = (tagged.filter(F.size("violations") > 0)
           .select("*", F.explode("violations").alias("reason")).drop("violations"))
    return valid, bad


def write_validated(raw: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Writes rows that break no rule unchanged to `valid_path`, and every
    broken rule's row with its reason to `quarantine_path`, partitioned by
    reason so each kind of problem can be inspected and resent on its own.
    Both come from one pass over the input."""
    valid, bad = split_valid(raw)
    valid.write.mode("overwrite").parquet(valid_path)
    bad.write.mode("overwrite").partitionBy("reason").parquet(quarantine_path)


def quarantine_invalid_reports(raw: DataFrame) -> DataFrame:
    """Raw reports that fail validation: id, source_key, received_at, reason;
    one row per broken rule and per row occurrence."""
    _, bad = split_valid(raw)
    return bad.select("id", "source_key", "received_at", "reason")


def table_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count, type and NULL count of every column of each (stage, table),
    one row per (stage, column) in column order. One aggregation per table."""
    parts = []
    for stage, df in tables:
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.when(F.col(f.name).isNull(), F.lit(1))).alias(f"_n{i}")
                          for i, f in enumerate(fields)])
        rows = F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_n{i}").alias("null_count"))
            for i, f in enumerate(fields)])
        parts.append(counts.select(F.lit(stage).alias("stage"), F.col("_rows").alias("row_count"),
                                   F.explode(rows).alias("c"))
                     .select("stage", "c.position", "c.column_name", "c.data_type", "row_count",
                             "c.null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _slot(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return "as_double"
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return "as_long"
    if isinstance(data_type, T.BooleanType):
        return "as_bool"
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return "as_time"
    return "as_text"


_SLOTS = {"as_double": "double", "as_long": "bigint", "as_bool": "boolean", "as_time": "timestamp_ntz",
          "as_text": "string"}


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows of a table, to look at next to its profile."""
    return df.limit(n)


def column_quality_report(raw: DataFrame) -> DataFrame:
    """Per column: total rows, NULLs, NaNs and distinct non-NULL values.

    Each row is unpivoted into (column, value) cells that feed one
    aggregation; its map-side step keeps only distinct cells per partition,
    so the shuffle carries distinct values rather than rows. A value sits in
    a slot of its own type (no text conversion), and Spark's grouping treats
    every NaN as one value, as it does 0.0 and -0.0."""
    cells = []
    for f in raw.schema.fields:
        slot = _slot(f.dataType)
        c = F.col(f.name).cast(_SLOTS[slot]) if slot != "as_text" else F.col(f.name).cast("string")
        fields = [F.lit(f.name).alias("column_name")]
        fields += [(c if name == slot else F.lit(None).cast(t)).alias(name) for name, t in _SLOTS.items()]
        cells.append(F.struct(*fields))
    pairs = raw.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    value_cols = list(_SLOTS)
    distinct = pairs.groupBy("column_name", *value_cols).agg(F.count(F.lit(1)).alias("n"))
    present = F.lit(False)
    for v in value_cols:
        present = present | F.col(v).isNotNull()
    is_nan = F.coalesce(F.isnan("as_double"), F.lit(False))
    per_column = distinct.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(~present, F.col("n")).otherwise(F.lit(0))).alias("null_count"),
        F.sum(F.when(is_nan, F.col("n")).otherwise(F.lit(0))).alias("nan_count"),
        F.count(F.when(present, F.lit(1))).alias("distinct_values"),
    )
    return per_column.select("column_name", F.col("total_rows").cast("long"),
                             F.col("null_count").cast("long"), F.col("nan_count").cast("long"),
                             F.col("distinct_values").cast("long"))


def duplicate_groups(raw: DataFrame, columns: Sequence[str] = tuple(schema.CLEAN_COLUMNS)) -> DataFrame:
    """Groups of raw rows equal on `columns` (NULL = NULL, NaN = NaN) with
    their row count, sorted distinct ids and set of sources. Ids are first
    made distinct within each group, so a group's array holds ids, not rows."""
    cols = list(columns)
    per_id = raw.groupBy(*cols, "id").agg(F.count(F.lit(1)).alias("n"),
                                         F.collect_set("source").alias("sources"))
    return per_id.groupBy(*cols).agg(
        F.sum("n").alias("n_rows"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
    )


def duplicate_report_groups(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw rows that cleaning collapses into one."""
    groups = duplicate_groups(raw)
    return (groups.filter(F.col("n_rows") >= 2)
            .select(F.col("n_rows").cast("long"), F.filter("ids", lambda x: x.isNotNull()).alias("ids"),
                    F.size("sources").cast("long").alias("n_sources")))


def feed_overlap(raw: DataFrame) -> DataFrame:
    """For each pair of sources, the number of duplicate groups holding both.

    Groups are first reduced to their source set and counted per set (a few
    distinct sets, since feeds are few); pairs are generated from those sets
    only, never from rows."""
    groups = raw.groupBy(*schema.CLEAN_COLUMNS).agg(F.array_sort(F.collect_set("source")).alias("sources")).select("sources")
    per_set = (groups.filter(F.size("sources") >= 2)
               .groupBy("sources").agg(F.count(F.lit(1)).alias("groups")))
    pairs = per_set.select(
        F.explode(F.filter(
            F.flatten(F.transform("sources", lambda a: F.transform("sources", lambda b: F.struct(a.alias("a"), b.alias("b"))))),
            lambda p: p["a"] < p["b"])).alias("p"), "groups")
    return (pairs.groupBy(F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b"))
            .agg(F.sum("groups").cast("long").alias("shared_groups")))


@F.pandas_udf(T.StringType())
def city_fold_key(city: pd.Series) -> pd.Series:
    """NFC form, trimmed of white space, case-folded."""
    import unicodedata
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())


def city_name_variants(raw: DataFrame) -> DataFrame:
    """(city_key, state) groups written two or more ways, with the raw
    spellings and rows. The fold runs once per distinct (city, state)."""
    spellings = (raw.filter(F.col("city").isNotNull())
                 .groupBy("city", "state").agg(F.count(F.lit(1)).alias("n")))
    keyed = spellings.withColumn("city_key", city_fold_key("city"))
    grouped = keyed.groupBy("city_key", "state").agg(
        F.array_sort(F.collect_list("city")).alias("spellings"),
        F.sum("n").cast("long").alias("rows"))
    return grouped.filter(F.size("spellings") >= 2).select("city_key", "state", "spellings", "rows")


def _late(start: Column, received: Column, late_days: int) -> Column:
    return start < received - F.make_dt_interval(F.lit(late_days))


def upload_file_stats(raw: DataFrame, late_days: int = REPORTS.late_days) -> DataFrame:
    """Per landed file: rows, distinct ids, first landing time, start-time
    range, late rows and rows lacking time or position."""
    types = dict(schema.RAW_FIELDS)
    incomplete = None
    for c in CLEANING.required:
        m = is_missing(c, types[c])
        incomplete = m if incomplete is None else (incomplete | m)
    return raw.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("received_at").alias("first_received"),
        F.min("start_time").alias("min_start"),
        F.max("start_time").alias("max_start"),
        F.count(F.when(_late(F.col("start_time"), F.col("received_at"), late_days), F.lit(1))).alias("late_rows"),
        F.count(F.when(incomplete, F.lit(1))).alias("incomplete_rows"),
    )


def late_report_audit(raw: DataFrame, late_days: int = REPORTS.late_days) -> DataFrame:
    """Per arrival month: rows, rows landing more than `late_days` after their
    start, and the largest lag in days."""
    lag_micros = ((epoch_seconds("received_at") - epoch_seconds("start_time")) * F.lit(1000000)).cast("long")
    lag_days = lag_micros.cast("double") / F.lit(86400000000.0)
    dated = raw.filter(F.col("start_time").isNotNull()).select(
        F.trunc(F.col("received_at").cast("date"), "month").cast("timestamp_ntz").alias("arrival_month"),
        lag_days.alias("lag_days"),
        _late(F.col("start_time"), F.col("received_at"), late_days).alias("late"))
    return dated.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    ).orderBy("arrival_month")


def street_hotspots(raw: DataFrame, k: int = REPORTS.ranking_k) -> DataFrame:
    """The k (street, city, state) segments with the most distinct report ids."""
    return (raw.filter(F.col("street").isNotNull())
            .groupBy("street", "city", "state").agg(F.count_distinct("id").alias("reports"))
            .orderBy(F.col("reports").desc(), F.col("street"), F.col("city").asc_nulls_last(),
                     F.col("state").asc_nulls_last())
            .limit(k))
