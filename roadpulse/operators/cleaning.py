"""Cleaning: raw reports to the 31-column clean table.

Steps, in this order: drop unused columns, keep one row per distinct
combination of the remaining values, drop rows lacking time or position, and
fill missing weather values. The order is part of the meaning: rows that differ
only by NULL versus 0.0 both survive deduplication and read equal after the
fill.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schema
from roadpulse.config import CLEANING, CleaningConfig
from roadpulse.functions import is_missing


def drop_columns(df: DataFrame, cols: Iterable[str] = CLEANING.dropped) -> DataFrame:
    """Drops columns by name; names that are absent are ignored."""
    return df.drop(*cols)


def standardize_names(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Renames every column to the standard spelling (lower case, `(unit)` as
    `_unit`, `%` as `perc`), with optional explicit overrides."""
    overrides = dict(overrides or {})
    mapping = {c: overrides.get(c, schema.standard_name(c)) for c in df.columns}
    changed = {k: v for k, v in mapping.items() if k != v}
    return df.withColumnsRenamed(changed) if changed else df


def drop_duplicates(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct combination of values; NULL equals NULL and NaN
    equals NaN. Planned as a hash aggregate whose map-side partial step
    collapses copies before the shuffle."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def _missing_any(df: DataFrame, cols: Iterable[str]):
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for c in cols:
        m = is_missing(c, types[c])
        cond = m if cond is None else (cond | m)
    return cond


def require_fields(df: DataFrame, cols: Iterable[str] = CLEANING.required) -> DataFrame:
    """Drops rows where any of `cols` is NULL or NaN."""
    cond = _missing_any(df, cols)
    return df.filter(~cond) if cond is not None else df


def fill_defaults(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Replaces NULL (and NaN in double columns) with a per-column default.
    Empty strings are values, not missing, and are kept."""
    values = dict(CLEANING.fill if values is None else values)
    types = {f.name: f.dataType for f in df.schema.fields}
    replaced = {
        c: F.when(is_missing(c, types[c]), F.lit(v).cast(types[c])).otherwise(F.col(c))
        for c, v in values.items()
    }
    return df.withColumns(replaced)


def clean(raw: DataFrame, config: CleaningConfig = CLEANING) -> DataFrame:
    """Raw reports to the clean table: drop, deduplicate, require, fill."""
    kept = [c for c in raw.columns if c not in set(config.dropped)]
    df = raw.select(*kept)
    df = drop_duplicates(df)
    df = require_fields(df, config.required)
    return fill_defaults(df, config.fill)


def cleaning_audit(raw: DataFrame, config: CleaningConfig = CLEANING) -> DataFrame:
    """Counts what cleaning does, in one job over the input:
    input_rows, duplicates_removed, incomplete_removed and cleaned_rows.

    The distinct combinations are counted with a grouped count, so the input
    is scanned once and shuffled once."""
    kept = [c for c in raw.columns if c not in set(config.dropped)]
    incomplete = _missing_any(raw.select(*kept), config.required)
    groups = (raw.select(*kept)
              .groupBy(*kept)
              .agg(F.count(F.lit(1)).alias("_copies"))
              .select("_copies", incomplete.alias("_incomplete")))
    totals = groups.agg(
        F.sum("_copies").alias("input_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_incomplete").cast("long")).alias("incomplete_removed"),
    )
    return totals.select(
        F.coalesce(F.col("input_rows"), F.lit(0)).cast("long").alias("input_rows"),
        (F.coalesce(F.col("input_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicates_removed"),
        F.coalesce(F.col("incomplete_removed"), F.lit(0)).cast("long").alias("incomplete_removed"),
        (F.col("_distinct") - F.coalesce(F.col("incomplete_removed"), F.lit(0))).cast("long").alias("cleaned_rows"),
    )
