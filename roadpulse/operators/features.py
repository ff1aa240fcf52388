"""Features: the 38-column feature table (master_clean) and the 30-column
training table (ml_ready)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.config import CLEANING, FEATURES, CleaningConfig, FeatureConfig
from roadpulse.functions import duration_minutes, rush_hour_flag, weekend_flag
from roadpulse.operators.cleaning import clean, fill_defaults, require_fields


def calendar_parts(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Adds year, month, hour (0-23) and day_of_week (1 = Sunday to
    7 = Saturday) of a wall-clock time."""
    return df.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
    })


def add_features(df: DataFrame, config: FeatureConfig = FEATURES, ts: str = "start_time",
                 end: str = "end_time") -> DataFrame:
    """Adds year, month, hour, day_of_week (1 = Sunday), duration_min,
    is_rush_hour and is_weekend, all from wall-clock times."""
    parts = calendar_parts(df, ts).withColumn("duration_min", duration_minutes(ts, end))
    return parts.withColumns({
        "is_rush_hour": rush_hour_flag("hour", config.rush_hours),
        "is_weekend": weekend_flag("day_of_week", config.weekend_days),
    })


def master_clean(raw: DataFrame, cleaning: CleaningConfig = CLEANING,
                 features: FeatureConfig = FEATURES) -> DataFrame:
    """Raw reports to the feature table every report reads."""
    return add_features(clean(raw, cleaning), features).select(*schema.MASTER_COLUMNS)


def master_with(raw: DataFrame, *values: Column, cleaning: CleaningConfig = CLEANING, features: FeatureConfig = FEATURES) -> DataFrame:
    """The feature table with further columns, each an aggregate over the raw reports
    that cleaning collapses into a row."""
    distinct = raw.groupBy(*schema.CLEAN_COLUMNS).agg(*values)
    added = distinct.columns[len(schema.CLEAN_COLUMNS):]
    clean_rows = fill_defaults(require_fields(distinct, cleaning.required), cleaning.fill)
    return add_features(clean_rows, features).select(*schema.MASTER_COLUMNS, *added)


def master_with_arrival(raw: DataFrame) -> DataFrame:
    """The feature table with `arrived_at`, when the first of the raw reports that
    cleaning collapses into a row landed."""
    return master_with(raw, F.min("received_at").alias("arrived_at"))


def ml_ready(master: DataFrame, exclude: Iterable[str] = schema.ML_EXCLUDED) -> DataFrame:
    """The feature table without the columns the model must not see. Rows are
    not deduplicated again."""
    return master.drop(*exclude)
