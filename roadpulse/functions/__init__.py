"""Column expressions shared by the operators. All are built from Spark's own
functions, so they stay inside whole-stage code generation."""

from roadpulse.functions.columns import (
    canonical_double,
    day_name,
    duration_minutes,
    duration_seconds,
    epoch_micros,
    epoch_seconds,
    flag,
    grid_cell,
    hour_floor,
    is_missing,
    mean_severity,
    mean_minutes,
    rush_hour_flag,
    visibility_band,
    weekend_flag,
    wind_direction_canonical,
)
