"""Column-level building blocks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """True when a value is NULL, or NaN for floating-point columns."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def canonical_double(c: str | Column) -> Column:
    """One bit pattern per value: every NaN becomes the same NaN and -0.0
    becomes 0.0. Spark's batch grouping does this on its own; streaming
    deduplication compares raw bytes, so it needs it spelled out."""
    col = _col(c)
    return (F.when(F.isnan(col), F.lit(float("nan")))
            .when(col == 0.0, F.lit(0.0))
            .otherwise(col))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, each end truncated to its second
    first; negative when the end is earlier. Wall-clock (NTZ) times give the
    same answer in every session time zone."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Clearance time in minutes as a double: duration_seconds / 60."""
    return duration_seconds(start, end) / F.lit(60.0)


def flag(condition: Column) -> Column:
    """A 0/1 integer flag (not a boolean) from a condition."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def rush_hour_flag(hour: str | Column, hours=(7, 8, 9, 16, 17, 18)) -> Column:
    """1 when the hour of day is a rush hour (any day of the week), else 0."""
    return flag(_col(hour).isin(*hours))


def weekend_flag(day_of_week: str | Column, days=(1, 7)) -> Column:
    """1 on weekend days (Spark numbering, 1 = Sunday), else 0."""
    return flag(_col(day_of_week).isin(*days))


# Full English weekday names for Spark's dayofweek numbers 1 (Sunday) to 7.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def day_name(day_of_week: str | Column) -> Column:
    """Weekday name for 1-7; anything else is NULL."""
    col = _col(day_of_week)
    expr = None
    for number, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = (F.when(col == number, F.lit(name)) if expr is None
                else expr.when(col == number, F.lit(name)))
    return expr


# Visibility band labels: below 1 mile, 1 to 5 miles inclusive, above.
VISIBILITY_VERY_LOW = "Very Low (<1mi)"
VISIBILITY_LOW = "Low (1-5mi)"
VISIBILITY_NORMAL = "Normal (>5mi)"


def visibility_band(c: str | Column, low: float = 1.0, high: float = 5.0) -> Column:
    """Very Low below `low`; Low from `low` to `high`, both ends included;
    Normal otherwise (NULL included)."""
    col = _col(c)
    return (F.when(col < low, F.lit(VISIBILITY_VERY_LOW))
            .when(col.between(low, high), F.lit(VISIBILITY_LOW))
            .otherwise(F.lit(VISIBILITY_NORMAL)))


# Long spellings of wind directions and the short code each one means.
WIND_DIRECTION_SPELLINGS = {
    "Calm": "CALM",
    "North": "N",
    "South": "S",
    "East": "E",
    "West": "W",
    "Variable": "VAR",
}


def wind_direction_canonical(c: str | Column) -> Column:
    """Merges the feeds' long spellings into the short codes; other values
    and NULL pass through."""
    col = _col(c)
    expr = None
    for spelled, code in WIND_DIRECTION_SPELLINGS.items():
        expr = (F.when(col == spelled, F.lit(code)) if expr is None
                else expr.when(col == spelled, F.lit(code)))
    return expr.otherwise(col)


def grid_cell(c: str | Column, cell_deg: float = 1.0) -> Column:
    """Index of the grid cell holding a coordinate: floor(value / cell)."""
    return F.floor(_col(c) / F.lit(float(cell_deg))).cast("bigint")


def mean_severity(c: str | Column = "severity") -> Column:
    """Mean of the non-NULL severities (NULL when there are none)."""
    return F.avg(_col(c))


def mean_minutes(start: str | Column = "start_time", end: str | Column = "end_time") -> Column:
    """Mean clearance time in minutes, summed as exact whole seconds and
    divided once, so the result does not depend on the order rows are added."""
    return F.sum(duration_seconds(start, end)).cast("double") / F.lit(60.0) / F.count(F.lit(1))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time, with its fraction,
    as a decimal. Independent of the session time zone."""
    col = _col(c)
    return F.unix_timestamp(col) + (F.date_part(F.lit("SECOND"), col) - F.second(col))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, in any session time zone."""
    return (epoch_seconds(c) * F.lit(1_000_000)).cast("long")


def hour_floor(c: str | Column) -> Column:
    """A wall-clock time cut down to its whole hour, without a time zone."""
    col = _col(c)
    return col - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(col), F.date_part(F.lit("SECOND"), col))
