"""Defaults of the incident job, gathered in one place so callers can change them."""

from __future__ import annotations

from dataclasses import dataclass, field

from roadpulse import schema


@dataclass(frozen=True)
class CleaningConfig:
    """How raw reports become the clean table.

    The order of the steps is fixed (drop, deduplicate, require, fill) because
    it changes the answer: deduplicating before filling keeps a NULL row and a
    0.0 row apart, after which both read 0.0.
    """

    dropped: tuple[str, ...] = tuple(schema.DROPPED_COLUMNS)
    required: tuple[str, ...] = ("start_time", "end_time", "start_lat", "start_lng")
    # Missing weather measures read as 0.0 and a missing condition as 'Unknown'.
    fill: dict = field(default_factory=lambda: {
        "temperature_f": 0.0,
        "humidity_perc": 0.0,
        "pressure_in": 0.0,
        "visibility_mi": 0.0,
        "wind_speed_mph": 0.0,
        "precipitation_in": 0.0,
        "weather_condition": "Unknown",
    })


@dataclass(frozen=True)
class FeatureConfig:
    """Calendar and flag definitions of the feature table."""

    # Rush hour: 07:00-09:59 and 16:00-18:59, every day of the week.
    rush_hours: tuple[int, ...] = (7, 8, 9, 16, 17, 18)
    # Weekend days in Spark's dayofweek numbering (1 = Sunday, 7 = Saturday).
    weekend_days: tuple[int, ...] = (1, 7)


@dataclass(frozen=True)
class ReportConfig:
    """Support thresholds (strictly greater than) and top-k sizes of the reports."""

    weather_min_rows: int = 20
    city_min_rows: int = 10
    state_min_rows: int = 100
    top_cities_k: int = 10
    most_severe_states_k: int = 5
    ranking_k: int = 20
    grid_cell_deg: float = 1.0
    late_days: int = 30
    max_clearance_minutes: int = 10080


CLEANING = CleaningConfig()
FEATURES = FeatureConfig()
REPORTS = ReportConfig()
