"""Builders of small raw report tables for unit tests. All values are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from roadpulse import schema

BASE = {
    "id": "A-1", "source": "DOT-Feed", "severity": 2,
    "start_time": dt.datetime(2024, 1, 5, 8, 0, 0), "end_time": dt.datetime(2024, 1, 5, 9, 0, 0),
    "start_lat": 30.0, "start_lng": -90.0, "end_lat": None, "end_lng": None, "distance_mi": 0.5,
    "description": "made-up incident", "street": "Main St", "city": "Springfield", "county": "Green",
    "state": "IL", "zipcode": "01234", "country": "US", "timezone": "US/Central", "airport_code": "KSPI",
    "weather_timestamp": None, "temperature_f": 40.0, "wind_chill_f": None, "humidity_perc": 80.0,
    "pressure_in": 29.9, "visibility_mi": 10.0, "wind_direction": "N", "wind_speed_mph": 5.0,
    "precipitation_in": 0.0, "weather_condition": "Fair",
    **{flag: False for flag in schema.ROAD_FLAGS},
    "sunrise_sunset": "Day", "civil_twilight": "Day", "nautical_twilight": "Day", "astronomical_twilight": "Day",
    "source_key": "raw_data/dot-feed/2024/01/05/reports_0001.csv",
    "received_at": dt.datetime(2024, 1, 5, 10, 0, 0),
}


def raw_rows(spark, rows):
    """A raw report DataFrame; each row is a dict of overrides of BASE."""
    full = [tuple({**BASE, **r}[c] for c in schema.RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema.RAW_SCHEMA)
