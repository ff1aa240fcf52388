"""Column names and declared schemas of the incident tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 report columns a sender delivers, in the standard file order, with
# their types. Names are the standardised spelling: lower case, "(unit)"
# becomes "_unit" and "%" becomes "perc".
REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("source", T.StringType()),
    ("severity", T.IntegerType()),
    ("start_time", T.TimestampNTZType()),
    ("end_time", T.TimestampNTZType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("distance_mi", T.DoubleType()),
    ("description", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("county", T.StringType()),
    ("state", T.StringType()),
    ("zipcode", T.StringType()),
    ("country", T.StringType()),
    ("timezone", T.StringType()),
    ("airport_code", T.StringType()),
    ("weather_timestamp", T.TimestampNTZType()),
    ("temperature_f", T.DoubleType()),
    ("wind_chill_f", T.DoubleType()),
    ("humidity_perc", T.DoubleType()),
    ("pressure_in", T.DoubleType()),
    ("visibility_mi", T.DoubleType()),
    ("wind_direction", T.StringType()),
    ("wind_speed_mph", T.DoubleType()),
    ("precipitation_in", T.DoubleType()),
    ("weather_condition", T.StringType()),
    ("amenity", T.BooleanType()),
    ("bump", T.BooleanType()),
    ("crossing", T.BooleanType()),
    ("give_way", T.BooleanType()),
    ("junction", T.BooleanType()),
    ("no_exit", T.BooleanType()),
    ("railway", T.BooleanType()),
    ("roundabout", T.BooleanType()),
    ("station", T.BooleanType()),
    ("stop", T.BooleanType()),
    ("traffic_calming", T.BooleanType()),
    ("traffic_signal", T.BooleanType()),
    ("turning_loop", T.BooleanType()),
    ("sunrise_sunset", T.StringType()),
    ("civil_twilight", T.StringType()),
    ("nautical_twilight", T.StringType()),
    ("astronomical_twilight", T.StringType()),
]

REPORT_COLUMNS: list[str] = [name for name, _ in REPORT_FIELDS]

# The senders' own spelling of the 46 column names, in the standard file order.
SENDER_COLUMNS: list[str] = [
    "ID", "Source", "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng", "End_Lat", "End_Lng",
    "Distance(mi)", "Description", "Street", "City", "County", "State", "Zipcode", "Country", "Timezone",
    "Airport_Code", "Weather_Timestamp", "Temperature(F)", "Wind_Chill(F)", "Humidity(%)", "Pressure(in)",
    "Visibility(mi)", "Wind_Direction", "Wind_Speed(mph)", "Precipitation(in)", "Weather_Condition",
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout", "Station",
    "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop", "Sunrise_Sunset", "Civil_Twilight",
    "Nautical_Twilight", "Astronomical_Twilight",
]

# Landing columns added when a file's rows are stored.
LANDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_key", T.StringType()),
    ("received_at", T.TimestampNTZType()),
]

RAW_FIELDS = REPORT_FIELDS + LANDING_FIELDS
RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]

REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_FIELDS])
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Columns cleaning removes: identifiers, free text, location detail, the
# weather station, the wind chill and the three twilights, plus the landing
# columns.
DROPPED_COLUMNS: list[str] = [
    "id", "source", "end_lat", "end_lng", "description", "street", "zipcode",
    "country", "timezone", "airport_code", "weather_timestamp", "wind_chill_f",
    "civil_twilight", "nautical_twilight", "astronomical_twilight",
    "source_key", "received_at",
]

CLEAN_COLUMNS: list[str] = [c for c in RAW_COLUMNS if c not in DROPPED_COLUMNS]

ROAD_FLAGS: list[str] = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal",
    "turning_loop",
]

DOUBLE_COLUMNS: list[str] = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]

FEATURE_COLUMNS: list[str] = [
    "year", "month", "hour", "day_of_week", "duration_min", "is_rush_hour", "is_weekend",
]

MASTER_COLUMNS: list[str] = CLEAN_COLUMNS + FEATURE_COLUMNS

# Columns the training table leaves out: two constant-like flags, the target
# leak duration_min, and identifiers of time and place.
ML_EXCLUDED: list[str] = [
    "roundabout", "turning_loop", "duration_min", "start_time", "end_time", "city", "county", "year",
]

ML_COLUMNS: list[str] = [c for c in MASTER_COLUMNS if c not in ML_EXCLUDED]
LABEL = "severity"
ML_FEATURES: list[str] = [c for c in ML_COLUMNS if c != LABEL]


def standard_name(sender_name: str) -> str:
    """The standard spelling of a sender's column name: lower case,
    ``(unit)`` as ``_unit`` and ``%`` as ``perc``."""
    name = sender_name.strip().lower()
    name = name.replace("(%)", "_perc").replace("%", "perc")
    name = name.replace("(", "_").replace(")", "")
    return name
