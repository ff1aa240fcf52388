"""Reference SQL (DuckDB dialect) for the joins of reports with nearby ones:
every pair is compared directly."""

_LATEST = """
SELECT * FROM accident_reports QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_key DESC) = 1"""

_PLACED = f"""
SELECT id, start_lat AS lat, start_lng AS lng, start_time AS s, end_time AS e, severity FROM ({_LATEST})
WHERE start_time IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
  AND NOT isnan(start_lat) AND NOT isnan(start_lng) AND NOT (start_lat = 0 AND start_lng = 0)"""

SECONDARY_ACCIDENTS_SQL = f"""
WITH p AS ({_PLACED})
SELECT b.id, a.id AS primary_id, date_diff('microsecond', a.s, b.s) / 60e6 AS minutes_after
FROM p a JOIN p b ON a.s < b.s AND b.s <= a.e
 AND abs(a.lat - b.lat) <= CAST(0.02 AS DOUBLE) AND abs(a.lng - b.lng) <= CAST(0.02 AS DOUBLE)
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.s DESC, a.id) = 1"""

_MEASURES = ["temperature_f", "humidity_perc", "pressure_in", "visibility_mi", "wind_speed_mph", "precipitation_in"]


def _weather_gap_fill() -> str:
    values = [*_MEASURES, "weather_condition"]
    rows = ", ".join([f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in _MEASURES] + ["weather_condition"])
    taken = ", ".join(f"""(SELECT first(o.{c} ORDER BY o.weather_timestamp DESC, o.id, o.source_key) FROM r o
      WHERE r.{c} IS NULL AND o.{c} IS NOT NULL AND o.airport_code = r.airport_code
        AND o.weather_timestamp BETWEEN r.start_time - INTERVAL 3 HOUR AND r.start_time) AS t_{c}""" for c in values)
    return f"""
WITH r AS (SELECT DISTINCT ON (id, source_key) id, source_key, airport_code, start_time, weather_timestamp, {rows} FROM accident_reports),
t AS (SELECT r.*, {taken} FROM r)
SELECT id, source_key, {", ".join(f"coalesce({c}, t_{c}) AS {c}" for c in values)},
  {" + ".join(f"(t_{c} IS NOT NULL)::INT" for c in values)} AS filled FROM t"""


WEATHER_GAP_FILL_SQL = _weather_gap_fill()

PLACE_HISTORY_SQL = f"""
WITH p AS ({_PLACED})
SELECT b.id, count(a.id) AS prior_accidents, count(a.id) FILTER (WHERE a.severity = 4) AS prior_severe,
  date_diff('microsecond', max(a.s), b.s) / 86400e6 AS days_since_last
FROM p b LEFT JOIN p a ON a.s < b.s AND a.s >= b.s - INTERVAL 365 DAY
 AND abs(a.lat - b.lat) <= CAST(0.01 AS DOUBLE) AND abs(a.lng - b.lng) <= CAST(0.01 AS DOUBLE)
GROUP BY b.id, b.s"""

NEARBY_SQL = {"secondary_accidents": SECONDARY_ACCIDENTS_SQL, "weather_gap_fill": WEATHER_GAP_FILL_SQL,
              "place_history": PLACE_HISTORY_SQL}
