"""Reference SQL (DuckDB dialect) for the cleaning, feature and report jobs.

Each constant is an independent statement of what a job returns, written
against the landed table `accident_reports`; tests run it in DuckDB and
compare its rows with the Spark job's. Mean clearance times are summed as
whole seconds and divided once, exactly as the Spark reports do, so both
engines produce the same doubles.
"""

_KEPT = """severity, start_time, end_time, start_lat, start_lng, distance_mi, city, county, state,
    temperature_f, humidity_perc, pressure_in, visibility_mi, wind_direction, wind_speed_mph,
    precipitation_in, weather_condition, amenity, bump, crossing, give_way, junction, no_exit,
    railway, roundabout, station, stop, traffic_calming, traffic_signal, turning_loop, sunrise_sunset"""

# The clean table and the feature table as common table expressions.
MASTER_CLEAN_CTE = f"""
WITH distinct_rows AS (
  SELECT DISTINCT {_KEPT} FROM accident_reports
),
incidents_clean AS (
  SELECT severity, start_time, end_time, start_lat, start_lng, distance_mi, city, county, state,
    CASE WHEN temperature_f IS NULL OR isnan(temperature_f) THEN 0.0 ELSE temperature_f END AS temperature_f,
    CASE WHEN humidity_perc IS NULL OR isnan(humidity_perc) THEN 0.0 ELSE humidity_perc END AS humidity_perc,
    CASE WHEN pressure_in IS NULL OR isnan(pressure_in) THEN 0.0 ELSE pressure_in END AS pressure_in,
    CASE WHEN visibility_mi IS NULL OR isnan(visibility_mi) THEN 0.0 ELSE visibility_mi END AS visibility_mi,
    wind_direction,
    CASE WHEN wind_speed_mph IS NULL OR isnan(wind_speed_mph) THEN 0.0 ELSE wind_speed_mph END AS wind_speed_mph,
    CASE WHEN precipitation_in IS NULL OR isnan(precipitation_in) THEN 0.0 ELSE precipitation_in END AS precipitation_in,
    coalesce(weather_condition, 'Unknown') AS weather_condition,
    amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
    traffic_calming, traffic_signal, turning_loop, sunrise_sunset
  FROM distinct_rows
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL
    AND start_lat IS NOT NULL AND NOT isnan(start_lat)
    AND start_lng IS NOT NULL AND NOT isnan(start_lng)
),
master_clean AS (
  SELECT *,
    CAST(year(start_time) AS INTEGER) AS year,
    CAST(month(start_time) AS INTEGER) AS month,
    CAST(hour(start_time) AS INTEGER) AS hour,
    CAST(dayofweek(start_time) + 1 AS INTEGER) AS day_of_week,
    CAST(date_diff('second', start_time, end_time) AS DOUBLE) / 60.0 AS duration_min,
    CASE WHEN hour(start_time) IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS is_rush_hour,
    CASE WHEN dayofweek(start_time) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    date_diff('second', start_time, end_time) AS _seconds
  FROM incidents_clean
)
"""

# Mean clearance minutes of a group, from exact whole seconds.
_MEAN_MINUTES = "CAST(SUM(_seconds) AS DOUBLE) / 60.0 / COUNT(*)"

INCIDENTS_CLEAN_SQL = MASTER_CLEAN_CTE + "SELECT * FROM incidents_clean"

MASTER_CLEAN_SQL = MASTER_CLEAN_CTE + "SELECT * EXCLUDE (_seconds) FROM master_clean"

ML_READY_SQL = MASTER_CLEAN_CTE + """
SELECT * EXCLUDE (_seconds, roundabout, turning_loop, duration_min, start_time, end_time, city, county, year)
FROM master_clean"""

CLEANING_AUDIT_SQL = f"""
WITH groups AS (
  SELECT COUNT(*) AS copies,
    bool_or(start_time IS NULL OR end_time IS NULL OR start_lat IS NULL OR isnan(start_lat)
            OR start_lng IS NULL OR isnan(start_lng)) AS incomplete
  FROM accident_reports GROUP BY {_KEPT}
)
SELECT CAST(SUM(copies) AS BIGINT) AS input_rows,
  CAST(SUM(copies) - COUNT(*) AS BIGINT) AS duplicates_removed,
  CAST(COUNT(*) FILTER (WHERE incomplete) AS BIGINT) AS incomplete_removed,
  CAST(COUNT(*) FILTER (WHERE NOT incomplete) AS BIGINT) AS cleaned_rows
FROM groups"""

STATE_HOTSPOTS_SQL = MASTER_CLEAN_CTE + """
SELECT state, COUNT(*) AS count FROM master_clean GROUP BY state ORDER BY count DESC, state NULLS LAST"""

RUSH_HOUR_IMPACT_SQL = MASTER_CLEAN_CTE + """
SELECT is_rush_hour, COUNT(*) AS total_accidents, AVG(severity) AS avg_severity
FROM master_clean GROUP BY is_rush_hour"""

WEATHER_IMPACT_SQL = MASTER_CLEAN_CTE + """
SELECT weather_condition, AVG(severity) AS avg_severity, COUNT(*) AS total_accidents
FROM master_clean GROUP BY weather_condition HAVING COUNT(*) > 20
ORDER BY avg_severity DESC NULLS LAST, weather_condition"""

TRAFFIC_SIGNALS_ANALYSIS_SQL = MASTER_CLEAN_CTE + f"""
SELECT traffic_signal, COUNT(*) AS accident_count, AVG(severity) AS avg_severity,
  {_MEAN_MINUTES} AS avg_clearance_time
FROM master_clean GROUP BY traffic_signal"""

SLOWEST_CITIES_TO_CLEAR_SQL = MASTER_CLEAN_CTE + f"""
SELECT city, state, {_MEAN_MINUTES} AS avg_duration_min, COUNT(*) AS total_accidents
FROM master_clean GROUP BY city, state HAVING COUNT(*) > 10
ORDER BY avg_duration_min DESC, city NULLS LAST, state NULLS LAST"""

TOP_CITIES_SQL = MASTER_CLEAN_CTE + """
SELECT city, state, COUNT(*) AS accident_count FROM master_clean GROUP BY city, state
ORDER BY accident_count DESC, city NULLS LAST, state NULLS LAST LIMIT 10"""

MOST_SEVERE_STATES_SQL = MASTER_CLEAN_CTE + """
SELECT state, AVG(severity) AS avg_severity, COUNT(*) AS total FROM master_clean GROUP BY state
HAVING COUNT(*) > 100 ORDER BY avg_severity DESC NULLS LAST, state NULLS LAST LIMIT 5"""

MONTHLY_TREND_SQL = MASTER_CLEAN_CTE + """
SELECT month, COUNT(*) AS total_accidents FROM master_clean GROUP BY month ORDER BY month"""

GEO_RISK_GRID_SQL = MASTER_CLEAN_CTE + """
SELECT CAST(floor(start_lat / 1.0) AS BIGINT) AS lat_cell, CAST(floor(start_lng / 1.0) AS BIGINT) AS lng_cell,
  COUNT(*) AS total_accidents, AVG(severity) AS avg_severity
FROM master_clean GROUP BY 1, 2"""

CITY_CLEARANCE_RANKING_SQL = MASTER_CLEAN_CTE + f"""
SELECT city, state, {_MEAN_MINUTES} AS avg_duration_min, COUNT(*) AS total_accidents
FROM master_clean GROUP BY city, state
ORDER BY avg_duration_min DESC, city NULLS LAST, state NULLS LAST LIMIT 20"""

WEEKDAY_HOUR_HEATMAP_SQL = MASTER_CLEAN_CTE + """
SELECT day_of_week, hour, COUNT(*) AS total_accidents FROM master_clean GROUP BY day_of_week, hour"""

WEATHER_SEVERITY_STACK_SQL = MASTER_CLEAN_CTE + """
SELECT weather_condition,
  COUNT(*) FILTER (WHERE severity = 1) AS severity_1, COUNT(*) FILTER (WHERE severity = 2) AS severity_2,
  COUNT(*) FILTER (WHERE severity = 3) AS severity_3, COUNT(*) FILTER (WHERE severity = 4) AS severity_4
FROM master_clean GROUP BY weather_condition"""

SIGNAL_IMPACT_DISTANCE_SQL = MASTER_CLEAN_CTE + """
SELECT traffic_signal, AVG(distance_mi) AS avg_distance_mi, COUNT(*) AS total_accidents
FROM master_clean GROUP BY traffic_signal"""

STATE_SUMMARY_SQL = MASTER_CLEAN_CTE + f"""
SELECT state, COUNT(*) AS total_accidents, AVG(severity) AS avg_severity,
  COUNT(*) FILTER (WHERE severity = 4) / NULLIF(COUNT(severity), 0) AS severity4_share,
  {_MEAN_MINUTES} AS avg_duration_min,
  AVG(is_rush_hour) AS rush_hour_share, AVG(is_weekend) AS weekend_share,
  COUNT(*) FILTER (WHERE sunrise_sunset = 'Night') / COUNT(*) AS night_share
FROM master_clean GROUP BY state"""

ROAD_FEATURE_IMPACT_SQL = MASTER_CLEAN_CTE + f"""
, flags AS (
  SELECT severity, _seconds, unnest([
    {{'feature': 'amenity', 'present': amenity}}, {{'feature': 'bump', 'present': bump}},
    {{'feature': 'crossing', 'present': crossing}}, {{'feature': 'give_way', 'present': give_way}},
    {{'feature': 'junction', 'present': junction}}, {{'feature': 'no_exit', 'present': no_exit}},
    {{'feature': 'railway', 'present': railway}}, {{'feature': 'roundabout', 'present': roundabout}},
    {{'feature': 'station', 'present': station}}, {{'feature': 'stop', 'present': stop}},
    {{'feature': 'traffic_calming', 'present': traffic_calming}},
    {{'feature': 'traffic_signal', 'present': traffic_signal}},
    {{'feature': 'turning_loop', 'present': turning_loop}}], recursive := true)
  FROM master_clean
)
SELECT feature, present, COUNT(*) AS total_accidents, AVG(severity) AS avg_severity,
  {_MEAN_MINUTES} AS avg_duration_min
FROM flags GROUP BY feature, present"""

YEAR_MONTH_TREND_SQL = MASTER_CLEAN_CTE + """
SELECT year, month, COUNT(*) AS total_accidents, AVG(severity) AS avg_severity
FROM master_clean GROUP BY year, month ORDER BY year, month"""

RUSH_HOUR_WEEKEND_MATRIX_SQL = MASTER_CLEAN_CTE + f"""
SELECT is_rush_hour, is_weekend, COUNT(*) AS total_accidents, AVG(severity) AS avg_severity,
  {_MEAN_MINUTES} AS avg_duration_min
FROM master_clean GROUP BY is_rush_hour, is_weekend"""

HOURLY_SEVERITY_PROFILE_SQL = MASTER_CLEAN_CTE + f"""
SELECT hour, COUNT(*) AS total_accidents, AVG(severity) AS avg_severity, {_MEAN_MINUTES} AS avg_duration_min
FROM master_clean GROUP BY hour ORDER BY hour"""

COUNTY_HOTSPOTS_SQL = MASTER_CLEAN_CTE + """
SELECT county, state, COUNT(*) AS accidents, AVG(severity) AS avg_severity
FROM master_clean GROUP BY county, state ORDER BY accidents DESC"""

DAY_NIGHT_SEVERITY_SQL = MASTER_CLEAN_CTE + f"""
SELECT sunrise_sunset, COUNT(*) AS accidents, AVG(severity) AS avg_severity, {_MEAN_MINUTES} AS avg_duration_min
FROM master_clean GROUP BY sunrise_sunset"""

WIND_DIRECTION_SUMMARY_SQL = MASTER_CLEAN_CTE + """
SELECT CASE wind_direction WHEN 'Calm' THEN 'CALM' WHEN 'North' THEN 'N' WHEN 'South' THEN 'S'
  WHEN 'East' THEN 'E' WHEN 'West' THEN 'W' WHEN 'Variable' THEN 'VAR' ELSE wind_direction END AS direction,
  COUNT(*) AS total_accidents, AVG(severity) AS avg_severity
FROM master_clean GROUP BY 1"""

SEVERITY_SHARE_BY_YEAR_SQL = MASTER_CLEAN_CTE + """
SELECT year, severity, COUNT(*) AS accidents,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year) AS share
FROM master_clean WHERE severity IS NOT NULL GROUP BY year, severity"""

CITY_RANK_WITHIN_STATE_SQL = MASTER_CLEAN_CTE + """
, counts AS (SELECT state, city, COUNT(*) AS accidents FROM master_clean GROUP BY state, city)
SELECT state, city, accidents, city_rank FROM (
  SELECT *, CAST(1 + (SELECT COUNT(*) FROM counts o
                      WHERE o.state IS NOT DISTINCT FROM c.state AND o.accidents > c.accidents) AS INTEGER) AS city_rank
  FROM counts c) WHERE city_rank <= 3"""

STATE_YEAR_GROWTH_SQL = MASTER_CLEAN_CTE + """
, counts AS (SELECT state, year, COUNT(*) AS accidents FROM master_clean GROUP BY state, year)
SELECT c.state, c.year, c.accidents, p.accidents AS prev_accidents,
  (c.accidents - p.accidents) / p.accidents AS growth
FROM counts c LEFT JOIN counts p ON p.state IS NOT DISTINCT FROM c.state AND p.year = c.year - 1"""

STATE_DAILY_ROLLING_COUNTS_SQL = MASTER_CLEAN_CTE + """
, daily AS (SELECT state, CAST(start_time AS DATE) AS day, COUNT(*) AS daily_count
            FROM master_clean GROUP BY 1, 2)
SELECT d.state, d.day, d.daily_count,
  (SELECT SUM(o.daily_count) FROM daily o WHERE o.state IS NOT DISTINCT FROM d.state
     AND o.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) / 7.0 AS rolling_7d_avg
FROM daily d"""

SEVERITY4_HOTSPOT_CELLS_SQL = MASTER_CLEAN_CTE + """
SELECT CAST(floor(start_lat * 10) AS BIGINT) AS lat_cell, CAST(floor(start_lng * 10) AS BIGINT) AS lng_cell,
  COUNT(*) AS rows, COUNT(*) FILTER (WHERE severity = 4) AS severe,
  COUNT(*) FILTER (WHERE severity = 4) / COUNT(*) AS severe_share
FROM master_clean WHERE severity IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 30
ORDER BY severe_share DESC, lat_cell, lng_cell LIMIT 20"""

CLEARANCE_TIME_ANOMALIES_SQL = MASTER_CLEAN_CTE + """
SELECT state, city, start_time, end_time, duration_min,
  CASE WHEN duration_min < 0 THEN 'negative' ELSE 'too_long' END AS reason
FROM master_clean WHERE duration_min < 0 OR duration_min > 10080"""

REPORT_SQL = {
    "incidents_clean": INCIDENTS_CLEAN_SQL,
    "master_clean": MASTER_CLEAN_SQL,
    "ml_ready": ML_READY_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "state_hotspots": STATE_HOTSPOTS_SQL,
    "rush_hour_impact": RUSH_HOUR_IMPACT_SQL,
    "weather_impact": WEATHER_IMPACT_SQL,
    "traffic_signals_analysis": TRAFFIC_SIGNALS_ANALYSIS_SQL,
    "slowest_cities_to_clear": SLOWEST_CITIES_TO_CLEAR_SQL,
    "top_cities": TOP_CITIES_SQL,
    "most_severe_states": MOST_SEVERE_STATES_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "geo_risk_grid": GEO_RISK_GRID_SQL,
    "city_clearance_ranking": CITY_CLEARANCE_RANKING_SQL,
    "weekday_hour_heatmap": WEEKDAY_HOUR_HEATMAP_SQL,
    "weather_severity_stack": WEATHER_SEVERITY_STACK_SQL,
    "signal_impact_distance": SIGNAL_IMPACT_DISTANCE_SQL,
    "state_summary": STATE_SUMMARY_SQL,
    "road_feature_impact": ROAD_FEATURE_IMPACT_SQL,
    "year_month_trend": YEAR_MONTH_TREND_SQL,
    "rush_hour_weekend_matrix": RUSH_HOUR_WEEKEND_MATRIX_SQL,
    "hourly_severity_profile": HOURLY_SEVERITY_PROFILE_SQL,
    "county_hotspots": COUNTY_HOTSPOTS_SQL,
    "day_night_severity": DAY_NIGHT_SEVERITY_SQL,
    "wind_direction_summary": WIND_DIRECTION_SUMMARY_SQL,
    "severity_share_by_year": SEVERITY_SHARE_BY_YEAR_SQL,
    "city_rank_within_state": CITY_RANK_WITHIN_STATE_SQL,
    "state_year_growth": STATE_YEAR_GROWTH_SQL,
    "state_daily_rolling_counts": STATE_DAILY_ROLLING_COUNTS_SQL,
    "severity4_hotspot_cells": SEVERITY4_HOTSPOT_CELLS_SQL,
    "clearance_time_anomalies": CLEARANCE_TIME_ANOMALIES_SQL,
}
