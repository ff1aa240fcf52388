"""Reference SQL (DuckDB dialect) for the batch job's manifest: the row
count of each published dataset."""

from roadpulse.operators.reports_sql import MASTER_CLEAN_CTE

INCIDENT_BATCH_REFRESH_SQL = MASTER_CLEAN_CTE + """
SELECT 'master_clean' AS dataset, COUNT(*) AS rows FROM master_clean
UNION ALL SELECT 'ml_ready', COUNT(*) FROM master_clean
UNION ALL SELECT 'state_hotspots', COUNT(*) FROM (SELECT state FROM master_clean GROUP BY state)
UNION ALL SELECT 'rush_hour_impact', COUNT(*) FROM (SELECT is_rush_hour FROM master_clean GROUP BY is_rush_hour)
UNION ALL SELECT 'weather_impact', COUNT(*) FROM (
  SELECT weather_condition FROM master_clean GROUP BY weather_condition HAVING COUNT(*) > 20)
UNION ALL SELECT 'traffic_signals_analysis', COUNT(*) FROM (
  SELECT traffic_signal FROM master_clean GROUP BY traffic_signal)
UNION ALL SELECT 'slowest_cities_to_clear', COUNT(*) FROM (
  SELECT city, state FROM master_clean GROUP BY city, state HAVING COUNT(*) > 10)"""

BATCH_SQL = {"incident_batch_refresh": INCIDENT_BATCH_REFRESH_SQL}
