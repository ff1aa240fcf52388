"""Reference SQL (DuckDB dialect) for the incident clusters: every pair of
points is compared directly, and components come from a recursive walk."""

INCIDENT_CLUSTERS_SQL = """
WITH RECURSIVE pts AS (
  SELECT DISTINCT id, start_lat AS lat, start_lng AS lng,
    date_diff('microsecond', TIMESTAMP '1970-01-01', start_time) AS t
  FROM accident_reports
  WHERE start_time IS NOT NULL AND start_lat IS NOT NULL AND NOT isnan(start_lat)
    AND start_lng IS NOT NULL AND NOT isnan(start_lng)
), edges AS (
  SELECT DISTINCT a.id AS x, b.id AS y FROM pts a JOIN pts b
    ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003 AND b.lng BETWEEN a.lng - 0.003 AND a.lng + 0.003
   AND abs(a.lat - b.lat) <= CAST(0.002 AS DOUBLE) AND abs(a.lng - b.lng) <= CAST(0.002 AS DOUBLE)
   AND abs(a.t - b.t) <= 600000000 AND a.id <> b.id
), ids AS (SELECT DISTINCT id FROM pts),
reach(id, label) AS (
  SELECT id, id FROM ids
  UNION
  SELECT e.y, r.label FROM reach r JOIN edges e ON e.x = r.id
), comp AS (SELECT id, min(label) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"""

CLUSTER_SQL = {"incident_clusters": INCIDENT_CLUSTERS_SQL}
