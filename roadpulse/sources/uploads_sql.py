"""Reference SQL (DuckDB dialect) for the landing-bucket jobs over
`upload_events`, `accident_reports` and `csv_lines`."""

UPLOAD_TRIGGER_DISPATCH_SQL = """
SELECT DISTINCT event_id, object.key AS object_key, event_time FROM upload_events
WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(object.key, 'raw_data/')
  AND ends_with(object.key, '.csv')"""

UPLOAD_RECONCILIATION_SQL = """
WITH keys AS (
  SELECT object.key AS object_key, starts_with(event_name, 'ObjectCreated:') AS announced,
    starts_with(event_name, 'ObjectRemoved:') AS removed, false AS has_rows FROM upload_events
  UNION ALL SELECT source_key, false, false, true FROM accident_reports
  UNION ALL SELECT source_key, false, false, true FROM csv_lines
), flags AS (
  SELECT object_key, bool_or(announced) AS announced, bool_or(removed) AS removed, bool_or(has_rows) AS has_rows
  FROM keys WHERE starts_with(object_key, 'raw_data/') AND ends_with(object_key, '.csv') GROUP BY object_key
)
SELECT *, CASE WHEN announced AND has_rows THEN 'ok' WHEN has_rows THEN 'unannounced'
               WHEN announced THEN 'empty' ELSE 'other' END AS status
FROM flags"""

UPLOAD_SQL = {
    "upload_trigger_dispatch": UPLOAD_TRIGGER_DISPATCH_SQL,
    "upload_reconciliation": UPLOAD_RECONCILIATION_SQL,
}
