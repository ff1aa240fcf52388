"""Reference SQL (DuckDB dialect) for report versions and merged incidents."""

from roadpulse import schema
from roadpulse.operators.clusters_sql import INCIDENT_CLUSTERS_SQL

_COMPARED = [c for c in schema.REPORT_COLUMNS if c != "id"]
_CHANGED = ", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)

REPORT_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, source_key) AS n
  FROM (SELECT DISTINCT ON (id, source_key) * FROM accident_reports)
), c AS (
  SELECT r.*, CASE WHEN b.id IS NULL THEN []::VARCHAR[] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed
  FROM r LEFT JOIN r b ON b.id = r.id AND b.n = r.n - 1
)
SELECT * EXCLUDE (n, changed), CAST(row_number() OVER w AS INTEGER) AS version, lead(received_at) OVER w AS valid_to, changed
FROM c WHERE n = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY id ORDER BY n)"""


def _settled(column: str) -> str:
    known = f"{column} IS NOT NULL" + (f" AND NOT isnan({column})" if column in schema.DOUBLE_COLUMNS else "")
    return f"first({column} ORDER BY received_at DESC, r.id DESC) FILTER (WHERE {known}) AS {column}"


MERGED_INCIDENTS_SQL = f"""
SELECT cluster_id, count(*) AS reports, list_sort(coalesce(list(DISTINCT source) FILTER (WHERE source IS NOT NULL), [])) AS sources,
  {", ".join(map(_settled, schema.CLEAN_COLUMNS))}
FROM (SELECT * FROM accident_reports QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_key DESC) = 1) r
JOIN ({INCIDENT_CLUSTERS_SQL}) k ON k.id = r.id GROUP BY cluster_id"""

HISTORY_SQL = {"report_history": REPORT_HISTORY_SQL, "merged_incidents": MERGED_INCIDENTS_SQL}
