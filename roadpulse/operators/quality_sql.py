"""Reference SQL (DuckDB dialect) for the feed-quality jobs, over the landed
table `accident_reports`. Tests run each statement in DuckDB and compare its
rows with the Spark job's."""

from roadpulse import schema
from roadpulse.operators.reports_sql import _KEPT, MASTER_CLEAN_CTE

QUARANTINE_INVALID_REPORTS_SQL = """
SELECT id, source_key, received_at, 'missing_required' AS reason FROM accident_reports
WHERE start_time IS NULL OR end_time IS NULL OR start_lat IS NULL OR isnan(start_lat)
   OR start_lng IS NULL OR isnan(start_lng)
UNION ALL SELECT id, source_key, received_at, 'missing_severity' FROM accident_reports WHERE severity IS NULL
UNION ALL SELECT id, source_key, received_at, 'bad_severity' FROM accident_reports
WHERE severity IS NOT NULL AND severity NOT BETWEEN 1 AND 4
UNION ALL SELECT id, source_key, received_at, 'end_before_start' FROM accident_reports WHERE end_time < start_time
UNION ALL SELECT id, source_key, received_at, 'zero_position' FROM accident_reports
WHERE start_lat = 0.0 AND start_lng = 0.0"""

UPLOAD_FILE_STATS_SQL = """
SELECT source_key, COUNT(*) AS rows, COUNT(DISTINCT id) AS distinct_ids, MIN(received_at) AS first_received,
  MIN(start_time) AS min_start, MAX(start_time) AS max_start,
  COUNT(*) FILTER (WHERE start_time < received_at - INTERVAL 30 DAY) AS late_rows,
  COUNT(*) FILTER (WHERE start_time IS NULL OR end_time IS NULL OR start_lat IS NULL OR isnan(start_lat)
                   OR start_lng IS NULL OR isnan(start_lng)) AS incomplete_rows
FROM accident_reports GROUP BY source_key"""

LATE_REPORT_AUDIT_SQL = """
SELECT CAST(date_trunc('month', received_at) AS TIMESTAMP) AS arrival_month, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE start_time < received_at - INTERVAL 30 DAY) AS late_rows,
  MAX(CAST(date_diff('microsecond', start_time, received_at) AS DOUBLE) / CAST(86400000000 AS DOUBLE)) AS max_lag_days
FROM accident_reports WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY 1"""

STREET_HOTSPOTS_SQL = """
SELECT street, city, state, COUNT(DISTINCT id) AS reports FROM accident_reports WHERE street IS NOT NULL
GROUP BY street, city, state ORDER BY reports DESC, street, city NULLS LAST, state NULLS LAST LIMIT 20"""

APPROX_TOP_STREETS_SQL = """
SELECT street, state, COUNT(*) AS approx_rows FROM accident_reports WHERE street IS NOT NULL
GROUP BY street, state ORDER BY approx_rows DESC, street, state NULLS LAST LIMIT 20"""

REPORT_UPSERT_LATEST_SQL = """
SELECT * FROM accident_reports
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_key DESC) = 1"""

DUPLICATE_REPORT_GROUPS_SQL = f"""
SELECT COUNT(*) AS n_rows, list_sort(list(DISTINCT id)) AS ids, COUNT(DISTINCT source) AS n_sources
FROM accident_reports GROUP BY {_KEPT} HAVING COUNT(*) >= 2"""

FEED_OVERLAP_SQL = f"""
WITH groups AS (
  SELECT row_number() OVER () AS gid, list(DISTINCT source) AS sources
  FROM accident_reports GROUP BY {_KEPT} HAVING COUNT(*) >= 2
), members AS (SELECT gid, unnest(sources) AS source FROM groups)
SELECT a.source AS source_a, b.source AS source_b, COUNT(*) AS shared_groups
FROM members a JOIN members b ON a.gid = b.gid AND a.source < b.source
GROUP BY 1, 2"""


def _column_quality_sql() -> str:
    parts = []
    for name, dtype in schema.RAW_FIELDS:
        is_double = dtype.simpleString() == "double"
        nan = f"COUNT(*) FILTER (WHERE isnan({name}))" if is_double else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT({name}) AS null_count, "
            f"CAST({nan} AS BIGINT) AS nan_count, COUNT(DISTINCT {name}) AS distinct_values FROM accident_reports")
    return "\nUNION ALL ".join(parts)


# One row per raw column: rows, NULLs, NaNs and distinct values.
COLUMN_QUALITY_REPORT_SQL = _column_quality_sql()


def _table_profile_sql() -> str:
    parts = []
    for stage, source, fields in (
            ("raw", "accident_reports", schema.RAW_FIELDS),
            ("master", "master_clean", [(c, dict(schema.RAW_FIELDS).get(c)) for c in schema.MASTER_COLUMNS])):
        for position, (name, dtype) in enumerate(fields, start=1):
            type_name = dtype.simpleString() if dtype is not None else (
                "double" if name == "duration_min" else "int")
            parts.append(
                f"SELECT '{stage}' AS stage, CAST({position} AS INTEGER) AS position, '{name}' AS column_name, "
                f"'{type_name}' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT({name}) AS null_count "
                f"FROM {source}")
    return MASTER_CLEAN_CTE + "\nUNION ALL ".join(parts)


# One row per (stage, column) of the raw and the feature table.
TABLE_PROFILE_SQL = _table_profile_sql()

QUALITY_SQL = {
    "quarantine_invalid_reports": QUARANTINE_INVALID_REPORTS_SQL,
    "upload_file_stats": UPLOAD_FILE_STATS_SQL,
    "late_report_audit": LATE_REPORT_AUDIT_SQL,
    "street_hotspots": STREET_HOTSPOTS_SQL,
    "approx_top_streets": APPROX_TOP_STREETS_SQL,
    "report_upsert_latest": REPORT_UPSERT_LATEST_SQL,
    "duplicate_report_groups": DUPLICATE_REPORT_GROUPS_SQL,
    "feed_overlap": FEED_OVERLAP_SQL,
    "column_quality_report": COLUMN_QUALITY_REPORT_SQL,
    "table_profile": TABLE_PROFILE_SQL,
}
