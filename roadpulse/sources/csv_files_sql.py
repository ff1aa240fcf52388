"""Reference SQL (DuckDB dialect) for the landed-CSV jobs over `csv_lines`."""

# Files whose whole line sequence equals another file's.
DUPLICATE_FILE_DETECTION_SQL = """
WITH contents AS (
  SELECT source_key, list(line ORDER BY line_no) AS body FROM csv_lines GROUP BY source_key
), grouped AS (
  SELECT source_key, min(source_key) OVER (PARTITION BY body) AS original,
    COUNT(*) OVER (PARTITION BY body) AS copies
  FROM contents
)
SELECT source_key, original, copies FROM grouped WHERE copies >= 2"""

CSV_SQL = {"duplicate_file_detection": DUPLICATE_FILE_DETECTION_SQL}
