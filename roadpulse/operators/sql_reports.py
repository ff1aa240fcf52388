"""The five SQL reports as SQL text over the feature table, which SQL knows as
`incidents`. Each text gives (position, label, state, accidents, avg_severity)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_CITIES = """
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, label, state) AS INT) AS position, label, state, accidents, CAST(NULL AS DOUBLE) AS avg_severity
FROM (SELECT city AS label, state, count(*) AS accidents FROM incidents GROUP BY city, state
      ORDER BY accidents DESC, label, state LIMIT 10)"""

COUNT_BY_WEEKDAY = """
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, day_of_week) AS INT) AS position,
  element_at(array('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'), day_of_week) AS label,
  CAST(NULL AS STRING) AS state, accidents, CAST(NULL AS DOUBLE) AS avg_severity
FROM (SELECT day_of_week, count(*) AS accidents FROM incidents GROUP BY day_of_week)"""

MOST_SEVERE_STATES = """
SELECT CAST(row_number() OVER (ORDER BY avg_severity DESC NULLS LAST, label) AS INT) AS position, label, CAST(NULL AS STRING) AS state, accidents, avg_severity
FROM (SELECT state AS label, count(*) AS accidents, avg(severity) AS avg_severity FROM incidents GROUP BY state HAVING count(*) > 100
      ORDER BY avg_severity DESC NULLS LAST, label LIMIT 5)"""

SEVERITY_BY_VISIBILITY = """
SELECT CAST(row_number() OVER (ORDER BY avg_severity DESC NULLS LAST, label) AS INT) AS position, label, CAST(NULL AS STRING) AS state, accidents, avg_severity
FROM (SELECT CASE WHEN visibility_mi < 1 THEN 'Very Low (<1mi)' WHEN visibility_mi <= 5 THEN 'Low (1-5mi)' ELSE 'Normal (>5mi)' END AS label,
        count(*) AS accidents, avg(severity) AS avg_severity
      FROM incidents GROUP BY 1)"""

MONTHLY_TREND = """
SELECT CAST(row_number() OVER (ORDER BY month) AS INT) AS position, CAST(month AS STRING) AS label, CAST(NULL AS STRING) AS state, accidents, CAST(NULL AS DOUBLE) AS avg_severity
FROM (SELECT month, count(*) AS accidents FROM incidents GROUP BY month)"""

SQL_REPORTS = {
    "top_cities": TOP_CITIES,
    "count_by_weekday": COUNT_BY_WEEKDAY,
    "most_severe_states": MOST_SEVERE_STATES,
    "severity_by_visibility": SEVERITY_BY_VISIBILITY,
    "monthly_trend": MONTHLY_TREND,
}


def run_sql_reports(master: DataFrame, texts: dict[str, str] | None = None, table: str = "incidents") -> DataFrame:
    """The rows of all reports: (report, position, label, state, accidents,
    avg_severity). `texts` may name a user's own reports of the same columns. The
    session keeps `table` as a temporary view, for any other SQL on it."""
    master.createOrReplaceTempView(table)
    columns = ["report", "position", "label", "state", "accidents", "avg_severity"]
    parts = [master.sparkSession.sql(text).withColumn("report", F.lit(name)).select(*columns)
             for name, text in (SQL_REPORTS if texts is None else texts).items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
